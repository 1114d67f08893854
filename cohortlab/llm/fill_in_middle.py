"""Generate fill-in-the-middle (FIM) training examples (Bavarian et al., 2022).

Each text is split at two random positions into prefix, middle and suffix, and the middle is moved to
the end so that a left-to-right model learns infilling. All randomness comes from a hash of the seed and
the document id, so results are deterministic across reruns and task retries, and no shuffle is needed.
Tasks process whole batches with Arrow compute kernels.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substring_index,
    when,
)

from cohortlab.llm.documents import select_id_and_text
from cohortlab.llm.words import split_text_batches

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Regexes over UTF-8 bytes that match the end of each unit. The end of the text also terminates a unit.
UNIT_END_PATTERNS = {
    "line": r"\n",
    "word": r"[\x20\x09-\x0D]+",
    "character": r"[^\x80-\xBF][\x80-\xBF]*",
}

_INVALID_UTF8_BYTE = b"\xff"
_RANDOM_DRAW_COLUMNS = "one_cut", "other_cut", "transform_draw", "form_draw"
_EXAMPLES_SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, text string"


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_unambiguous(self) -> bool:
        """Return whether no sentinel contains another and no two occurrences can overlap."""
        has_nested = any(
            inner in outer for inner, outer in itertools.permutations(self, 2)
        )
        proper_suffixes = tuple(
            sentinel[start:] for sentinel in self for start in range(1, len(sentinel))
        )
        return not has_nested and not any(
            sentinel.startswith(proper_suffixes) for sentinel in self
        )


@dataclass(frozen=True)
class FillInMiddle:
    """Split ``percent`` of the texts at unit boundaries, using suffix-prefix-middle order for ``spm_percent`` of those."""

    seed: int = 0
    unit: str = "line"
    percent: int = 50
    spm_percent: int = 50
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if self.unit not in UNIT_END_PATTERNS:
            raise ValueError(f"the unit must be one of {', '.join(UNIT_END_PATTERNS)}")
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must be between 0 and 100")
        if not self.sentinels.are_unambiguous():
            raise ValueError("sentinels must not contain or overlap one another")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return one example per row: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.

        ``prefix_chars`` and ``middle_chars`` count code points. A text that is not sampled, is empty or
        contains a sentinel is left unchanged, with form ``plain`` and null lengths. Equal split points give
        an empty middle. Texts may have any length; null is treated as empty, and invalid UTF-8 is replaced
        with U+FFFD. Rows with the same id get the same random draws, as do all rows with a null id. Empty
        input returns no rows.
        """

        def transform_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._examples, split_text_batches(batches))

        digest = sha2(concat_ws("", lit(f"{self.seed}:"), "doc_id"), 256)
        draws = {
            name: conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long")
            for i, name in enumerate(_RANDOM_DRAW_COLUMNS)
        }
        docs_with_draws = select_id_and_text(docs).withColumns(
            {"text": make_valid_utf8("text"), **draws}
        )
        return docs_with_draws.mapInArrow(transform_batches, _EXAMPLES_SCHEMA)

    def restored(self, text: Column, form: Column) -> Column:
        """Reconstruct the original text from an example's ``text`` and ``form``."""
        sentinels = self.sentinels

        def extract_between(opening: str, closing: str) -> Column:
            return substring_index(substring_index(text, closing, 1), opening, -1)

        middle = substring_index(text, sentinels.middle, -1)
        from_psm = concat(
            extract_between(sentinels.prefix, sentinels.suffix),
            middle,
            extract_between(sentinels.suffix, sentinels.middle),
        )
        from_spm = concat(
            extract_between(sentinels.prefix, sentinels.middle),
            middle,
            extract_between(sentinels.suffix, sentinels.prefix),
        )
        return when(form == PSM, from_psm).when(form == SPM, from_spm).otherwise(text)

    def _examples(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.string())
        sentinels = self.sentinels
        units = _split_into_units(texts, UNIT_END_PATTERNS[self.unit])
        n_units = pc.list_value_length(units).cast(pa.int64())
        split_points = [
            _remainder(batch[name], pc.add(n_units, 1))
            for name in ("one_cut", "other_cut")
        ]
        prefix, middle, suffix = _pieces(
            units,
            pc.min_element_wise(*split_points),
            pc.max_element_wise(*split_points),
        )

        is_unsampled = pc.greater_equal(
            _remainder(batch["transform_draw"], 100), self.percent
        )
        is_plain = pc.or_(pc.equal(n_units, 0), is_unsampled)
        for sentinel in sentinels:
            is_plain = pc.or_(is_plain, pc.match_substring(texts, sentinel))
        conditions = pc.make_struct(
            is_plain, pc.less(_remainder(batch["form_draw"], 100), self.spm_percent)
        )
        spm = pc.binary_join_element_wise(
            sentinels.suffix,
            suffix,
            sentinels.prefix,
            prefix,
            sentinels.middle,
            middle,
            "",
        )
        psm = pc.binary_join_element_wise(
            sentinels.prefix,
            prefix,
            sentinels.suffix,
            suffix,
            sentinels.middle,
            middle,
            "",
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": n_units,
                "form": pc.case_when(conditions, PLAIN, SPM, PSM),
                "prefix_chars": pc.if_else(
                    is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
                ),
                "middle_chars": pc.if_else(
                    is_plain, None, pc.utf8_length(middle).cast(pa.int64())
                ),
                "text": pc.case_when(conditions, texts, spm, psm),
            }
        )


def _remainder(dividend: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(dividend, pc.multiply(pc.divide(dividend, divisor), divisor))


def _filter_list_elements(lists: pa.ListArray, mask: pa.BooleanArray) -> pa.ListArray:
    """Filter the elements of each list by ``mask``, which has one flag per flattened element."""
    cumulative_counts = pa.concat_arrays(
        [pa.array([0], pa.int32()), pc.cumulative_sum(mask.cast(pa.int32()))]
    )
    return pa.ListArray.from_arrays(
        cumulative_counts.take(lists.offsets), pc.list_flatten(lists).filter(mask)
    )


def _split_into_units(texts: pa.Array, unit_end_pattern: str) -> pa.ListArray:
    """Split each text into binary units, keeping each unit's terminator."""
    delimited = pc.replace_substring_regex(
        texts.cast(pa.binary()), unit_end_pattern, rb"\0" + _INVALID_UTF8_BYTE
    )
    parts = pc.split_pattern(delimited, _INVALID_UTF8_BYTE)
    return _filter_list_elements(
        parts, pc.greater(pc.binary_length(pc.list_flatten(parts)), 0)
    )


def _pieces(
    units: pa.ListArray, first_split: pa.Array, second_split: pa.Array
) -> list[pa.Array]:
    """Return the prefix, middle and suffix of each text. A unit's segment id is the number of split points before it."""
    parents = pc.list_parent_indices(units)
    positions = pc.subtract(
        pa.array(np.arange(len(parents))), units.offsets.take(parents)
    )
    segment_ids = pc.add(
        *(
            pc.greater_equal(positions, split.take(parents)).cast(pa.int8())
            for split in (first_split, second_split)
        )
    )
    return [
        pc.binary_join(
            _filter_list_elements(units, pc.equal(segment_ids, segment_id)), b""
        ).cast(pa.string())
        for segment_id in range(3)
    ]
