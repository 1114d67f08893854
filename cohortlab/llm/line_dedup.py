"""Exact and near-duplicate line removal across a corpus.

Distinct normalised lines are self-joined on their SimHash blocks to find candidate pairs. Pairs that pass an
edit similarity check become edges, and each connected component keeps only its first occurrence. Character-level
work runs in Arrow batches, because the job takes more than twice as long with DataFrame functions alone.

Verification shuffles each line to its neighbours in every bucket, and to the tiles of oversized buckets. The total
can be many times the corpus size, so it runs in waves, each of which frees its files before the next starts.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lit,
    lower,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from cohortlab.llm.components import find_component_roots
from cohortlab.llm.edit_distance import similar_pairs
from cohortlab.llm.line_fingerprints import (
    ANCHORS_PER_DOUBLING,
    build_buckets,
    find_unresolved_entries,
    find_remaining_links,
)
from cohortlab.llm.shards import shard_count, union_all
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import ScratchSpace, materialize_table

MIN_SIMILARITY = 0.8
# Minimum wave size in characters. Above this, a wave's text is about half the total size of the distinct lines.
MIN_WAVE_SIZE = 64 << 20

# Estimated per-row overhead, excluding the text.
_ROW_SIZE = 24
_DOCUMENT = ["unnamed", "doc_id", "text_hash"]
_PLACE = [*_DOCUMENT, "line_no"]
_LETTERS_AND_DIGITS = r"\p{L}\p{M}\p{N}"


def normalize_line(line: Column) -> Column:
    """Lowercase the line and keep only its runs of letters and digits, separated by single spaces."""

    @arrow_udf("string")
    def collapse_separators(lines: pa.Array) -> pa.Array:
        separator_pattern = f"[^{_LETTERS_AND_DIGITS}]{{2,}}|[^ {_LETTERS_AND_DIGITS}]"
        return pc.replace_substring_regex(lines, separator_pattern, " ")

    return trim(collapse_separators(lower(line)))


def _document_sort_key() -> list[Column]:
    """Return the columns that sort documents by id, nulls last, with ties broken by text hash."""
    key_columns = (
        isnull("doc_id"),
        coalesce(col("doc_id").cast("long"), lit(0)),
        xxhash64("text"),
    )
    return [column.alias(name) for column, name in zip(key_columns, _DOCUMENT)]


def _first_row_per_group(
    rows: DataFrame, group: list[str], order: list[str]
) -> DataFrame:
    """Return the first row of each group. Spark applies the limit per task before the shuffle, so hot keys cause no skew."""
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") == 1).drop("rank")


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct normalised ``line`` with its ``line_id`` and the position of its first occurrence."""
    exploded_lines = posexplode_outer(split(coalesce("text", lit("")), "\n")).alias(
        "line_no", "line"
    )
    lines = docs.select(*_document_sort_key(), "text").select(
        *_DOCUMENT, exploded_lines
    )
    lines = lines.withColumn("line", normalize_line(col("line"))).withColumn(
        "line_id", xxhash64("line")
    )
    return _first_row_per_group(lines, ["line_id"], _PLACE)


def _estimate_size(rows: DataFrame, length: Column) -> int:
    return rows.agg(F.sum(length + _ROW_SIZE)).first()[0] or 0


def _verify_pairs(
    pairs: DataFrame,
    lines: DataFrame,
    min_similarity: float,
    wave_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``a`` and ``b`` for the materialized ``pairs`` that meet ``min_similarity``, backed by ``scratch`` tables."""
    n_waves = shard_count(_estimate_size(pairs, col("length")), wave_size)
    texts = lines.select("line_id", "line")

    def verify_wave(wave: int, texts: DataFrame) -> DataFrame:
        wave_pairs = pairs.select("a", "b").where(
            pmod(xxhash64("a", "b"), n_waves) == wave
        )
        pairs_with_texts = wave_pairs.join(texts.toDF("a", "text"), "a").join(
            texts.toDF("b", "other"), "b"
        )
        return scratch.table(similar_pairs(pairs_with_texts, min_similarity))

    if n_waves == 1:
        return verify_wave(0, texts)
    candidate_ids = pairs.select(explode(array("a", "b")).alias("line_id")).distinct()
    candidate_texts = scratch.table(texts.join(candidate_ids, "line_id", "left_semi"))
    edges = union_all(verify_wave(wave, candidate_texts) for wave in range(n_waves))
    scratch.release(candidate_texts)
    return edges


def _find_cluster_roots(
    lines: DataFrame,
    min_similarity: float,
    anchors_per_doubling: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Cluster similar neighbours in each bucket, then merge clusters using the remaining pairs in oversized buckets."""
    wave_size = max(MIN_WAVE_SIZE, _estimate_size(lines, F.length("line")) // 2)
    buckets = build_buckets(lines, min_similarity, scratch, anchors_per_doubling)
    candidate_pairs = scratch.table(buckets.neighbours)
    roots = find_component_roots(
        _verify_pairs(candidate_pairs, lines, min_similarity, wave_size, scratch),
        scratch,
    )
    scratch.release(candidate_pairs)
    edges = find_remaining_links(
        find_unresolved_entries(buckets, roots, scratch),
        lines,
        min_similarity,
        wave_size,
        scratch,
    )
    return find_component_roots(roots.toDF("a", "b").union(edges), scratch)


def _find_lines_to_keep(
    docs: DataFrame, min_similarity: float, anchors_per_doubling: float
) -> DataFrame:
    """Return, per document, the numbers of the lines that occur first in their clusters. Documents with none are omitted."""
    with ScratchSpace() as scratch:
        lines = scratch.table(distinct_lines(docs)).where(
            col("line_id") != xxhash64(lit(""))
        )
        roots = _find_cluster_roots(
            lines, min_similarity, anchors_per_doubling, scratch
        )
        cluster_members = roots.union(roots.select("root", "root").distinct()).toDF(
            "line_id", "root"
        )
        clustered_lines = scratch.table(
            lines.drop("line").join(broadcast_if_small(cluster_members), "line_id")
        )
        singletons = lines.join(
            broadcast_if_small(clustered_lines.select("line_id")),
            "line_id",
            "left_anti",
        )
        first_occurrences = singletons.select(*_PLACE).union(
            _first_row_per_group(clustered_lines, ["root"], _PLACE).select(*_PLACE)
        )
        per_document = first_occurrences.repartition(*_DOCUMENT).groupBy(
            *reversed(_DOCUMENT)
        )
        return materialize_table(
            per_document.agg(collect_list("line_no").alias("kept"))
        )


def _deduplicate_lines(
    docs: DataFrame, min_similarity: float, anchors_per_doubling: float
) -> DataFrame:
    if not 0 < min_similarity <= 1 or anchors_per_doubling <= 0:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and anchors_per_doubling above 0"
        )
    lines_to_keep = _find_lines_to_keep(docs, min_similarity, anchors_per_doubling)
    rows = docs.select(*_document_sort_key(), struct("*").alias("row"))
    join_keys = _DOCUMENT[::-1]
    rows = _first_row_per_group(rows, join_keys, join_keys).join(
        lines_to_keep, join_keys, "left"
    )
    rows = rows.withColumn("lines", split("row.text", "\n"))

    def line_numbers_except(excluded: Column) -> Column:
        return array_except(sequence(lit(0), array_size("lines") - 1), excluded)

    empty_array = array().cast("array<int>")
    removal_candidates = line_numbers_except(coalesce("kept", empty_array))
    removed = F.filter(
        removal_candidates,
        lambda line_no: get("lines", line_no).rlike(f"[{_LETTERS_AND_DIGITS}]"),
    )
    rows = rows.withColumn("removed", coalesce(removed, empty_array))
    deduplicated_text = array_join(
        transform(
            line_numbers_except(col("removed")), lambda line_no: get("lines", line_no)
        ),
        "\n",
    )
    return rows.withColumn(
        "text", when(size("removed") > 0, deduplicated_text).otherwise(col("row.text"))
    )


def line_dedup_report(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    anchors_per_doubling: float = ANCHORS_PER_DOUBLING,
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_lines`` and zero-based ``removed_lines``.

    Lines are split on line feeds and may have any length. Two lines are duplicates if their normalised forms
    have an edit similarity of at least ``min_similarity``. Exact matches are always found. Near duplicates are
    missed only if their edits change every fingerprint, which a higher ``anchors_per_doubling`` makes less
    likely. The retained occurrence has the smallest id (nulls last), then the smallest line number; different
    texts with the same id are ordered by hash. Lines with no letters or digits are always kept.

    Rows with the same id and text count as one document and are returned once. A null text stays null and
    has no lines, a text whose lines are all removed becomes empty, and empty input returns no rows.
    """
    n_lines = coalesce(array_size("lines"), lit(0))
    columns = (
        "row.doc_id",
        "text",
        n_lines.alias("n_lines"),
        col("removed").alias("removed_lines"),
    )
    return _deduplicate_lines(docs, min_similarity, anchors_per_doubling).select(
        *columns
    )


def drop_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    anchors_per_doubling: float = ANCHORS_PER_DOUBLING,
) -> DataFrame:
    """Return the documents with all their columns and ``text`` deduplicated as in ``line_dedup_report``."""
    rows = _deduplicate_lines(docs, min_similarity, anchors_per_doubling)
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
