"""Mix the sources of a corpus according to target weights, in blocks of a fixed number of tokens.

Each source's documents are concatenated and split into blocks. For every output shard, the number of
slots per source is sampled from a multinomial distribution. A source's slots are numbered across all
shards, each epoch maps these numbers through a pseudorandom permutation of the source's blocks, and
the blocks are joined to the slots by index. All sampling is deterministic given the seed, and planning
uses only token counts. Tokens are words delimited by ASCII whitespace.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    rint,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cohortlab.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    hash_columns,
    deduplicate_by_key,
    text_or_empty,
)
from cohortlab.operators.ordering import (
    KEYS_PER_BUCKET,
    range_bucket,
    with_row_numbers,
    with_running_totals,
)
from cohortlab.operators.skew import broadcast_if_small, repartition_across_cores
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import ScratchSpace, materialize_table

BLOCK_TOKENS = 1024
BLOCKS_PER_SHARD = 4096
MAX_EPOCHS = 3
# Column that records where each span of a mixed document is placed in the mixture.
PLACEMENTS_COLUMN = "mix_places"

_PLACEMENT_FIELDS = "shard", "slot", "offset", "skipped", "length"
_PLACEMENTS_TYPE = (
    f"array<struct<{','.join(f'{name}:bigint' for name in _PLACEMENT_FIELDS)}>>"
)
_SWAP_STEPS = 48
_TICKETS_PER_CELL = 64


def assign_source_numbers(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``source_no`` to a materialized table of distinct sources, in code point order with null last."""
    with_sort_keys = sources.withColumns(
        {"unnamed": isnull("source"), "name": coalesce("source", lit(""))}
    )
    order_by = ["unnamed", "name"]
    numbered = with_row_numbers(
        with_sort_keys, [], order_by, range_bucket(with_sort_keys, order_by)
    )
    return numbered.select(*sources.columns, (col("row_no") - 1).alias("source_no"))


def compute_capped_targets(
    sources: DataFrame, total: int, max_epochs: int, scratch: ScratchSpace
) -> DataFrame:
    """Allocate ``total`` in proportion to ``weight``, as the ``target`` of each ``source_no``.

    Each target is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed. Sorting
    by size-to-weight ratio puts the capped sources first, so running totals are enough to identify them.
    """
    weight = col("weight")
    cap = col("source_size") * max_epochs
    weighted = sources.where(weight > 0).withColumn(
        "ratio", try_divide("source_size", weight)
    )
    order_by = ["ratio", "source_no"]
    cumulative = with_running_totals(
        weighted,
        [],
        order_by,
        range_bucket(weighted, order_by),
        {"cap": cap, "weight": weight},
    )
    remaining_weight = greatest(col("total_weight") - col("running_weight"), lit(0.0))
    is_capped = cap * remaining_weight <= (total - col("running_cap")) * weight
    flagged = scratch.table(
        cumulative.select(*sources.columns, is_capped.alias("capped"))
    )
    capped = col("capped")
    capped_total, uncapped_weight = flagged.agg(
        F.sum(when(capped, cap)), F.sum(when(~capped, weight))
    ).first()
    share = least(weight * (total - (capped_total or 0)) / lit(uncapped_weight), cap)
    return flagged.withColumn("target", when(capped, cap).otherwise(share)).drop(
        "capped"
    )


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang et al., 2012), which needs neither a lookup table nor a sort.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        return when(
            xxhash64(key, step, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SWAP_STEPS)), index, swap_or_not)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _row_key() -> Column:
    return hash_columns("doc_id", "text", "source")


def _with_draw_counts(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's integer token ``quota`` and the number of blocks needed to fill it, ``n_draws``."""
    quota = rint("target").cast("long")
    size = greatest("source_size", lit(1))
    blocks_per_epoch, partial_epoch_blocks = (
        _integer_divide(tokens + block_tokens - 1, block_tokens)
        for tokens in (size, quota % size)
    )
    return sources.withColumns(
        {
            "quota": quota,
            "n_draws": _integer_divide(quota, size) * blocks_per_epoch
            + partial_epoch_blocks,
        }
    )


def _sample_shard_counts(
    sources: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample each shard's multinomial ``count`` per source. The final shard requests all draws to cover any shortfall.

    Uses lottery sampling: each source owns a contiguous range of tickets, one per draw, and every slot picks
    a ticket uniformly at random.
    """
    active_sources = sources.where(col("n_draws") > 0).select("source_no", "n_draws")
    n_tickets = active_sources.agg(F.sum("n_draws")).first()[0] or 0
    final_shard = n_tickets // blocks_per_shard
    final_counts = active_sources.select(
        lit(final_shard).cast("long").alias("shard"),
        "source_no",
        col("n_draws").alias("count"),
    )
    if not final_shard:
        return final_counts

    bucket = _integer_divide(col("source_no"), KEYS_PER_BUCKET)
    ticket_ranges = with_running_totals(
        active_sources, [], ["source_no"], bucket, {"draws": col("n_draws")}
    )
    first_ticket = col("running_draws") - col("n_draws")
    last_ticket = col("running_draws") - 1
    cells = sequence(
        _integer_divide(first_ticket, _TICKETS_PER_CELL),
        _integer_divide(last_ticket, _TICKETS_PER_CELL),
    )
    ticket = pmod(xxhash64(lit(seed), "id"), lit(n_tickets))
    slots = sources.sparkSession.range(final_shard * blocks_per_shard)
    samples = slots.withColumns(
        {"ticket": ticket, "cell": _integer_divide(ticket, _TICKETS_PER_CELL)}
    )
    matched = samples.join(
        ticket_ranges.withColumn("cell", explode(cells)), "cell"
    ).where(col("ticket").between(first_ticket, last_ticket))
    return (
        matched.groupBy(
            _integer_divide(col("id"), blocks_per_shard).alias("shard"), "source_no"
        )
        .count()
        .unionByName(final_counts)
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Assign each slot of each shard a block from its source and a ``limit`` on the tokens to take from it."""
    bucket = _integer_divide(col("shard"), 256)
    counts = with_running_totals(
        counts, ["source_no"], ["shard"], bucket, {"count": col("count")}
    )
    first_draw = col("running_count") - col("count")
    last_draw = least("running_count", "n_draws") - 1
    draw_ranges = counts.join(sources, "source_no").where(first_draw <= last_draw)
    draws = repartition_across_cores(draw_ranges, "shard").withColumn(
        "draw", explode(sequence(first_draw, last_draw))
    )

    size = col("source_size")
    n_blocks = _integer_divide(size + block_tokens - 1, block_tokens)
    n_full_blocks = _integer_divide(size, block_tokens)
    draws = draws.withColumns(
        {
            "epoch": _integer_divide(col("draw"), n_blocks),
            "index": col("draw") % n_blocks,
        }
    )
    index = col("index")
    key = xxhash64(lit(seed), "source", "epoch")
    # Keep a source's partial block last in every epoch, so the tokens drawn so far can be computed from the index.
    block = when(index < n_full_blocks, permuted(index, n_full_blocks, key)).otherwise(
        index
    )
    limit = least(
        col("quota") - col("epoch") * size - index * block_tokens, lit(block_tokens)
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(key, "draw"), "source_no", "draw"
    )
    slot = row_number().over(shard_window) - 1
    return draws.select(
        "shard",
        slot.alias("slot"),
        "source_no",
        "epoch",
        block.alias("block"),
        limit.alias("limit"),
    )


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. ``placed`` holds each row's ``start`` offset in its source, and ``slots`` maps slots to blocks."""

    docs: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_tokens: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Mapping[str | None, float] | DataFrame,
        total_tokens: int | None = None,
        max_epochs: int = MAX_EPOCHS,
        block_tokens: int = BLOCK_TOKENS,
        blocks_per_shard: int = BLOCKS_PER_SHARD,
        seed: int = 0,
    ) -> Self:
        """Plan a mixture of ``total_tokens``, which defaults to the total size of the weighted sources.

        Each ``source`` contributes its ``compute_capped_targets`` share, rounded to a whole token: excess
        draws are discarded, a final shard covers any shortfall, and the last block drawn is truncated. No
        token is repeated until every token in its source has been used once.

        ``weights`` is either a mapping or, to scale to any number of sources, a materialized table from
        ``assign_source_numbers`` with a ``weight`` column.

        The null source's weight is keyed by None, and sources without a weight contribute nothing. A null
        text has no tokens, and a long text spans multiple blocks. Duplicate rows and rows with a null id
        are treated as ordinary documents. The plan is independent of row order and partitioning, and an
        empty input produces an empty plan.
        """
        if isinstance(weights, Mapping):
            weight_rows = [
                (source_no, source, float(weight))
                for source_no, (source, weight) in enumerate(weights.items())
            ]
            weights = create_local_dataframe(
                docs.sparkSession,
                weight_rows,
                "source_no long, source string, weight double",
            )
        weights = weights.select("source_no", "source", col("weight").cast("double"))
        n_sources, min_weight = weights.agg(count("*"), F.min("weight")).first()
        if (min_weight or 0) < 0 or min(block_tokens, blocks_per_shard) < 1:
            raise ValueError(
                "weights must not be negative, and blocks and shards must not be empty"
            )
        source_lookup = broadcast_if_small(
            weights.select("source_no", col("source").alias("name")), n_sources
        )
        token_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
        rows = docs.select(
            _row_key().alias("key"), "doc_id", "source", token_count.alias("size")
        )
        rows = rows.join(
            source_lookup, col("source").eqNullSafe(col("name")), "left"
        ).drop("name")
        with ScratchSpace() as scratch:
            rows = scratch.table(rows.fillna({"source_no": -1}))
            aggregations = F.sum("size").alias("source_size"), count("*").alias(
                "n_rows"
            )
            totals = scratch.table(
                rows.groupBy("source_no")
                .agg(*aggregations)
                .join(weights, "source_no", "left")
            )
            eligible_size = when(col("source_no") >= 0, col("source_size"))
            available_tokens, max_rows = totals.agg(
                F.sum(eligible_size), F.max("n_rows")
            ).first()
            targets = compute_capped_targets(
                totals,
                (available_tokens or 0) if total_tokens is None else total_tokens,
                max_epochs,
                scratch,
            )
            sources = totals.where(col("source_no") >= 0).join(
                targets["source_no", "target"], "source_no", "left"
            )
            sources = scratch.table(
                _with_draw_counts(
                    sources.drop("weight", "n_rows").fillna({"target": 0.0}),
                    block_tokens,
                )
            )
            counts = scratch.table(
                _sample_shard_counts(sources, blocks_per_shard, seed)
            )
            sources = broadcast_if_small(sources, n_sources)

            # Order documents by hash and bucket on its leading bits, which splits a skewed source evenly.
            bucket_bits = ((max_rows or 0) // KEYS_PER_BUCKET).bit_length() + 6
            rows = rows.withColumn("order", xxhash64(lit(seed), "key"))
            bucket = shiftright("order", 64 - bucket_bits)
            rows = with_running_totals(
                rows, ["source_no"], ["order", "key"], bucket, {"size": col("size")}
            )
            start = col("running_size") - col("size")
            doc_offsets = rows.select(
                "key", "doc_id", "source", "source_no", "size", start.alias("start")
            )
            doc_offsets = doc_offsets.join(
                sources.select("source_no", "source_size", "target"),
                "source_no",
                "left",
            )
            slots = _assign_slots(counts, sources, block_tokens, seed)
            return cls(
                docs,
                materialize_table(doc_offsets),
                materialize_table(slots),
                block_tokens,
            )

    def _pieces(self, doc_offsets: DataFrame) -> DataFrame:
        """Return one span per document and block: ``length`` tokens from token ``first``, at ``offset`` in the block."""
        start = col("start")
        end = col("start") + col("size")
        blocks = sequence(
            _integer_divide(start, self.block_tokens),
            _integer_divide(end - 1, self.block_tokens),
        )
        block_start = col("block") * self.block_tokens
        span_start = greatest(start, block_start)
        span_end = least(end, block_start + self.block_tokens)
        spans = doc_offsets.where(col("size") > 0).withColumn("block", explode(blocks))
        return spans.withColumns(
            {
                "first": span_start - start,
                "offset": span_start - block_start,
                "length": span_end - span_start,
            }
        )

    def spans(self) -> DataFrame:
        """Return the document spans (see ``_pieces``) that fill each ``slot`` of each ``shard``."""
        sampled_spans = self._pieces(self.placed).join(
            self.slots, ["source_no", "block"]
        )
        sampled_spans = sampled_spans.withColumn(
            "length", least("length", col("limit") - col("offset"))
        )
        return sampled_spans.where(col("length") > 0).drop("limit")

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the tokens ``taken``, including repeats."""
        join_keys = ["source_no", "start", "size"]
        tokens_taken = (
            self.spans().groupBy(*join_keys).agg(F.sum("length").alias("taken"))
        )
        rows = self.placed.join(tokens_taken, join_keys, "left").fillna(
            {"taken": 0, "target": 0.0}
        )
        return rows.select("doc_id", "size", "source_size", "target", "taken", "source")

    def blocks(self) -> DataFrame:
        """Return the mixture as packed blocks, with columns ``shard``, ``slot``, ``source`` and ``tokens``."""
        texts = deduplicate_by_key(
            self.docs.select("doc_id", "text", "source"), _row_key()
        )
        tokenized = self.placed.join(texts, "key").withColumn(
            "words", regexp_extract_all("row.text", lit(WORD_PATTERN), 0)
        )
        span = struct(
            "offset", F.slice("words", col("first") + 1, col("length")).alias("tokens")
        )
        tokens = flatten(sort_array(collect_list(span))["tokens"])
        packed = (
            self._pieces(tokenized)
            .groupBy("source_no", "source", "block")
            .agg(tokens.alias("tokens"))
        )
        filled_slots = packed.join(self.slots, ["source_no", "block"])
        return filled_slots.select(
            "shard",
            "slot",
            "source",
            F.slice("tokens", 1, col("limit")).alias("tokens"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per document and epoch in which it is sampled.

        Fully sampled documents are unchanged. For the rest, ``text`` contains only the sampled spans. A
        ``mix_places`` column is added, overwriting any existing one. It records each span's position in the
        mixture and in the text, so that ``split_at_block_boundaries`` can recover the order of a saved mixture.
        """
        group_keys = "key", "start", "size", "epoch"
        preceding_tokens = F.sum("length").over(
            Window.partitionBy(*group_keys).orderBy("first")
        ) - col("length")
        sorted_spans = sort_array(
            collect_list(struct("first", *_PLACEMENT_FIELDS))
        ).alias("stretches")
        is_complete = (F.sum("length") == col("size")).alias("whole")
        doc_epochs = (
            self.spans()
            .withColumn("skipped", preceding_tokens)
            .groupBy(*group_keys)
            .agg(sorted_spans, is_complete)
        )

        def concat_spans(words: Column) -> Column:
            span_words = transform(
                "stretches",
                lambda span: F.slice(words, span["first"] + 1, span["length"]),
            )
            return array_join(flatten(span_words), "")

        # Pass the words as a lambda argument so they are extracted once for all spans, and only when needed.
        words = array(
            regexp_extract_all(
                "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            )
        )
        text = when(col("whole"), col("row.text")).otherwise(
            transform(words, concat_spans)[0]
        )
        rows = deduplicate_by_key(self.docs, _row_key()).join(doc_epochs, "key")
        placements = transform("stretches", lambda span: span.dropFields("first")).cast(
            _PLACEMENTS_TYPE
        )
        return rows.select(
            col("row")
            .withField("text", text)
            .withField(PLACEMENTS_COLUMN, placements)
            .alias("row")
        ).select("row.*")


def split_at_block_boundaries(mixed_docs: DataFrame) -> DataFrame:
    """Split ``Mixture.documents`` at block boundaries into ``doc_id``, ``shard``, ``slot``, ``offset`` and ``text``.

    Each span keeps its trailing whitespace, so concatenating a document's spans reproduces its text. A row
    without placements becomes a single span in shard -1, ordered by id.
    """
    placements = (
        col(PLACEMENTS_COLUMN)
        if (PLACEMENTS_COLUMN, _PLACEMENTS_TYPE) in mixed_docs.dtypes
        else lit(None).cast(_PLACEMENTS_TYPE)
    )
    default_placements = array(
        struct(lit(-1), "doc_id", xxhash64("text"), lit(0), lit(0))
    ).cast(_PLACEMENTS_TYPE)
    rows = mixed_docs.select(
        "doc_id",
        "text",
        when(F.size(placements) > 0, placements)
        .otherwise(default_placements)
        .alias("place"),
    )

    def split_into_spans(words: Column) -> Column:
        return transform(
            "place",
            lambda placement: array_join(
                F.slice(words, placement.skipped + 1, placement.length), ""
            ),
        )

    words = array(
        regexp_extract_all(
            "text", lit(f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
    )
    texts = when(F.size("place") > 1, transform(words, split_into_spans)[0]).otherwise(
        array("text")
    )
    spans = rows.select(
        "doc_id", inline_outer(arrays_zip("place", texts.alias("text")))
    )
    return spans.select("doc_id", "place.shard", "place.slot", "place.offset", "text")
