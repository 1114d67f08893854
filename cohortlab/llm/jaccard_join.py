"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

1. Deduplicate identical texts and count each shingle's document frequency over the distinct texts.
2. Sort each set's shingles rarest first. Two similar sets must share a shingle among their first few,
   called the prefix. Shingles unique to one text cannot match, so most texts are pruned here.
3. Group texts that have the same set size and the same prefix, ignoring unique shingles. Only groups
   are indexed and filtered.
4. Partition the groups into blocks of bounded size. Each task processes one *tile*: two blocks that
   share a prefix shingle. It filters their group pairs, expands them to member pairs and verifies those.

Each tile emits a spanning forest and link counts instead of pairs, so a large family of near-duplicates
is spread over many tasks and never produces a row per pair. Unless link counts are requested, a first
pass joins such a family along a tree of its blocks. Texts in the resulting large components are tagged
in the ``settled`` column and then compared only with texts outside their component, so the cost is
linear rather than quadratic in the family's size.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from cohortlab.llm.components import find_component_roots
from cohortlab.llm.documents import (
    WORD_PATTERN,
    hash_columns,
    select_id_and_text,
    deduplicate_by_key,
    total_text_bytes,
)
from cohortlab.llm.shards import (
    BLOCKS,
    ShardedTable,
    pack_by_key,
    shard_count,
    get_shard_ids,
    sum_by_key,
    union_all,
    unpack_records,
    wave_count,
    with_chunk_ids,
)
from cohortlab.llm.words import (
    RaggedArray,
    hash_words,
    hash_shingles,
    split_text_batches,
)
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import ScratchSpace, materialize_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SHINGLES_PER_BLOCK = 1 << 18
TEXT_BYTES_PER_SHARD = 8 << 20
MAX_WAVES = 3

# Fixed per-text overhead, in shingles, which caps the number of texts in a block.
_TEXT_WEIGHT = 512
# For a family with up to this many blocks, verifying every tile is cheaper than running a first pass.
_SMALL_FAMILY_BLOCKS = 8
_SHINGLES_PER_PRODUCT = 4096
_FREQUENCY = np.dtype([("key", "u8"), ("count", "i8")])


def _prefix_length[Size: (np.ndarray, Column)](size: Size, threshold: Fraction) -> Size:
    scaled_slack = size * (threshold.denominator - threshold.numerator)
    return (
        scaled_slack - scaled_slack % threshold.denominator
    ) / threshold.denominator + 1


def _meets_threshold[Size: (np.ndarray, Column)](
    overlap: Size, size_sum: Size, threshold: Fraction
) -> Size:
    """Return whether the Jaccard similarity meets ``threshold``, using integer arithmetic to avoid rounding."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _count_shared_shingles(
    texts: DataFrame, width: int, n_shards: int, n_waves: int, wave: int
) -> DataFrame:
    """Return packed document frequencies of the shingles in one wave's shards that occur in multiple texts."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = hash_shingles(hash_words(batch["text"]), width)
            shingle_sets = shingle_sets.where(
                get_shard_ids(shingle_sets.values, n_shards) % n_waves == wave
            ).distinct()
            counts = np.rec.fromarrays(
                np.unique(shingle_sets.values, return_counts=True), dtype=_FREQUENCY
            )
            yield from pack_by_key(counts, n_shards).to_batches()

    def merge_counts(blocks: pa.Table) -> pa.Table:
        counts = unpack_records(blocks, _FREQUENCY)
        totals, _ = sum_by_key(counts, counts["key"].copy(), ["count"])
        return pack_by_key(totals[totals["count"] > 1], n_shards)

    return (
        texts.select("text")
        .mapInArrow(count_shingles, BLOCKS)
        .groupBy("shard")
        .applyInArrow(merge_counts, BLOCKS)
    )


def _compute_prefixes(
    texts: DataFrame, width: int, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Compute each text's ``n_shingles`` and, if it can match another text, its ``prefix`` and ``shared`` shingles."""

    def extract_lookup_keys(rows: pa.Table) -> tuple[np.ndarray, tuple]:
        shingle_sets = hash_shingles(hash_words(rows["text"]), width).distinct()
        return shingle_sets.values, (rows.select(["text_id", "copies"]), shingle_sets)

    def build_prefixes(state: tuple, lookup_results: np.ndarray) -> pa.Table:
        rows, shingle_sets = state
        is_shared = lookup_results["count"] > 0
        n_shared_in_prefix = _prefix_length(
            shingle_sets.lengths, threshold
        ) - shingle_sets.sums(~is_shared)
        is_shared &= np.repeat(n_shared_in_prefix > 0, shingle_sets.lengths)
        shared = shingle_sets.where(is_shared)
        row_indices = shared.owners()
        rarest_first = shared.values[
            np.lexsort((lookup_results["count"][is_shared], row_indices))
        ]
        prefixes = RaggedArray(rarest_first.view(np.int64), shared.bounds).where(
            shared.places() < n_shared_in_prefix[row_indices]
        )
        rows = rows.append_column("n_shingles", pa.array(shingle_sets.lengths))
        rows = rows.append_column(
            "prefix", pa.ListArray.from_arrays(prefixes.bounds, prefixes.values)
        )
        return rows.append_column("shared", shared.to_binary())

    n_shards = shard_count(total_text_bytes(texts), TEXT_BYTES_PER_SHARD)
    n_waves = wave_count(texts.sparkSession, n_shards, MAX_WAVES)
    shingle_counts = union_all(
        scratch.table(_count_shared_shingles(texts, width, n_shards, n_waves, wave))
        for wave in range(n_waves)
    )
    frequencies = ShardedTable(shingle_counts, _FREQUENCY, n_shards)
    chunks = texts.select("chunk", "text_id", "copies", "text")
    wave_inputs = (
        chunks.where(pmod(xxhash64("chunk"), lit(n_waves)) == wave)
        for wave in range(n_waves)
    )
    schema = (
        "text_id long, copies long, n_shingles long, prefix array<long>, shared binary"
    )
    return union_all(
        scratch.table(
            frequencies.join(
                wave_df, ["count"], extract_lookup_keys, build_prefixes, schema
            )
        )
        for wave_df in wave_inputs
    )


def _block_fill_fraction(block_size: int) -> Column:
    """Return the fraction of a block that one text occupies."""
    return least((col("n_shingles") + _TEXT_WEIGHT) / block_size, lit(1.0))


def _with_group_key(texts: DataFrame) -> DataFrame:
    return texts.withColumn("group", hash_columns("n_shingles", "prefix", "settled"))


def _assign_groups_to_blocks(
    members: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per group, with the columns needed to compute each member's ``_block_key``.

    A group's ``anchor`` is its ``settled`` component if it has one, otherwise its prefix shingle that occurs
    in the most prefixes. Groups with the same anchor share ``n_blocks`` blocks, which co-locates a family
    of near-duplicates in few blocks.
    """
    group_attributes = [
        first(name).alias(name) for name in ("n_shingles", "prefix", "settled")
    ]
    groups = scratch.table(
        members.groupBy("group").agg(*group_attributes, count("*").alias("members"))
    )
    postings = groups.select("group", explode("prefix").alias("shingle"))
    shingle_counts = scratch.table(postings.groupBy("shingle").count())
    most_frequent = F.max(struct("count", "shingle"))["shingle"]
    anchors = (
        postings.join(shingle_counts, "shingle")
        .groupBy("group")
        .agg(most_frequent.alias("anchor"))
    )
    load = col("members") * _block_fill_fraction(block_size)
    placement_columns = {
        "anchor": coalesce("settled", "anchor"),
        "n_slices": ceil(load),
    }
    anchored_groups = scratch.table(
        groups.join(anchors, "group").withColumns(placement_columns)
    )
    blocks_per_anchor = scratch.table(
        anchored_groups.groupBy("anchor").agg(ceil(F.sum(load)).alias("n_blocks"))
    )
    return scratch.table(anchored_groups.join(blocks_per_anchor, "anchor"))


def _block_number(slice_no: Column) -> Column:
    """Map one of a group's ``n_slices`` slices to a block number within the group's anchor."""
    return pmod(F.hash("group") + slice_no, "n_blocks")


def _block_key(block_no: Column | str) -> Column:
    return xxhash64("anchor", block_no)


def _split_groups_into_slices(groups: DataFrame) -> DataFrame:
    slices = groups.withColumn(
        "slice_no", explode(sequence(lit(0), col("n_slices") - 1))
    )
    return slices.withColumn("block_no", _block_number(col("slice_no")))


def _build_tree_tiles(groups: DataFrame) -> DataFrame:
    """Pair each block with itself and with its parent in a binary tree of its anchor's blocks."""
    blocks = _split_groups_into_slices(groups).select("anchor", "block_no").distinct()
    self_and_parent = explode(
        array_distinct(array("block_no", shiftright("block_no", 1)))
    )
    return (
        blocks.withColumn("partner", self_and_parent)
        .select(_block_key("partner"), _block_key("block_no"))
        .toDF("left", "right")
    )


def _find_candidate_tiles(
    groups: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return the block pairs that share a prefix shingle and pass the positional filter.

    ``party`` is a block's ``settled`` component if it has one, otherwise the block itself. Blocks in the same
    component are already connected, so they are never paired.
    """
    blocks = _split_groups_into_slices(groups).withColumn(
        "block", _block_key("block_no")
    )
    postings = blocks.select("*", posexplode("prefix").alias("place", "shingle"))
    n_preceding = (
        _prefix_length(col("n_shingles"), threshold).cast("long")
        - F.size("prefix")
        + col("place")
    )
    inverted_index = scratch.table(
        postings.groupBy(
            "shingle", coalesce("settled", "block").alias("party"), "block"
        ).agg(
            F.min("n_shingles").alias("size"),
            F.max(col("n_shingles") - n_preceding).alias("remaining"),
            F.sum("members").alias("members"),
        )
    )
    positional_filter = _meets_threshold(
        least("a.remaining", "b.remaining"), col("a.size") + col("b.size"), threshold
    )
    right_index = inverted_index.withColumnRenamed("party", "rival")
    left_candidates = inverted_index.join(
        right_index.select("shingle", "rival").distinct(), "shingle"
    ).where("party < rival")
    cross_block_pairs = (
        left_candidates.alias("a")
        .join(right_index.alias("b"), ["shingle", "rival"])
        .where(positional_filter)
    )
    self_pairs = inverted_index.where(
        (col("members") > 1) & (col("party") == col("block"))
    ).select("block", "block")
    return (
        cross_block_pairs.select("a.block", "b.block")
        .toDF("left", "right")
        .union(self_pairs)
        .distinct()
    )


def _intersection_sizes(shingle_sets: RaggedArray) -> np.ndarray:
    """Compute the pairwise intersection sizes of the rows by multiplying their incidence matrix by its transpose."""
    _, shingle_ids, frequencies = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    entry_mask = is_shared[shingle_ids]
    rows = shingle_sets.owners()[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[entry_mask]]
    overlaps = np.zeros((shingle_sets.n_rows, shingle_sets.n_rows), np.int64)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (shingle_sets.n_rows, min(_SHINGLES_PER_PRODUCT, n_columns - start)),
            np.float32,
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _candidate_pair_mask(
    members: pa.Table, shingle_sets: RaggedArray, threshold: Fraction
) -> np.ndarray:
    """Apply the prefix and size filters to group pairs, and expand the result to a mask over member pairs."""
    group_ids = members["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(group_ids, return_index=True)
    prefixes = members["prefix"].combine_chunks().take(first_indices)
    is_candidate = (
        _intersection_sizes(
            RaggedArray(prefixes.values.to_numpy(), prefixes.offsets.to_numpy())
        )
        > 0
    )
    np.fill_diagonal(is_candidate, True)
    sizes = members["n_shingles"].to_numpy()[first_indices]
    n_shared = shingle_sets.lengths[first_indices]
    is_candidate &= _meets_threshold(
        np.minimum.outer(n_shared, n_shared), np.add.outer(sizes, sizes), threshold
    )
    return is_candidate[np.ix_(group_ids, group_ids)]


def _propagate_min_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while True:
        min_ids = np.where(adjacency, ids, ids[:, None]).min(
            axis=1, initial=np.iinfo(np.int64).max
        )
        if np.array_equal(min_ids, ids):
            return ids
        ids = min_ids


def _verify_tile(members: pa.Table, threshold: Fraction) -> pa.Table:
    """For each text with a link in this tile, return its local component ``root`` and its number of linked documents."""
    shingle_sets = RaggedArray.of_binary(members["shared"], np.uint64)
    ids, sizes, copies = (
        members[name].to_numpy() for name in ("text_id", "n_shingles", "copies")
    )
    join_sides = (
        ids
        if members["left"][0] == members["right"][0]
        else members["block"].to_numpy()
    )
    candidates = _candidate_pair_mask(
        members, shingle_sets, threshold
    ) & np.not_equal.outer(join_sides, join_sides)
    candidate_rows = np.flatnonzero(candidates.any(axis=1))
    ids = ids[candidate_rows]
    sizes = sizes[candidate_rows]
    copies = copies[candidate_rows]
    adjacency = _meets_threshold(
        _intersection_sizes(shingle_sets.take(candidate_rows)),
        np.add.outer(sizes, sizes),
        threshold,
    )
    adjacency &= candidates[np.ix_(candidate_rows, candidate_rows)]
    links = pa.table(
        {
            "text_id": ids,
            "root": _propagate_min_ids(ids, adjacency),
            "n_links": adjacency @ copies,
        }
    )
    return links.filter(adjacency.any(axis=1))


def _verified(
    members: DataFrame,
    groups: DataFrame,
    tiles: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    tile_blocks = explode(array_distinct(array("left", "right")))
    tiles = scratch.table(tiles.withColumn("block", tile_blocks))
    block_members = members.join(
        broadcast_if_small(groups.select("group", "anchor", "n_blocks", "n_slices")),
        "group",
    )
    block_members = block_members.withColumn(
        "block", _block_key(_block_number(pmod(xxhash64("text_id"), "n_slices")))
    )
    tile_members = block_members.drop("anchor", "n_blocks", "n_slices", "settled").join(
        broadcast_if_small(tiles), "block"
    )
    schema = "text_id long, root long, n_links long"
    verified_links = tile_members.groupBy("left", "right").applyInArrow(
        lambda tile: _verify_tile(tile, threshold), schema
    )
    return scratch.table(verified_links)


def _find_large_components(
    texts: DataFrame, links: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """For each text in a connected component larger than one block, return the component's root as ``settled``."""
    roots = find_component_roots(
        links.select("text_id", "root"), scratch
    ).withColumnRenamed("node", "text_id")
    root = coalesce("root", "text_id").alias("settled")
    text_components = scratch.table(
        texts.join(roots, "text_id", "left").select("text_id", "n_shingles", root)
    )
    large_components = scratch.table(
        text_components.groupBy("settled")
        .agg(F.sum(_block_fill_fraction(block_size)).alias("load"))
        .where("load > 1")
    )
    return scratch.table(
        text_components.join(broadcast_if_small(large_components), "settled").select(
            "text_id", "settled"
        )
    )


def _find_similarity_links(
    prefixes: DataFrame,
    threshold: Fraction,
    block_size: int,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    texts = prefixes.where(F.size("prefix") > 0)
    members = _with_group_key(texts.withColumn("settled", lit(None).cast("long")))
    groups = _assign_groups_to_blocks(members, block_size, scratch)
    large_family_groups = groups.where(col("n_blocks") > _SMALL_FAMILY_BLOCKS)
    if count_links or large_family_groups.isEmpty():
        return _verified(
            members,
            groups,
            _find_candidate_tiles(groups, threshold, scratch),
            threshold,
            scratch,
        )

    first_pass_links = _verified(
        members,
        large_family_groups,
        _build_tree_tiles(large_family_groups),
        threshold,
        scratch,
    )
    large_components = _find_large_components(
        texts, first_pass_links, block_size, scratch
    )
    members = _with_group_key(
        texts.join(broadcast_if_small(large_components), "text_id", "left")
    )
    groups = _assign_groups_to_blocks(members, block_size, scratch)
    return first_pass_links.union(
        _verified(
            members,
            groups,
            _find_candidate_tiles(groups, threshold, scratch),
            threshold,
            scratch,
        )
    )


def _cluster_distinct_texts(
    docs: DataFrame,
    width: int,
    min_similarity: float,
    block_size: int,
    count_links: bool,
) -> DataFrame:
    """Return one row per distinct text that contains at least one word.

    ``first`` holds the smallest document id in the text's component and that document's text key.
    If ``count_links`` is false, ``n_links`` only indicates whether the text has any links.
    """
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    non_blank_docs = select_id_and_text(docs).where(col("text").rlike(WORD_PATTERN))
    distinct_texts = non_blank_docs.groupBy(hash_columns("text").alias("key")).agg(
        first("text").alias("text"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
    )
    with ScratchSpace() as scratch:
        texts = scratch.table(
            with_chunk_ids(
                distinct_texts.withColumn("text_id", monotonically_increasing_id())
            )
        )
        prefixes = _compute_prefixes(texts, width, threshold, scratch)
        links = _find_similarity_links(
            prefixes, threshold, block_size, count_links, scratch
        )
        roots = find_component_roots(
            links.select("text_id", "root"), scratch
        ).withColumnRenamed("node", "text_id")
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key").alias(
            "own"
        )
        text_stats = scratch.table(
            texts.select("text_id", "key", sort_key)
            .join(prefixes.select("text_id", "copies", "n_shingles"), "text_id")
            .join(
                links.groupBy("text_id").agg(F.sum("n_links").alias("n_links")),
                "text_id",
                "left",
            )
            .join(roots, "text_id", "left")
            .withColumn("root", coalesce("root", "text_id"))
        )
        representatives = scratch.table(
            text_stats.dropna(subset="n_links")
            .groupBy("root")
            .agg(F.min("own").alias("first"))
        )
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        columns = (
            "key",
            "n_shingles",
            coalesce("first", "own").alias("first"),
            n_links.alias("n_links"),
        )
        return materialize_table(
            text_stats.join(broadcast_if_small(representatives), "root", "left").select(
                *columns
            )
        )


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row of ``docs``.

    Each text is split on ASCII whitespace, with A to Z lowercased, into a set of distinct word shingles.
    A text with fewer than ``shingle_words`` words forms a single shingle. Two rows are linked if their
    Jaccard similarity is greater than or equal to ``min_similarity``. ``component_id`` is the smallest
    id in the row's connected component, and ``n_links`` is the number of other rows linked directly.
    Texts are never truncated. Counting links compares every pair in a family of near-duplicates. With
    ``count_links=False``, ``n_links`` is omitted and the same components are found at a cost linear in
    the family's size.

    A null or blank text has an empty set and no links. Duplicate rows link to each other and are all
    returned. Rows with a null id are clustered, but ``component_id`` is null only if the component has
    no other id. Empty input returns no rows. ``shingles_per_block`` controls task size and does not
    affect the result.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_words, min_similarity, shingles_per_block, count_links
    )
    doc_keys = select_id_and_text(docs).select(
        "doc_id", hash_columns("text").alias("key")
    )
    clustered_docs = doc_keys.join(clusters, "key", "left").select(
        "doc_id",
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return clustered_docs if count_links else clustered_docs.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_jaccard`` component, preserving all columns.

    If several rows tie on the id, exactly one is kept. Rows with null or blank text have no links, so all are kept.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_words, min_similarity, SHINGLES_PER_BLOCK, count_links=False
    )
    linked_texts = broadcast_if_small(
        clusters.where(col("n_links") > 0).select("key", "first")
    )
    keyed = docs.select(hash_columns("text").alias("key"), struct("*").alias("row"))
    is_representative = (col("key") == col("first.key")) & col("row.doc_id").eqNullSafe(
        col("first.doc_id")
    )
    representatives = deduplicate_by_key(
        keyed.join(linked_texts, "key").where(is_representative).select("row.*"),
        hash_columns("text"),
    )
    return (
        keyed.join(linked_texts, "key", "left_anti")
        .unionByName(representatives)
        .select("row.*")
    )
