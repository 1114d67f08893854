"""Find candidate pairs of near-duplicate lines using SimHash (Charikar, 2002) fingerprints of line segments.

A single SimHash of a whole line only finds lines that are nearly equal, since every edit may flip any bit.
Instead, each line gets several fingerprints, one for the segment around each *anchor*. An anchor is either end
of the line or a content-defined position, selected by the hash of the characters there, so that similar lines
get the same anchors even when shifted. The character shingles before the anchor produce the first block of the
fingerprint, and those after it produce the second. An edit therefore affects only one block, and by the
pigeonhole principle two segments that are one edit apart agree in the other. Two lines are a candidate pair
if one block is equal and the full fingerprints are close in Hamming distance.

A common phrase or a cluster of variants produces a large bucket, so candidates are generated in two stages.
First, each bucket is sorted by the other block and then by line length, and all pairs are compared within a
sliding window of ``PART_SIZE`` entries. This fully covers small buckets and connects a large cluster at a cost
linear in its size. Second, the remaining pairs in large buckets are compared in tiles, skipping lines that are
already connected. The resulting components are exactly those of an all-pairs comparison in every bucket. The
number of remaining pairs is quadratic in the number of lines sharing a phrase, so they are never materialized
as rows: lines are shuffled to their tiles and compared there, and only the links are returned.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortlab.llm.edit_distance import max_edit_distance, are_similar_rows
from cohortlab.llm.shards import (
    BLOCKS,
    pack_records,
    shard_count,
    get_shard_ids,
    union_all,
    unpack_records,
)
from cohortlab.llm.words import (
    GOLDEN_RATIO_64,
    RaggedArray,
    to_code_points,
    mix64,
    opens_run,
    split_text_batches,
)
from cohortlab.operators.skew import (
    BROADCAST_ROWS,
    broadcast_if_small,
    repartition_across_cores,
)
from cohortlab.workspace import ScratchSpace

BLOCK_BITS = 60
MAX_HAMMING = 17
PART_SIZE = 4
# Number of anchors per doubling of a line's length, in addition to its two ends.
ANCHORS_PER_DOUBLING = 1.5
# Buckets are sorted per shard, in sequential waves so that each frees its shuffle files before the next starts.
LINES_PER_SHARD, MAX_WAVES = 1 << 16, 2
# Buckets with more entries than this are split across shards.
ENTRIES_PER_BUCKET = 1 << 14
# Approximate number of a large bucket's entries that a task keeps in memory while streaming the others.
ENTRIES_PER_TILE = 1 << 9

# A segment indexed by one block (``key``), with the other block stored as ``rest``. Fields are in bucket sort order.
ENTRY = np.dtype(
    [
        ("key", "u8"),
        ("rest", "u8"),
        ("length", "i4"),
        ("middle", "i4"),
        ("line_id", "i8"),
    ]
)

_ANCHOR, _WIDEST_BLOCK = 5, 12
_BATCH_BYTES, _BATCHES_PER_BLOCK = 1 << 19, 64
# Each bit's vote count fits in a 4-bit lane whose top bit gives the majority, so one sum covers 15 bits.
_LANES = int("1" * (BLOCK_BITS // 4), 16)
# Lookup table of each shingle's hash bits, spread across the lanes of four integers.
_VOTES = (
    mix64(np.arange(1 << 16, dtype=np.uint64) + GOLDEN_RATIO_64)[:, None]
    >> np.arange(4, dtype=np.uint64)
    & _LANES
)
# Lines up to this length skip the Hamming filter: edit distance is cheap, and one edit can change a whole block.
_SHORT_LINE = 32
# Sample one in this many entries to estimate the number of waves needed for all pairs.
_SAMPLE_STEP = 8
_COMPARISONS_AT_ONCE = 1 << 17
_MEETINGS_AT_ONCE = 1 << 17
# Size overhead of a tile entry, excluding its text.
_ENTRY_SIZE = 48
_PAIR = "a long, b long"
_PAIR_OR_STRETCH = (
    f"{_PAIR}, key long, rest long, length long, line_id long, first long, last long"
)


class LineBuckets(NamedTuple):
    """First-stage candidate pairs (``neighbours``) and the segments that need further comparison (``crowded``).

    Each pair has line ids ``a < b`` and the ``length`` of its longer line. Both DataFrames are backed by the
    materialized ``tables``.
    """

    neighbours: DataFrame
    crowded: DataFrame
    tables: list[DataFrame]


def _simhash_blocks(
    shingles: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of the two-character shingles within ``widths`` characters of each start offset."""
    blocks = np.empty(len(starts), np.uint64)
    for width in range(2, _WIDEST_BLOCK + 1, 2):
        indices = np.flatnonzero(widths == width)
        bias = (8 - width // 2) * _LANES
        votes = _VOTES.take(
            shingles[np.arange(width - 1)[:, None] + starts[indices]], axis=0
        )
        majorities = (bias + votes.sum(axis=0)) & _LANES << 3
        blocks[indices] = sum(majorities[:, bit] >> 3 - bit for bit in range(4))
    return blocks


def _select_anchors(
    lines: RaggedArray, octets: np.ndarray, anchors_per_doubling: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's line index, its position in that line, and a one-byte tag from its hash."""
    lengths = lines.lengths
    rows = np.arange(lines.n_rows)
    hashes = octets << 8 * (8 - _ANCHOR)
    hashes *= np.uint64(GOLDEN_RATIO_64)
    thresholds = (
        np.minimum(anchors_per_doubling * np.log2(lengths) / lengths, 1) * 0xFFFFFFFF
    ).astype(np.uint32)
    selected = np.flatnonzero(
        hashes.view("<u4")[1::2] <= np.repeat(thresholds, lengths)
    )
    line_indices = np.searchsorted(lines.bounds, selected, "right") - 1
    in_bounds = selected + _ANCHOR <= lines.bounds[line_indices + 1]
    selected = selected[in_bounds]
    line_indices = line_indices[in_bounds]
    zeros = np.zeros_like(rows)
    positions = selected - lines.bounds[line_indices] + (_ANCHOR + 1) // 2
    tags = (mix64(hashes[selected]) >> 56).view(np.int64)
    return (
        np.r_[line_indices, rows, rows],
        np.r_[positions, zeros, lengths],
        np.r_[tags, zeros, zeros + 1],
    )


def build_block_entries(
    lines: pa.RecordBatch, anchors_per_doubling: float, wave: int = 0, waves: int = 1
) -> np.ndarray:
    """Build two ``ENTRY`` records per segment of each ``line_id``'s ``text``, for the anchors assigned to ``wave``.

    Longer lines use wider blocks. The length at which the width increases differs per anchor, so lines of
    similar length use the same width for most anchors. Lines shorter than four characters have no segments.
    """
    lines = lines.filter(pc.greater_equal(pc.utf8_length(lines["text"]), 4))
    texts = to_code_points(lines["text"])
    char_bytes = np.pad((texts.values ^ texts.values >> 8).astype(np.uint8), (0, 8))
    # Overlapping strided views: element i holds the characters starting at offset i.
    octets, shingles = (
        np.ndarray(len(texts.values), dtype, char_bytes, strides=1)
        for dtype in ("<u8", "<u2")
    )
    anchors = np.stack(_select_anchors(texts, octets, anchors_per_doubling))
    line_indices, positions, tags = anchors.compress(anchors[2] % waves == wave, axis=1)
    lengths = texts.lengths[line_indices]
    widths = (2 * (np.log2(lengths) + tags / 256).astype(np.int64) - 4).clip(
        2, _WIDEST_BLOCK
    )
    starts = (positions - widths).clip(0, lengths - 2 * widths)
    blocks = np.stack(
        [
            _simhash_blocks(
                shingles, texts.bounds[line_indices] + starts + side * widths, widths
            )
            for side in (0, 1)
        ]
    )

    entries = np.empty(blocks.shape, ENTRY)
    entries["key"], entries["rest"] = (
        mix64(mix64(blocks) + (2 * tags + [[0], [1]]).view(np.uint64)),
        blocks[::-1],
    )
    entries["length"], entries["middle"] = lengths, starts + widths
    entries["line_id"] = lines["line_id"].to_numpy()[line_indices]
    return entries.ravel()


def _find_neighbour_pairs(entries: np.ndarray, min_similarity: float) -> pa.Table:
    """Return distinct line pairs ``a < b`` whose sorted entries match within a sliding window of ``PART_SIZE``."""
    left, right = (
        np.concatenate(sides)
        for sides in zip(*((entries[n:], entries[:-n]) for n in range(1, PART_SIZE)))
    )

    # Lower bound on the edit distance: the edits needed before and after the two segments to align them.
    shift = left["middle"] - right["middle"]
    max_length = np.maximum(left["length"], right["length"])
    within_edit_limit = np.abs(shift) + np.abs(
        left["length"] - right["length"] - shift
    ) <= max_edit_distance(max_length, min_similarity)
    is_close = (np.bitwise_count(left["rest"] ^ right["rest"]) <= MAX_HAMMING) | (
        max_length <= _SHORT_LINE
    )
    is_candidate = (
        (left["key"] == right["key"])
        & (left["line_id"] != right["line_id"])
        & within_edit_limit
        & is_close
    )
    a, b = np.sort(
        [left["line_id"][is_candidate], right["line_id"][is_candidate]], axis=0
    )
    pairs = pa.table(
        {"a": a, "b": b, "length": max_length[is_candidate].astype(np.int64)}
    )
    return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])


def _spans_multiple_shards(keys: np.ndarray, skewed_buckets: pa.Table) -> np.ndarray:
    """Return a mask of the keys whose buckets are split across shards."""
    return pc.is_in(pa.array(keys.view(np.int64)), skewed_buckets["key"]).to_numpy(
        zero_copy_only=False
    )


def _find_large_bucket_entries(
    entries: np.ndarray, size: int, skewed_buckets: pa.Table
) -> np.ndarray:
    """Return the indices of entries whose bucket has more than ``size`` entries in this shard or spans shards."""
    order = np.argsort(entries["key"])
    keys = entries["key"][order]
    starts = np.flatnonzero(opens_run(keys))
    sizes = np.diff(starts, append=len(keys))
    return order[
        np.repeat(
            (sizes > size) | _spans_multiple_shards(keys[starts], skewed_buckets), sizes
        )
    ]


def _entries_to_segments(entries: np.ndarray, indices: np.ndarray) -> pa.Table:
    """Convert the entries at ``indices`` to segment rows.

    A segment repeated within a line is deduplicated to one row, with its ``first`` and ``last`` midpoints.
    """
    rows = pa.table(
        {name: entries[name][indices].astype(np.int64) for name in ENTRY.names}
        | {"place": indices}
    )
    grouped = rows.group_by(["key", "rest", "length", "line_id"], use_threads=False)
    segments = grouped.aggregate(
        [("middle", "min"), ("middle", "max"), ("place", "min")]
    )
    return segments.rename_columns(
        {"middle_min": "first", "middle_max": "last", "place_min": "place"}
    ).sort_by("place")


def _columns_to_numpy(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row in its run."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def _find_matching_segments(
    segments: pa.Table | pa.RecordBatch,
    starts: np.ndarray,
    counts: np.ndarray,
    min_similarity: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each row with the ``counts`` rows beginning at its ``starts``, and yield matching indices in chunks.

    Applies the same filters as ``_find_neighbour_pairs``, using the most favourable shift between midpoints.
    """
    rest, length, first, last = _columns_to_numpy(
        segments, "rest", "length", "first", "last"
    )
    offsets = np.cumsum(counts) - counts
    is_short = length <= _SHORT_LINE
    for low, high in itertools.pairwise(
        [*np.flatnonzero(opens_run(offsets // _COMPARISONS_AT_ONCE)), len(counts)]
    ):
        left = np.repeat(np.arange(low, high), counts[low:high])
        right = np.repeat(
            starts[low:high] - offsets[low:high] + offsets[low], counts[low:high]
        ) + np.arange(len(left))
        is_close = (np.bitwise_count(rest[left] ^ rest[right]) <= MAX_HAMMING) | (
            is_short[left] & is_short[right]
        )
        left, right = left[is_close], right[is_close]
        length_diff = length[left] - length[right]
        max_length = np.maximum(length[left], length[right])
        shift = np.maximum(
            first[left] - last[right], np.minimum(last[left] - first[right], 0)
        )
        within_edit_limit = np.abs(shift) + np.abs(
            length_diff - shift
        ) <= max_edit_distance(max_length, min_similarity)
        yield left[within_edit_limit], right[within_edit_limit]


def _find_unresolved_segments(
    segments: pa.Table, min_similarity: float, skewed_buckets: pa.Table
) -> pa.Table:
    """Return segments with matches the sliding window may miss, plus all those in buckets too large to check here."""
    key, line_id, position, first, last = _columns_to_numpy(
        segments, "key", "line_id", "place", "first", "last"
    )
    starts = _run_start_indices(opens_run(key))
    is_repeated = first != last
    is_unresolved = (
        np.bincount(starts)[starts] > ENTRIES_PER_TILE
    ) | _spans_multiple_shards(key, skewed_buckets)
    preceding_counts = np.where(is_unresolved, 0, np.arange(len(key)) - starts)
    for left, right in _find_matching_segments(
        segments, starts, preceding_counts, min_similarity
    ):
        is_new = (
            (position[left] - position[right] >= PART_SIZE)
            | is_repeated[left]
            | is_repeated[right]
        )
        is_new &= line_id[left] != line_id[right]
        is_unresolved[left[is_new]] = is_unresolved[right[is_new]] = True
    return segments.drop_columns("place").filter(is_unresolved)


def _find_skewed_buckets(lines: DataFrame, anchors_per_doubling: float) -> pa.Table:
    """Sample the lines to find buckets too large for one task, returning each ``key`` and its number of ``parts``."""

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "key": build_block_entries(batch, anchors_per_doubling)["key"].view(
                        np.int64
                    )
                }
            )

    sampled_keys = lines.where(
        xxhash64("line_id") / 2.0**64 + 0.5 <= 16 / ENTRIES_PER_BUCKET
    ).mapInArrow(extract_keys, "key long")
    part_counts = (
        sampled_keys.groupBy("key")
        .agg(floor(count("*") / 8).alias("parts"))
        .where(col("parts") > 1)
    )
    return part_counts.orderBy(desc("parts"), "key").limit(BROADCAST_ROWS).toArrow()


def _salt_skewed_keys(entries: np.ndarray, skewed_buckets: pa.Table) -> np.ndarray:
    """Return the entry keys, salted by line id range for skewed buckets.

    Range boundaries differ per bucket, so a cluster of similar lines stays connected.
    """
    keys = entries["key"].copy()
    bucket_indices = pc.index_in(pa.array(keys.view(np.int64)), skewed_buckets["key"])
    skewed = np.flatnonzero(bucket_indices.is_valid())
    n_parts = skewed_buckets["parts"].take(bucket_indices.drop_null()).to_numpy()
    keys[skewed] = mix64(
        keys[skewed]
        + (
            (entries["line_id"][skewed] / 2**64 + 1) * n_parts + keys[skewed] / 2**64
        ).astype("u8")
    )
    return keys


def build_buckets(
    lines: DataFrame,
    min_similarity: float,
    scratch: ScratchSpace,
    anchors_per_doubling: float = ANCHORS_PER_DOUBLING,
) -> LineBuckets:
    """Bucket ``lines`` by fingerprint block and materialize the first-stage results in ``scratch``.

    ``lines`` must be materialized and distinct, with hashes as ids.
    """
    lines = lines.select("line_id", col("line").alias("text"))
    n_shards = shard_count(lines.count() * anchors_per_doubling, LINES_PER_SHARD)
    waves = min(n_shards, MAX_WAVES)
    skewed_buckets = _find_skewed_buckets(
        lines if n_shards > 1 else lines.limit(0), anchors_per_doubling
    )

    def match_shard(blocks: pa.Table) -> pa.Table:
        entries = unpack_records(blocks, ENTRY)
        entries = entries.take(_find_large_bucket_entries(entries, 1, skewed_buckets))
        entries = entries.take(
            np.lexsort([entries[name] for name in reversed(ENTRY.names)])
        )
        segments = _entries_to_segments(
            entries, _find_large_bucket_entries(entries, PART_SIZE, skewed_buckets)
        )
        shard_results = _find_neighbour_pairs(
            entries, min_similarity
        ), _find_unresolved_segments(segments, min_similarity, skewed_buckets)
        return pa.concat_tables(shard_results, promote_options="default")

    def process_wave(wave: int) -> DataFrame:
        def partition_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in itertools.batched(
                split_text_batches(batches, _BATCH_BYTES), _BATCHES_PER_BLOCK
            ):
                entries = np.concatenate(
                    [
                        build_block_entries(batch, anchors_per_doubling, wave, waves)
                        for batch in chunk
                    ]
                )
                yield from pack_records(
                    entries,
                    get_shard_ids(_salt_skewed_keys(entries, skewed_buckets), n_shards),
                ).to_batches()

        return scratch.table(
            lines.mapInArrow(partition_entries, BLOCKS)
            .groupBy("shard")
            .applyInArrow(match_shard, _PAIR_OR_STRETCH)
        )

    tables = list(map(process_wave, range(waves)))
    results = union_all(tables)
    neighbours = results.select("a", "b", "length").dropna().distinct()
    return LineBuckets(neighbours, results.where(isnull("a")).drop("a", "b"), tables)


def candidate_pairs(
    lines: DataFrame,
    min_similarity: float,
    scratch: ScratchSpace,
    anchors_per_doubling: float = ANCHORS_PER_DOUBLING,
) -> DataFrame:
    """Return only the first-stage candidate pairs, whose count scales with the number of ``lines``."""
    return build_buckets(
        lines, min_similarity, scratch, anchors_per_doubling
    ).neighbours.select("a", "b")


def find_unresolved_entries(
    buckets: LineBuckets, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the segments of large buckets that span multiple connected components in the materialized ``roots``.

    Adds the line's ``root``, the bucket's number of ``tiles``, and a ``seeks`` flag that marks probe entries.
    Only lines outside the bucket's largest component probe for matches, so a single-component bucket needs no
    comparisons. The result is materialized in ``scratch``, and the tables backing ``buckets`` are released.
    """
    with_roots = buckets.crowded.join(
        broadcast_if_small(roots.toDF("line_id", "root")), "line_id", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "line_id"))
    component_sizes = with_roots.groupBy("key", "root").agg(count("*").alias("size"))
    bucket_stats = component_sizes.groupBy("key").agg(
        count("*").alias("groups"),
        max_by("root", "size").alias("largest"),
        ceil(F.sum("size") / ENTRIES_PER_TILE).alias("tiles"),
    )
    unresolved_buckets = scratch.table(
        bucket_stats.where(col("groups") > 1).drop("groups")
    )
    entries = with_roots.join(broadcast_if_small(unresolved_buckets), "key").withColumn(
        "seeks", col("root") != col("largest")
    )
    entries = scratch.replace(unresolved_buckets, entries.drop("largest"))
    for table in buckets.tables:
        scratch.release(table)
    return entries


def _home_tile(tiles: Column) -> Column:
    return pmod(xxhash64("line_id"), tiles)


def _target_tiles(entry: Column, wave: int, waves: int) -> Column:
    """Return an entry's target tiles in ``wave``, or null if none. A bucket's tiles are assigned to waves round-robin."""
    first_tile = pmod(wave - pmod(entry["key"], waves), waves)
    home_tile = _home_tile(entry["tiles"])
    wave_tiles = sequence(first_tile, entry["tiles"] - 1, lit(waves))
    return when(entry["seeks"] & (first_tile < entry["tiles"]), wave_tiles).when(
        home_tile % waves == first_tile, array(home_tile)
    )


def _in_tiles(entries: DataFrame, wave: int = 0, waves: int = 1) -> DataFrame:
    """Partition entries into the tiles of a wave.

    Each tile is sorted with its home entries (``hosts``) first, followed by all the bucket's other probe entries.
    """
    tiled = entries.withColumn(
        "tile", explode(_target_tiles(struct("key", "tiles", "seeks"), wave, waves))
    )
    tiled = tiled.withColumn("hosts", col("tile") == _home_tile(col("tiles"))).drop(
        "tiles"
    )
    return repartition_across_cores(tiled, "key", "tile").sortWithinPartitions(
        "key", "tile", desc("hosts"), "seeks"
    )


def _find_tile_pairs(
    batches: Iterable[pa.RecordBatch], min_similarity: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of ``_in_tiles`` rows, each with a 2 x N array of row indices of matching, unconnected pairs."""
    carryover = []
    for batch in filter(len, batches):
        rows, matches = pa.concat_batches([*carryover, batch]), []
        key, tile, is_home, is_probe, line_id, root = _columns_to_numpy(
            rows, "key", "tile", "hosts", "seeks", "line_id", "root"
        )
        starts = _run_start_indices(opens_run(key) | opens_run(tile))
        n_home_before = np.cumsum(is_home) - is_home
        counts = (n_home_before - n_home_before[starts]) * is_probe
        counts[: len(rows) - len(batch)] = 0
        for left, right in _find_matching_segments(
            rows, starts, counts, min_similarity
        ):
            # Two probe entries with different home tiles are compared in both tiles, so keep only one direction.
            is_candidate = (root[left] != root[right]) & (
                is_home[left] | ~is_probe[right] | (line_id[left] < line_id[right])
            )
            matches.append(np.stack([left[is_candidate], right[is_candidate]]))
            if sum(pairs.shape[1] for pairs in matches) >= _MEETINGS_AT_ONCE:
                yield rows, np.hstack(matches)
                matches = []
        if matches:
            yield rows, np.hstack(matches)
        carryover = [rows.slice(starts[-1], is_home[starts[-1] :].sum())]


def _to_distinct_id_pairs(ids: pa.Array, pairs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(np.sort(ids.to_numpy()[pairs], axis=0), axis=1)), ["a", "b"]
    )


def iter_remaining_pairs(
    entries: DataFrame, min_similarity: float, pairs_per_wave: int
) -> Iterator[DataFrame]:
    """Yield the line pairs that ``find_remaining_links`` compares, in waves of up to about ``pairs_per_wave``."""

    def emit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_distinct_id_pairs(rows["line_id"], pairs)
            for rows, pairs in _find_tile_pairs(batches, min_similarity)
        )

    sample = _in_tiles(
        entries.where(pmod(xxhash64("key", "line_id"), _SAMPLE_STEP) == 0)
    )
    waves = shard_count(
        sample.mapInArrow(emit_pairs, _PAIR).count() * _SAMPLE_STEP**2, pairs_per_wave
    )
    for wave in range(waves):
        yield _in_tiles(entries, wave, waves).mapInArrow(emit_pairs, _PAIR).distinct()


def find_remaining_links(
    entries: DataFrame,
    lines: DataFrame,
    min_similarity: float,
    wave_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the roots ``a`` and ``b`` of all similar, unconnected ``lines`` whose ``entries`` match.

    ``entries`` is the output of ``find_unresolved_entries``. A line is shuffled to a tile once, regardless of
    how many candidates it has there, in waves of about ``wave_size`` characters. The result is backed by
    ``scratch`` tables that replace ``entries``.
    """

    def emit_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pairs in _find_tile_pairs(
            split_text_batches(batches), min_similarity
        ):
            yield _to_distinct_id_pairs(
                rows["root"],
                pairs[:, are_similar_rows(rows["text"], pairs, min_similarity)],
            )

    def process_wave(wave: int) -> DataFrame:
        wave_entries = F.filter(
            "entries", lambda entry: _target_tiles(entry, wave, waves).isNotNull()
        )
        with_texts = by_line.select(
            "line_id", "root", "length", "text", inline(wave_entries)
        )
        return scratch.table(
            _in_tiles(with_texts, wave, waves).mapInArrow(emit_links, _PAIR)
        )

    by_line = entries.repartition("line_id").groupBy("line_id", "root", "length")
    by_line = by_line.agg(
        collect_list(struct("key", "rest", "first", "last", "tiles", "seeks")).alias(
            "entries"
        ),
        F.sum(when(col("seeks"), col("tiles")).otherwise(1)).alias("copies"),
    )
    by_line = scratch.replace(
        entries,
        by_line.join(lines.select("line_id", col("line").alias("text")), "line_id"),
    )
    shuffle_size = (
        by_line.agg(F.sum(col("copies") * (col("length") + _ENTRY_SIZE))).first()[0]
        or 0
    )
    waves = shard_count(shuffle_size, wave_size)
    links = list(map(process_wave, range(waves)))
    scratch.release(by_line)
    return union_all(links)
