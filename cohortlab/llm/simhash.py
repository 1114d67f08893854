"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance r differ by at most r // 2 bits in their high half or at most
(r - 1) // 2 bits in their low half. Each half is therefore indexed separately, each fingerprint probes the
small Hamming balls around its own halves, and candidate pairs are verified on all 64 bits.

Fingerprints are deduplicated first, so exact duplicates add no search cost. A bucket that is oversized
because of many near duplicates is recursively reindexed on the remaining bits instead of being scanned.
As a result, no lookup returns more than ``MAX_BUCKET`` rows and no matching pair is missed.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cohortlab.llm.components import find_component_roots
from cohortlab.llm.documents import hash_columns, select_id_and_text, deduplicate_by_key
from cohortlab.operators.skew import broadcast_if_small, skew_join
from cohortlab.workspace import ScratchSpace, materialize_table

SHINGLE_WORDS = 5
MAX_DISTANCE = 3
MAX_BUCKET = 64

_BITS, _HASH_SEED = 64, 42
_SHINGLES_PER_BATCH = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_HASH_SEED)
    )
    votes = np.zeros(_BITS, np.int64)
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), ">u8")
    ):
        votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, _BITS).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return int.from_bytes(np.packbits(votes > 0), signed=True)


def _with_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with its ``fingerprint``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_buffer().to_pybytes(), shingle_words)
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return df.mapInArrow(
        compute_fingerprints, df.drop("text").schema.add("fingerprint", "long")
    )


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit integers with at most ``radius`` bits set."""
    bit_combinations = (
        itertools.combinations(range(width), count) for count in range(radius + 1)
    )
    return [
        sum(1 << bit for bit in bits)
        for bits in itertools.chain.from_iterable(bit_combinations)
    ]


def _explode_halves(df: DataFrame, width: int) -> DataFrame:
    """Explode each row into two, each with one half of ``rest`` as ``segment`` and the other as the new ``rest``."""
    halves = shiftrightunsigned("rest", width), col("rest").bitwiseAND((1 << width) - 1)
    splits = (struct(lit(side), halves[side], halves[1 - side]) for side in (0, 1))
    return df.select(
        *df.drop("rest").columns,
        inline(array(*splits)).alias("side", "segment", "rest"),
    )


def _sub_bucket_key(segment: Column) -> Column:
    return xxhash64("bucket", "side", segment).alias("bucket")


def _build_index_entries(df: DataFrame, width: int) -> DataFrame:
    return _explode_halves(df, width).select(
        _sub_bucket_key(col("segment")), "fingerprint", "rest"
    )


def _build_probes(df: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Return the buckets each row must probe, with the remaining search ``radius`` for its ``rest`` bits."""
    probes = _explode_halves(df, width).withColumn(
        "flips", explode(lit(hamming_ball(width, max_distance // 2)))
    )
    n_flips = bit_count("flips")
    probe_segment = col("segment").bitwiseXOR(col("flips"))
    probes = probes.where(2 * n_flips + col("side") <= col("radius"))
    if 2 * width == _BITS:
        # The top level is a symmetric self-join, so each pair only needs to be probed in one direction.
        probes = probes.where(probe_segment <= col("segment"))
    return probes.select(
        _sub_bucket_key(probe_segment),
        "fingerprint",
        "rest",
        (col("radius") - n_flips).alias("radius"),
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return each (``fingerprint``, ``other``) pair of distinct values within ``max_distance`` bits, at least once.

    ``fingerprints`` must be materialized and deduplicated. The result depends on tables in ``scratch``.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    entries = fingerprints.select(
        lit(0).alias("bucket"), "fingerprint", col("fingerprint").alias("rest")
    )
    probes = entries.withColumn("radius", lit(max_distance))
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    pair_dfs, width, n_oversized = [], _BITS, 1
    while n_oversized:
        width //= 2
        entries, probes = _build_index_entries(entries, width), _build_probes(
            probes, width, max_distance
        )
        bucket_sizes = entries.groupBy("bucket").count()
        oversized = scratch.table(
            bucket_sizes.where(col("count") > max(max_bucket_size, 2)).select("bucket")
        )
        n_oversized = oversized.count()
        oversized = broadcast_if_small(oversized, n_oversized)
        index = entries.join(oversized, "bucket", "left_anti").select(
            "bucket", col("fingerprint").alias("other")
        )
        candidates = probes.join(oversized, "bucket", "left_anti").join(index, "bucket")
        pair_dfs.append(
            candidates.where(distance.between(1, max_distance)).select(
                "fingerprint", "other"
            )
        )
        if n_oversized:
            entries, probes = (
                scratch.table(df.join(oversized, "bucket", "left_semi"))
                for df in (entries, probes)
            )
    return functools.reduce(DataFrame.union, pair_dfs)


def _with_clusters(
    df: DataFrame, member_key: Column, max_distance: int, scratch: ScratchSpace
) -> DataFrame:
    """Add the minimum ``member_key`` of each row's cluster as ``first`` and the cluster size as ``class_size``."""
    aggs = F.min(member_key).alias("first"), F.count("*").alias("copies")
    distinct_df = scratch.table(df.groupBy("fingerprint").agg(*aggs))
    roots = find_component_roots(
        find_close_pairs(distinct_df, max_distance, scratch), scratch
    ).toDF("fingerprint", "root")
    with_roots = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_roots = scratch.table(with_roots)
    clusters = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    assignments = scratch.table(
        skew_join(
            with_roots.drop("first"), scratch.table(clusters), "root", "class_size"
        )
    )
    return skew_join(df, assignments, "fingerprint", "copies")


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` and ``class_size`` for every row.

    Text is split on ASCII whitespace, with A to Z lowercased, and is never truncated. Every shingle of
    ``shingle_words`` words contributes, including duplicates; a shorter text forms a single shingle, and
    tied bits are set to 0. Texts that are null or have no words get fingerprint 0 and are clustered as
    usual. Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component (null only if all its ids are null).
    Duplicate rows are each counted. Empty input returns no rows.
    """
    with ScratchSpace() as scratch:
        fingerprints_df = scratch.table(
            _with_fingerprints(select_id_and_text(docs), shingle_words)
        )
        clustered_df = _with_clusters(
            fingerprints_df, col("doc_id"), max_distance, scratch
        )
        columns = (
            "doc_id",
            "fingerprint",
            col("first").alias("component_id"),
            "class_size",
        )
        return materialize_table(clustered_df.select(*columns))


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each ``cluster_by_simhash`` cluster.

    The row with the smallest id is kept, nulls last. Ties between different texts are broken by digest.
    """
    key = hash_columns("doc_id", "text")
    keyed_df = docs.select(
        key.alias("key"), "doc_id", coalesce("text", lit("")).alias("text")
    )
    with ScratchSpace() as scratch:
        fingerprints_df = scratch.table(_with_fingerprints(keyed_df, shingle_words))
        clustered_df = _with_clusters(
            fingerprints_df,
            struct(isnull("doc_id"), "doc_id", "key"),
            max_distance,
            scratch,
        )
        canonical_keys = materialize_table(
            clustered_df.where(col("key") == col("first.key")).select("key").distinct()
        )
    return (
        deduplicate_by_key(docs, key)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
