import itertools
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, explode, lit, sequence
from tokenizers import Tokenizer

from cohortlab.llm.mixing import (
    PLACEMENTS_COLUMN,
    Mixture,
    compute_capped_targets,
    permuted,
    split_at_block_boundaries,
)
from cohortlab.llm.queries import TOKENIZER
from cohortlab.llm.token_files import (
    read_token_files,
    get_tokenizer_path,
    write_token_shards,
)
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import ScratchSpace
from tests.llm.made_up import EDGE_CASE_ROWS, documents, count_by_columns, words_of

SOURCES = ["hot"] * 14 + ["mid"] * 3 + ["rare", None, "unwanted"]
WEIGHTS = {"hot": 1, "mid": 2, "rare": 3, None: 0.5, "absent": 9}
# Each word encodes its document ID and position, so output tokens can be traced back to the input.
ROWS = [
    (
        doc_id,
        "\n".join(f"{doc_id}:{position}" for position in range(doc_id * 7 % 61)),
        "aa",
        SOURCES[doc_id % 20],
    )
    for doc_id in range(400)
]


def plan(docs_df, **settings) -> Mixture:
    return Mixture.plan(
        docs_df, WEIGHTS, block_tokens=8, blocks_per_shard=50, **settings
    )


@pytest.fixture(scope="module")
def mixture(spark) -> Mixture:
    return plan(documents(spark, ROWS))


def test_redistributes_excess_from_capped_sources(spark):
    def compute_targets(
        sizes: list[int], weights: list[int], total: int, max_epochs: int
    ) -> list[float]:
        rows = zip(range(len(sizes)), sizes, map(float, weights))
        sources_df = create_local_dataframe(
            spark, rows, "source_no long, source_size long, weight double"
        )
        with ScratchSpace() as scratch:
            target_by_source = dict(
                compute_capped_targets(sources_df, total, max_epochs, scratch)
                .select("source_no", "target")
                .collect()
            )
        return [target_by_source.get(source_no, 0) for source_no in range(len(sizes))]

    assert compute_targets(
        [1000, 10, 100, 0], [1, 3, 2, 1], total=1110, max_epochs=3
    ) == [780, 30, 300, 0]
    assert compute_targets([10, 10, 10], [1, 2, 0], total=30, max_epochs=3) == [
        10,
        20,
        0,
    ]
    assert compute_targets([10, 10], [1, 2], total=1000, max_epochs=3) == [30, 30]


def test_different_keys_produce_different_permutations(spark):
    indexes_df = spark.range(1, 30).select(
        col("id").alias("size"), explode(sequence(lit(0), col("id") - 1))
    )
    permuted_df = indexes_df.select(
        "size", "col", *(permuted(col("col"), col("size"), lit(key)) for key in (1, 2))
    )
    sizes, original, first, second = np.array(permuted_df.collect()).T
    assert (
        set(zip(sizes, original)) == set(zip(sizes, first)) == set(zip(sizes, second))
    )
    assert (first == original).mean() < 0.15 and (first == second).mean() < 0.15


def test_each_source_meets_its_target_and_samples_documents_evenly(mixture):
    usage = mixture.usage().toPandas()
    source_stats = usage.groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert len(usage) == len(ROWS)
    assert (source_stats.taken == source_stats.target.round()).all()
    assert (
        source_stats.taken["rare"] == 3 * source_stats["size"]["rare"]
        and source_stats.taken["unwanted"] == 0
    )
    assert source_stats.target["hot"] == pytest.approx(
        2 * usage.target[usage.source.isna()].max()
    )
    epochs = (usage.target / usage.source_size).fillna(0)
    assert usage.taken.between(
        np.floor(epochs) * usage["size"], np.ceil(epochs) * usage["size"]
    ).all()


def test_blocks_documents_and_usage_are_consistent(spark, mixture):
    blocks = mixture.blocks().collect()
    mixed_df = mixture.documents()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert mixed_df.drop(PLACEMENTS_COLUMN).dtypes == documents(spark, []).dtypes
    assert (
        Counter(word for row in mixed_df.collect() for word in row.text.split())
        == token_counts
    )
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == +Counter(
        dict(mixture.usage().select("doc_id", "taken").collect())
    )

    assert sum(len(block.tokens) != 8 for block in blocks) <= 4 * len(WEIGHTS)
    shard_sizes = Counter(block.shard for block in blocks)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted(block[:2] for block in blocks) == expected_slots
    hot_block_counts = Counter(block.shard for block in blocks if block.source == "hot")
    assert {shard_sizes[shard] for shard in range(20)} == {50}
    assert 1.5 < np.std([hot_block_counts[shard] for shard in range(20)]) < 5


def spark_xxhash64(*values: tuple[str, int] | str | None) -> int:
    """Compute Spark's ``xxhash64`` over strings, nulls and numbers given as (``struct`` format, value) pairs."""
    result = 42
    for value in filter(None, values):
        result = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else struct.pack(*value), result
        )
    return result - (result >> 63 << 64)


def reference_sampled_blocks(
    source: str | None, tokens: list[str], quota: int
) -> list[tuple]:
    """Return the blocks sampled from a source across epochs, each with its sort hash within the shard."""
    blocks = list(itertools.batched(tokens, 8))
    n_full_blocks = len(tokens) // 8
    samples = []
    while quota:
        epoch, index = divmod(len(samples), len(blocks))
        key = "q", spark_xxhash64(("i", 0), source, ("q", epoch))
        for round_no in range(1, 49) if index < n_full_blocks else ():
            swap_index = (spark_xxhash64(key, ("i", round_no)) - index) % n_full_blocks
            index = (
                swap_index
                if spark_xxhash64(key, ("i", round_no), ("q", max(index, swap_index)))
                < 0
                else index
            )
        samples.append(
            (
                spark_xxhash64(key, ("q", len(samples))),
                source,
                list(blocks[index][:quota]),
            )
        )
        quota -= len(samples[-1][2])
    return samples


def test_block_sampling_and_slot_assignment_match_reference(mixture):
    texts = {row[0]: row[1] for row in ROWS}
    samples_by_source = {}
    for source in WEIGHTS:
        source_rows = (
            mixture.placed.where(col("source").eqNullSafe(source))
            .orderBy("start")
            .collect()
        )
        tokens = [word for row in source_rows for word in texts[row.doc_id].split()]
        samples_by_source[source] = reference_sampled_blocks(
            source, tokens, round(source_rows[0].target) if source_rows else 0
        )

    source_pool = [
        source for source, samples in samples_by_source.items() for _ in samples
    ]
    expected = []
    slot_sources = [
        source_pool[spark_xxhash64(("i", 0), ("q", slot)) % len(source_pool)]
        for slot in range(len(source_pool) // 50 * 50)
    ]
    for shard, sources in enumerate(
        [*itertools.batched(slot_sources, 50), source_pool]
    ):
        shard_blocks = sorted(
            samples_by_source[source].pop(0)
            for source in sources
            if samples_by_source[source]
        )
        expected += [
            (shard, slot, *block[1:]) for slot, block in enumerate(shard_blocks)
        ]
    assert sorted(map(tuple, mixture.blocks().collect())) == expected


def test_token_shards_contain_sampled_blocks_in_order(spark, mixture, tmp_path):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    blocks = sorted(mixture.blocks().collect())
    with ScratchSpace() as scratch:
        segments_df = scratch.table(split_at_block_boundaries(mixture.documents()))
        write_token_shards(
            segments_df,
            str(tmp_path),
            get_tokenizer_path(TOKENIZER),
            0,
            ids_per_file=20_000,
        )
    written_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    texts = [
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1]) for row in written_rows
    ]
    words = [
        (row.shard, word)
        for row, text in zip(written_rows, texts)
        for word in text.split()
    ]
    assert words == [(block.shard, word) for block in blocks for word in block.tokens]

    n_source_switches = sum(
        SOURCES[a.doc_id % 20] != SOURCES[b.doc_id % 20]
        for a, b in itertools.pairwise(written_rows)
    )
    n_repeats = len(texts) - len(set(texts))
    n_adjacent_repeats = sum(a == b for a, b in itertools.pairwise(texts))
    assert (
        n_source_switches > len(blocks) / 2
        and n_repeats > 500
        and n_adjacent_repeats < n_repeats / 100
    )


def test_mixture_depends_on_seed_but_not_row_order_or_partitioning(spark, mixture):
    assert count_by_columns(
        plan(documents(spark, ROWS[::-1]).repartition(5)).usage(), "*"
    ) == count_by_columns(mixture.usage(), "*")
    assert count_by_columns(
        plan(documents(spark, ROWS), seed=1).usage(), "*"
    ) != count_by_columns(mixture.usage(), "*")


def test_handles_edge_case_rows(spark):
    weights = dict.fromkeys((row[3] for row in EDGE_CASE_ROWS), 1)
    mixture = Mixture.plan(
        documents(spark, EDGE_CASE_ROWS), weights, total_tokens=10**9, max_epochs=2
    )
    doc_sizes = [(row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS]
    assert count_by_columns(mixture.usage(), "doc_id", "size", "taken") == Counter(
        (*row, 2 * row[1]) for row in doc_sizes
    )
    assert count_by_columns(mixture.documents(), "doc_id", "text") == Counter(
        row[:2] for row in EDGE_CASE_ROWS * 2 if words_of(row[1])
    )
    segments = (
        split_at_block_boundaries(mixture.documents()).where("doc_id = 9009").collect()
    )
    assert sum(len(segment.text) for segment in segments) == 2 * len(
        EDGE_CASE_ROWS[-2][1]
    )


def test_handles_empty_input(spark):
    mixture = Mixture.plan(documents(spark, []), {})
    assert (
        mixture.usage().isEmpty()
        and mixture.blocks().isEmpty()
        and mixture.documents().isEmpty()
    )
