import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortlab.llm import shards
from cohortlab.llm.components import find_component_roots
from cohortlab.llm.words import hash_words, mix64, hash_shingles, split_text_batches
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import ScratchSpace
from tests import brute_force
from tests.llm.made_up import words_of

TEXT_LIST_STRATEGY = st.lists(
    st.lists(st.sampled_from([*"aAÉ \n\0 ", "abcdefgh"])).map("".join), max_size=6
)


@given(TEXT_LIST_STRATEGY, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashed = hash_shingles(hash_words(pa.array(["skipped", *texts])[1:]), width)
    expected_shingles = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert hashed.lengths.tolist() == list(map(len, expected_shingles))
    assert hashed.distinct().lengths.tolist() == [
        len(set(row)) for row in expected_shingles
    ]
    pairs = set(
        zip(hashed.values.tolist(), itertools.chain(*expected_shingles), strict=True)
    )
    assert len(pairs) == len(dict(pairs)) == len({shingle for _, shingle in pairs})


def test_splits_batches_by_bytes_without_splitting_long_texts():
    texts = ["a" * size for size in (10, 900, 5000, 0, 400, 400, 400)]
    batches = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(batches, []) == texts
    assert len(batches) > 2 and all(
        sum(map(len, batch[1:])) < 1000 for batch in batches
    )


def test_sharded_join_preserves_lookup_order(spark, monkeypatch):
    monkeypatch.setattr(shards, "_BLOCK_BYTES", 64)
    numbers = np.arange(0, 300, 2, dtype=np.uint64)
    records = np.rec.fromarrays(
        [mix64(numbers), numbers + 1], dtype=[("key", "u8"), ("next", "i8")]
    )
    table = shards.ShardedTable(
        spark.createDataFrame(shards.pack_by_key(records, 90)), records.dtype, 90
    )
    chunks = spark.range(900).select(
        (col("id") % 4).alias("chunk"), (col("id") * 7 % 300).alias("number")
    )

    def build_lookup_keys(rows):
        return mix64(rows["number"].to_numpy().view(np.uint64)), rows["number"]

    def build_output(probe_numbers, matches):
        return pa.table({"number": probe_numbers, "next": matches["next"]})

    results = table.join(
        chunks, ["next"], build_lookup_keys, build_output, "number long, next long"
    ).collect()
    assert len(results) == 900 and all(
        row.next == (0 if row.number % 2 else row.number + 1) for row in results
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = (np.random.default_rng(1).permutation(60) - 30).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
        (900, 800),
        (800, 900),
    ]
    expected = brute_force.connected_components(set(itertools.chain(*edges)), edges)
    with ScratchSpace() as scratch:
        roots = dict(
            find_component_roots(
                create_local_dataframe(spark, edges, "a long, b long"), scratch
            ).collect()
        )
    assert roots == {node: root for node, root in expected.items() if node != root}
