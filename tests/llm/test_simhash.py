import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from cohortlab.llm.simhash import (
    find_close_pairs,
    drop_simhash_duplicates,
    hamming_ball,
    cluster_by_simhash,
)
from cohortlab.operators import skew
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import ScratchSpace
from tests import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    count_by_columns,
    words_of,
)
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None, width: int) -> int:
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_duplicate_clusters(
    rows: list[tuple], width: int, max_distance: int
) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1], width) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    components = brute_force.connected_components(range(len(rows)), edges)
    members = {}
    for i, row in enumerate(rows):
        members.setdefault(components[i], []).append(row[0])
    clusters = {
        component: (min(set(ids) - {None}, default=None), len(ids))
        for component, ids in members.items()
    }
    return [
        (row[0], signed(fingerprints[i]), *clusters[components[i]])
        for i, row in enumerate(rows)
    ]


ROWS = [
    (i, apply_random_edits(generate_text(i % 4, 600), i, i % 5)) for i in range(120)
]
ROWS += [
    (200, "Two Words"),
    (201, "two\twords\n"),
    (202, "a b c d"),
    (203, "É"),
    (204, "é"),
    *EDGE_CASE_ROWS,
]


def test_hamming_ball_sizes():
    assert [len(set(hamming_ball(32, radius))) for radius in range(3)] == [1, 33, 529]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 64), (1, 2), (2, 1000), (2, 4), (3, 16), (5, 64)],
)
def test_finds_all_close_pairs_regardless_of_bucket_skew(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    flippable_bits = [0, 1, 2, 3, 9, 15, 16, 31, 32, 33, 47, 48, 62, 63]
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6)))
        for _ in range(600)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks} | {
        rng.getrandbits(64) for _ in range(100)
    }
    pairs = itertools.combinations(fingerprints, 2)
    expected = {
        frozenset(map(signed, (a, b)))
        for a, b in pairs
        if (a ^ b).bit_count() <= max_distance
    }
    with ScratchSpace() as scratch:
        fingerprints_df = create_local_dataframe(
            spark, [(signed(value),) for value in fingerprints], "fingerprint long"
        )
        assert (
            set(
                map(
                    frozenset,
                    find_close_pairs(
                        fingerprints_df, max_distance, scratch, max_bucket
                    ).collect(),
                )
            )
            == expected
        )


def test_clusters_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    expected = reference_duplicate_clusters(ROWS, 3, 2)
    assert len({row[2] for row in expected}) + 20 < len({row[1] for row in expected})
    assert_same_rows(cluster_by_simhash(documents(spark, ROWS), 3, 2), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_simhash_duplicates(docs_df)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, cluster_id, _ in reference_duplicate_clusters(
            ROWS, 5, 3
        )
        if doc_id == cluster_id
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in representatives
    )


def test_handles_empty_input(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
