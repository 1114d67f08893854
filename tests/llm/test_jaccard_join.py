import itertools
from collections import Counter

import pytest

from cohortlab.llm import jaccard_join
from cohortlab.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from cohortlab.operators import skew
from tests import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    count_by_columns,
    words_of,
)

NUMBERED_WORDS = [f"w{i}" for i in range(40)]
TEXTS = [
    *(apply_random_edits(generate_text(1, 120), seed, seed % 5) for seed in range(150)),
    *(
        apply_random_edits(generate_text(base_seed, 20 + 9 * base_seed), seed, seed)
        for base_seed in range(2, 14)
        for seed in range(3)
    ),
    *(
        f"{generate_text(20, 60)} {generate_text(seed, seed - 30)}"
        for seed in range(30, 60)
    ),
    *(
        " ".join(NUMBERED_WORDS[start : start + length])
        for start in range(4)
        for length in (11, 12, 21, 22)
    ),
    *["One", "ONE\n", "one two", "One\tTwo", "É", "é", "a a a a a a", "a a a", "", ""],
]
ROWS = [*enumerate(reversed(TEXTS)), *EDGE_CASE_ROWS]


def reference_jaccard_join(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (words_of(row[1]) for row in rows)
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = brute_force.connected_components(range(len(rows)), edges)
    degrees = Counter(itertools.chain(*edges))

    def get_min_doc_id(root: int) -> int | None:
        return min(
            (rows[i][0] for i in roots if roots[i] == root and rows[i][0] is not None),
            default=None,
        )

    return [
        (row[0], len(shingle_sets[i]), get_min_doc_id(roots[i]), degrees[i])
        for i, row in enumerate(rows)
    ]


def test_join_matches_brute_force(spark):
    clusters_df = cluster_by_jaccard(documents(spark, ROWS), 3, 0.9)
    assert count_by_columns(clusters_df, "*") == Counter(
        reference_jaccard_join(ROWS, 3, 90)
    )


def test_join_matches_brute_force_with_many_shards_waves_and_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TEXT_BYTES_PER_SHARD", 10_000)
    monkeypatch.setattr(jaccard_join, "_SHINGLES_PER_PRODUCT", 50)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    clusters_df = cluster_by_jaccard(
        documents(spark, ROWS), 5, 0.8, shingles_per_block=8000
    )
    assert count_by_columns(clusters_df, "*") == Counter(
        reference_jaccard_join(ROWS, 5, 80)
    )


def test_resolving_large_clusters_first_preserves_components(spark):
    clusters_df = cluster_by_jaccard(
        documents(spark, ROWS), 5, 0.8, shingles_per_block=4000, count_links=False
    )
    assert count_by_columns(clusters_df, "*") == Counter(
        row[:3] for row in reference_jaccard_join(ROWS, 5, 80)
    )


def test_tile_count_is_linear_in_cluster_size(spark, monkeypatch):
    original_verify = jaccard_join._verified
    tile_counts = []

    def verify_spy(members, groups, tiles, *args):
        tile_counts.append(tiles.count())
        return original_verify(members, groups, tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    # The cluster spans 50 blocks, so an all-pairs comparison would need 1,275 tiles.
    docs_df = documents(
        spark, [(doc_id, f"{generate_text(1, 131)} {doc_id}") for doc_id in range(1000)]
    )
    clusters_df = cluster_by_jaccard(
        docs_df, shingles_per_block=12_801, count_links=False
    )
    assert count_by_columns(clusters_df, "component_id") == {(0,): 1000}
    assert sum(tile_counts) < 100


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 0, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (4, apply_random_edits(text, 0, 40)),
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(
        [(3,), (4,), *((row[0],) for row in set(EDGE_CASE_ROWS))]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()


def test_rejects_zero_min_similarity(spark):
    with pytest.raises(ValueError, match="similarity"):
        cluster_by_jaccard(documents(spark, []), min_similarity=0)
