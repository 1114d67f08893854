import itertools
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from cohortlab.llm import edit_distance as edit_distances
from cohortlab.llm import line_dedup, line_fingerprints
from cohortlab.llm.line_dedup import drop_duplicate_lines, line_dedup_report
from cohortlab.llm.line_fingerprints import build_block_entries, candidate_pairs
from cohortlab.llm.words import GOLDEN_RATIO_64, mix64
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import ScratchSpace
from tests import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    count_by_columns,
)


def plain_simhash(stretch: str) -> int:
    char_bytes = [(ord(char) ^ ord(char) >> 8) % 256 for char in stretch]
    bigram_hashes = mix64(
        np.array(
            [a + 256 * b + GOLDEN_RATIO_64 for a, b in itertools.pairwise(char_bytes)],
            np.uint64,
        )
    ).tolist()
    return sum(
        1 << bit
        for bit in range(60)
        if 2 * sum(bigram_hash >> bit & 1 for bigram_hash in bigram_hashes)
        > len(bigram_hashes)
    )


def add_typos(
    line: str, seed: int, error_rate: float, edit_types: str = "replace insert delete"
) -> str:
    """Return the line with synthetic typos at the given fraction of its positions."""
    rng, chars = random.Random(seed), list(line)
    for position in rng.sample(range(len(line)), int(error_rate * len(line))):
        chars[position] = {
            "replace": "x",
            "insert": f"{line[position]}x",
            "delete": "",
        }[rng.choice(edit_types.split())]
    return "".join(chars)


def make_lines_df(spark, lines: list[str]):
    return create_local_dataframe(spark, enumerate(lines), "line_id long, line string")


def edit_distance(a: str, b: str) -> int:
    """Compute Levenshtein distance, encoding each DP column's +1/-1 deltas as two bit vectors (Myers, 1999)."""
    char_masks = Counter()
    for position, char in enumerate(a):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in b:
        matches = char_masks[char] | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def are_similar(a: str, b: str) -> bool:
    max_edits = max(len(a), len(b)) // 5
    return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))

    normalized_lines = {
        normalized
        for _, text in rows
        for line in text.split("\n")
        if (normalized := normalize(line))
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(normalized_lines, 2)
        if are_similar(a, b)
    ]
    components = brute_force.connected_components(normalized_lines, edges)
    seen = set()
    result = []
    assert len(edges) > 50
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            component = components.get(normalize(line))
            retained_lines += (
                [line] if component is None or component not in seen else []
            )
            seen.add(component)
        result.append((doc_id, "\n".join(retained_lines)))
    return result


@pytest.mark.parametrize(
    "line",
    [
        "abcde",
        "é b b é",
        generate_text(1, 5, "cc"),
        generate_text(1, 50),
        generate_text(2, 20_000),
    ],
    ids=len,
)
def test_fingerprints_match_reference_simhash_and_cover_both_line_ends(line):
    boundaries = set()
    for first, second in (
        build_block_entries(pa.record_batch({"line_id": [0], "text": [line]}), 1)
        .reshape(2, -1)
        .T
    ):
        center, block_hashes = first["middle"], [second["rest"], first["rest"]]
        halves = {
            width: (line[center - width : center], line[center : center + width])
            for width in range(2, 13, 2)
        }
        width = min(
            width
            for width in halves
            if list(map(plain_simhash, halves[width])) == block_hashes
        )
        boundaries |= {center - width, center + width}
    assert (min(boundaries), max(boundaries)) == (0, len(line))


def test_edit_distance_fast_paths_match_exact_distance():
    pairs = [
        ("", ""),
        ("", "a"),
        ("aaaa", "aaaaaa"),
        ("ab" * 200, "ba" * 200),
        ("😀é" * 50, "é😀" * 51),
    ]
    for seed in range(60):
        line = generate_text(seed, (2, 12, 40, 150)[seed % 4], "bb")
        rotated = f"{line[len(line) // 8 :]} {line[: len(line) // 8]}"
        variants = (
            add_typos(line, seed, seed / 300),
            apply_random_edits(line, seed, 2),
            line[9:],
            rotated,
            generate_text(-seed - 99, 40, "bb"),
        )
        pairs += [
            (line, variant) if seed % 3 else (variant, line) for variant in variants
        ]
    distances = np.array([edit_distance(*pair) for pair in pairs])
    texts = list(map(pa.array, zip(*pairs)))
    for margin in (-9, -2, -1, 0, 1, 2, 20):
        max_edits = (distances + margin).clip(0)
        assert (
            edit_distances.are_within_edit_distance(*texts, max_edits)
            == (distances <= max_edits)
        ).all()


@given(
    st.lists(
        st.tuples(
            st.text("abé", max_size=70), st.text("abé", max_size=70), st.integers(0, 30)
        )
    )
)
@settings(deadline=None)
def test_banded_edit_distance_matches_full_dp(rows):
    left, right = (
        pa.array([row[side] for row in rows], pa.string()) for side in (0, 1)
    )
    is_within = edit_distances.are_within_edit_distance(
        left, right, np.array([row[2] for row in rows], int)
    )
    assert is_within.tolist() == [
        edit_distance(a, b) <= max_edits for a, b, max_edits in rows
    ]


def test_edit_distance_exits_early_on_long_lines_with_shuffled_words(monkeypatch):
    words = generate_text(0, 10_000).split()
    rows_read = []
    original_columns = edit_distances._columns
    line = " ".join(words)
    reordered = " ".join(random.Random(0).sample(words, len(words)))
    monkeypatch.setattr(
        edit_distances,
        "_columns",
        lambda *args: rows_read.append(24) or original_columns(*args),
    )
    assert not edit_distances.are_within_edit_distance(
        pa.array([line]), pa.array([reordered]), np.array([len(line) // 5])
    )
    assert sum(rows_read) < len(line) / 2


def test_candidate_pairs_grow_linearly_for_templated_lines(spark):
    def count_candidate_pairs(n_lines: int) -> int:
        suffixes = (
            "".join(random.Random(seed).choices(string.ascii_lowercase, k=32))
            for seed in range(n_lines)
        )
        lines_df = make_lines_df(
            spark, [generate_text(0, 20)[:70] + suffix for suffix in suffixes]
        ).withColumn("line_id", xxhash64("line"))
        with ScratchSpace() as scratch:
            return candidate_pairs(lines_df, 0.8, scratch).count()

    small_count = count_candidate_pairs(3000)
    large_count = count_candidate_pairs(6000)
    assert large_count < 2.3 * small_count and large_count < 60 * 6000


def test_dedup_matches_brute_force_with_multiple_waves_and_split_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(line_fingerprints, "LINES_PER_SHARD", 20)
    monkeypatch.setattr(line_fingerprints, "ENTRIES_PER_BUCKET", 16)
    rng = random.Random(0)
    lines = [
        apply_random_edits(generate_text(base_seed, 90), seed, seed % 3)
        for base_seed in range(3)
        for seed in range(30)
    ]
    reordered = [
        " ".join(random.Random(seed).sample(generate_text(0, 90).split(), 90))
        for seed in range(8)
    ]
    lines += [*reordered, *(f"{line} {line.split()[0]}" for line in reordered)]
    lines += [
        *(generate_text(seed, 8) for seed in range(40)),
        "Sign up!",
        "SIGN  UP",
        "sign-up\r",
        "",
        "",
        "---",
        "---",
    ]
    rng.shuffle(lines)
    rows = [
        (-i, "\n".join(lines[i : i + 4] + ["Footer."] * 2))
        for i in range(0, len(lines), 4)
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_duplicate_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_by_columns(deduplicated_df, "doc_id", "text") == Counter(
        reference_line_dedup(rows)
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"LINES_PER_SHARD": 50, "ENTRIES_PER_BUCKET": 16, "ENTRIES_PER_TILE": 40}],
)
def test_finds_non_adjacent_duplicates_in_hot_buckets(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(line_fingerprints, name, limit)
    # All lines share a prefix and suffix. The two edits leave no five-character run of the infix intact,
    # so pairs cannot match on anchors in the infix.
    infixes = [
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=6))
        for seed in range(150)
    ]
    lines = [
        f"open{variant}shut"
        for infix in infixes
        for variant in (infix, f"0{infix[1:5]}1")
    ]
    rows = list(enumerate(lines))
    assert count_by_columns(
        drop_duplicate_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(reference_line_dedup(rows))


def test_verifies_pairs_in_bounded_waves_without_missing_duplicates(spark, monkeypatch):
    wave_size, chars_per_wave = 400_000, []

    def similar_pairs_spy(pairs, min_similarity):
        chars_per_wave.append(pairs.agg(F.sum(F.length("text"))).first()[0] or 0)
        return edit_distances.similar_pairs(pairs, min_similarity)

    monkeypatch.setattr(line_dedup, "MIN_WAVE_SIZE", wave_size)
    monkeypatch.setattr(line_dedup, "similar_pairs", similar_pairs_spy)
    # Short lines sharing a prefix and suffix produce many pairs; a cluster of long lines produces large ones.
    infixes = [
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=6))
        for seed in range(70)
    ]
    lines = [
        f"open{variant}shut"
        for infix in infixes
        for variant in (infix, f"0{infix[1:5]}1")
    ]
    rows = list(
        enumerate(
            lines
            + [apply_random_edits(generate_text(0, 700), seed, 2) for seed in range(24)]
        )
    )
    assert count_by_columns(
        drop_duplicate_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(reference_line_dedup(rows))
    # Only neighbouring entries are sent as explicit pairs; the other short-line pairs are compared within their tiles.
    assert max(chars_per_wave) < wave_size < sum(chars_per_wave) < 1.25 * wave_size


def test_hot_bucket_waves_are_bounded_and_cover_all_pairs(spark):
    constant_fields = {
        "key": 1,
        "rest": 0,
        "length": 20,
        "first": 4,
        "last": 4,
        "tiles": 3,
        "seeks": True,
    }
    columns = (lit(value).alias(name) for name, value in constant_fields.items())
    entries_df = spark.range(600).select(
        col("id").alias("line_id"), col("id").alias("root"), *columns
    )
    waves = [
        pairs_df.toArrow()
        for pairs_df in line_fingerprints.iter_remaining_pairs(entries_df, 0.8, 50_000)
    ]
    assert max(map(len, waves)) < 75_000
    actual = sorted(
        pair
        for wave in waves
        for pair in zip(wave["a"].to_pylist(), wave["b"].to_pylist())
    )
    assert actual == list(itertools.combinations(range(600), 2))


@pytest.mark.parametrize("tiles", [1, 2, 7])
def test_wave_copies_only_texts_needed_by_its_tiles(spark, monkeypatch, tiles):
    copied_counts = []
    used_counts = []
    tiled_line_ids = []
    original_in_tiles = line_fingerprints._in_tiles

    def in_tiles_spy(entries, wave, waves):
        tiled_df = original_in_tiles(entries, wave, waves)
        line_ids = [row.line_id for row in tiled_df.collect()]
        copied_counts.append(entries.count())
        used_counts.append(len(set(line_ids)))
        tiled_line_ids.extend(line_ids)
        return tiled_df

    monkeypatch.setattr(line_fingerprints, "_in_tiles", in_tiles_spy)
    # Ten buckets of six similar lines. The first two in each are already connected and do not probe for matches.
    roots = [i % 10 if i < 20 else i for i in range(60)]
    rows = [
        (i % 10 - 5, 0, 12, i, 4, 4, root, tiles, i >= 20)
        for i, root in enumerate(roots)
    ]
    long_columns = "key", "rest", "length", "line_id", "first", "last", "root", "tiles"
    entries_df = create_local_dataframe(
        spark,
        rows,
        ", ".join([*(f"{name} long" for name in long_columns), "seeks boolean"]),
    )
    lines_df = make_lines_df(spark, [f"open {i:02d} shut" for i in range(60)])
    n_copies = 20 + 40 * tiles
    with ScratchSpace() as scratch:
        edges_df = line_fingerprints.find_remaining_links(
            scratch.table(entries_df), lines_df, 0.8, 20 * n_copies, scratch
        )
        actual = set(map(tuple, edges_df.collect()))
    assert actual == {
        (a, b)
        for a, b in itertools.combinations(sorted(set(roots)), 2)
        if a % 10 == b % 10
    }
    assert len(copied_counts) == 3 and len(tiled_line_ids) == n_copies
    assert copied_counts == used_counts


def test_compares_hot_bucket_pairs_without_materializing_them(
    spark, monkeypatch, configure
):
    row_counts = []
    original_table = ScratchSpace.table

    def table_spy(scratch, df):
        table = original_table(scratch, df)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(ScratchSpace, "table", table_spy)
    monkeypatch.setattr(line_fingerprints, "ENTRIES_PER_TILE", 100)
    # Force Arrow batch boundaries to fall inside tiles.
    configure({"execution.arrow.maxRecordsPerBatch": 37})
    infixes = [
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=6))
        for seed in range(150)
    ]
    rows = list(
        enumerate(
            f"open{variant}shut"
            for infix in infixes
            for variant in (infix, f"0{infix[1:5]}1")
        )
    )
    assert count_by_columns(
        drop_duplicate_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(reference_line_dedup(rows))
    assert max(row_counts) < 20 * len(rows)


@pytest.mark.parametrize("n_letters", [4, 255, 256, 600])
def test_similarity_is_exact_for_texts_in_many_pairs(n_letters):
    alphabet, texts = [chr(0x4E00 + i) for i in range(n_letters - 1)], []
    for length in (40, 1020, 1040, 1500):
        line = "".join(random.Random(length).choices(alphabet, k=length))
        texts += [
            line,
            *(
                add_typos(line, length, error_rate)
                for error_rate in (0.01, 0.19, 0.2, 0.21, 0.22, 0.6)
            ),
        ]
    texts.append("".join(alphabet))
    pairs = list(itertools.combinations(range(len(texts)), 2))
    actual = edit_distances.are_similar_rows(pa.array(texts), np.array(pairs).T, 0.8)
    assert actual.tolist() == [are_similar(texts[a], texts[b]) for a, b in pairs]


def test_recall_against_brute_force_edit_similarity(spark):
    lines = []
    for seed in range(40):
        n_words = (3, 8, 20, 60)[seed % 4]
        edit_base, truncation_base, typo_base, unspaced_base = (
            generate_text(4 * seed + offset, n_words, "bb") for offset in range(4)
        )
        unspaced_base = unspaced_base.replace(" ", "")
        lines += [
            edit_base,
            apply_random_edits(edit_base, seed, n_words // 7 + 1),
            truncation_base,
            truncation_base[len(truncation_base) // 6 :].strip(),
        ]
        lines += [
            typo_base,
            add_typos(typo_base, seed, 0.06, "replace"),
            unspaced_base,
            add_typos(unspaced_base, seed, 0.06),
        ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if are_similar(lines[a], lines[b])
    ]
    components = brute_force.connected_components(range(len(lines)), edges)
    expected = {
        i
        for i in components
        if any(components[earlier] == components[i] for earlier in range(i))
    }
    report_df = line_dedup_report(documents(spark, list(enumerate(lines))))
    removed = {row.doc_id for row in report_df.collect() if row.removed_lines}
    assert len(expected) > 130 and removed <= expected
    assert len(removed) >= 0.98 * len(expected)


def test_recall_by_line_length_and_typo_rate(spark):
    min_recall = {0.05: 0.97, 0.1: 0.85, 0.15: 0.5, 0.19: 0.25}
    cases = list(itertools.product((100, 1000), min_recall, range(100)))
    lines = [
        generate_text(seed, 250, "bb")[:length]
        for seed, (length, *_) in enumerate(cases)
    ]
    rows = [
        (i, f"{line}\n{add_typos(line, i, cases[i][1])}")
        for i, line in enumerate(lines)
    ]
    report_df = line_dedup_report(documents(spark, rows))
    detected_counts = Counter(
        cases[row.doc_id][:2] for row in report_df.collect() if row.removed_lines == [1]
    )
    assert all(
        detected_counts[length, error_rate] >= 100 * min_recall[error_rate]
        for length, error_rate, _ in cases
    ), detected_counts


def test_lines_in_two_entry_buckets_match_only_if_similar(spark):
    line = generate_text(3, 200)
    rows = [
        (1, line),
        (2, f"{line} {line.split()[0]}"),
        (3, generate_text(4, 200, "bb")),
    ]
    report_df = line_dedup_report(documents(spark, rows))
    assert {row.doc_id: row.removed_lines for row in report_df.collect()} == {
        1: [],
        2: [0],
        3: [],
    }


def test_handles_edge_case_rows(spark):
    long_line = EDGE_CASE_ROWS[-2][1]
    rows = [*EDGE_CASE_ROWS, (9010, f"new\n{long_line} ka\nNew."), (None, "NEW")]
    report_df = line_dedup_report(documents(spark, rows))
    expected = {
        (doc_id, text, 0 if text is None else text.count("\n") + 1, ())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    expected |= {(9010, "new", 3, (1, 2)), (None, "", 1, (0,))}
    assert Counter((*row[:3], tuple(row[3])) for row in report_df.collect()) == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert line_dedup_report(documents(spark, [])).isEmpty()
