from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from cohortlab.llm.mixing import PLACEMENTS_COLUMN
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import materialize_table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)

# The benchmark item and the low-quality rows are synthetic.
BENCHMARK_ITEM = generate_text(0, 20, "bb")
CLEAN_ROWS = [
    (seed, generate_text(seed, 25 + 3 * seed), "aa", "main" if seed % 3 else "side")
    for seed in range(60)
]
LOW_QUALITY_ROWS = [
    (seed, " $$$ ".join(generate_text(seed, 50).split())) for seed in range(100, 120)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[50][1]),
    (201, apply_random_edits(CLEAN_ROWS[51][1], 0, 1)),
]
CONTAMINATED_ROWS = [(300, f"{generate_text(300, 150)} {BENCHMARK_ITEM}")]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    labels = (
        [(row[0], 1) for row in CLEAN_ROWS[::2]]
        + [(9009, 1)]
        + [(row[0], 0) for row in LOW_QUALITY_ROWS[::2]]
    )
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_transforms_corpus_and_handles_edge_cases(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + EDGE_CASE_ROWS,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].drop(PLACEMENTS_COLUMN).dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize_table(stage(spark, stage_dfs[-1], data_dir)))
    _, filtered, deduplicated, decontaminated, mixed, tokenized = (
        df.collect() for df in stage_dfs
    )

    for actual, expected in [
        (filtered, CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS),
        (deduplicated, CLEAN_ROWS + CONTAMINATED_ROWS),
        (decontaminated, CLEAN_ROWS),
    ]:
        assert sorted(row.doc_id for row in actual if row.doc_id in range(1000)) == [
            row[0] for row in expected
        ]
    counts_before, counts_after = (
        Counter(row.source for row in rows for _ in words_of(row.text))
        for rows in (decontaminated, mixed)
    )
    assert counts_after["side"] == 3 * counts_before[
        "side"
    ] and counts_after.total() == pytest.approx(counts_before.total(), abs=2)
    assert all(row.n_chars == len(row.text) for row in mixed)
    placements = sorted(
        (placement[:3], row.doc_id)
        for row in mixed
        for placement in row[PLACEMENTS_COLUMN]
    )
    assert [row.doc_id for row in sorted(tokenized, key=lambda row: row.start)] == [
        doc_id for _, doc_id in placements
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, [])
    ).isEmpty()


def test_documents_without_placements_are_written_in_full(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        PLACEMENTS_COLUMN, lit("another column of that name")
    )
    written_rows = corpus_pipeline.write_tokens(spark, docs_df, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in written_rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
