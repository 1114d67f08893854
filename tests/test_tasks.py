"""Tests for when individual tasks yield output and how much memory they use on large, synthetic inputs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, lpad, sequence

from cohortlab.functions.arrays import matrix_to_lists
from cohortlab.models.linear import Scaling
from cohortlab.operators import coexpression
from cohortlab.operators.matrix import flatten
from cohortlab.operators.profiles import (
    MIN_PER_FILE_PACKING,
    combine_locally,
    filter_genes,
    merge_within_partitions,
)
from cohortlab.operators.reduction import tree_reduce
from cohortlab.sources import expression_folder
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import materialize
from tests.made_up import make_profiles_df
from tests.support import assert_same_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_GENES = 400
STEPS = {
    "combine": combine_locally,
    "merge": lambda df: merge_within_partitions(df, MIN_PER_FILE_PACKING),
    "keep": lambda df: filter_genes(df, range(N_GENES)),
}


def make_partial_profile_batch(file_indices: range) -> pa.RecordBatch:
    gene_ids = np.tile(np.arange(N_GENES, dtype=np.int32), (len(file_indices), 1))
    values = gene_ids + np.array(file_indices, float)[:, None]
    file_names = [f"f{i:05d}" for i in file_indices]
    return pa.record_batch(
        {
            "file": file_names,
            "gene_id": matrix_to_lists(gene_ids),
            "expression": matrix_to_lists(values),
        }
    )


@pytest.fixture(params=STEPS)
def task(request, spark, monkeypatch):
    """Return the function that a profile transformation passes to ``mapInArrow``."""
    empty_df = create_local_dataframe(
        spark, [], "file string, gene_id array<int>, expression array<double>"
    )
    monkeypatch.setattr(type(empty_df), "mapInArrow", lambda _, func, schema: func)
    return STEPS[request.param](empty_df)


def test_task_consumes_all_input_before_yielding(task):
    batches = [
        make_partial_profile_batch(range(start, start + 1000))
        for start in range(0, 8000, 1000)
    ]
    batch_iter = iter(batches)
    results = task(batch_iter)
    first_result = next(results)
    assert len(list(batch_iter)) == 0
    assert pa.Table.from_batches([first_result, *results]).equals(
        pa.Table.from_batches(batches)
    )
    assert list(task(iter([]))) == []


def test_flatten_scales_each_vector_once(spark, capsys):
    vectors_df = materialize(
        create_local_dataframe(
            spark, [([3.0, 5.0],), ([],), (None,)], "features array<double>"
        )
    )
    scaling = Scaling(np.array([1.0, 7.0]), np.array([0.5, 0.0]))
    flattened_df = flatten(
        vectors_df.withColumn("features", scaling.scaled_features()), []
    ).select("position", "value")
    flattened_df.explain()
    assert capsys.readouterr().out.count("lambdafunction") == 1
    assert_same_rows(flattened_df, [(1, 1.0), (2, 0.0)])


def test_task_peak_memory_stays_below_input_batch_size(task):
    batch = make_partial_profile_batch(range(10_000))
    n_files = 0
    tracemalloc.start()
    try:
        for result in task(iter([batch])):
            assert result.equals(batch.slice(n_files, result.num_rows))
            n_files += result.num_rows
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_files == 10_000 and peak_bytes < batch.nbytes


def make_single_partition_df(spark, n_files: int):
    """Build single-partition profiles in a new session, isolated from config set by earlier steps."""
    gene_ids = sequence(lit(0), lit(N_GENES - 1))
    columns = col("id").cast("string"), gene_ids, gene_ids.cast("array<double>")
    return (
        spark.newSession()
        .range(n_files, numPartitions=1)
        .select(*columns)
        .toDF("file", "gene_id", "expression")
    )


@pytest.mark.parametrize("step", STEPS)
def test_large_partition_is_sent_to_python_in_small_batches(spark, step):
    def measure_batches(batches):
        return (
            pa.record_batch({"files": [batch.num_rows], "size": [batch.nbytes]})
            for batch in batches
        )

    batch_stats = (
        STEPS[step](make_single_partition_df(spark, 4000))
        .mapInArrow(measure_batches, "files long, size long")
        .collect()
    )
    assert sum(row.files for row in batch_stats) == 4000
    assert max(row.size for row in batch_stats) < 5 << 20


def test_tree_reduce_uses_small_batches_unless_batch_size_is_configured(spark):
    assert (
        tree_reduce(
            make_single_partition_df(spark, 4000), lambda batch: batch.nbytes, max
        )
        < 5 << 20
    )
    profiles_df = make_single_partition_df(spark, 4000)
    profiles_df.sparkSession.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert tree_reduce(profiles_df, len, max) == 4000


def test_large_file_is_written_in_small_blocks(spark, monkeypatch, tmp_path):
    def write_block_sizes(uri, name, blocks):
        (tmp_path / name).write_text(" ".join(str(len(block)) for block in blocks))

    monkeypatch.setattr(expression_folder, "_publish", write_block_sizes)
    columns = (
        concat(lit("f"), col("id") % 1),
        lpad(col("id").cast("string"), 45, "G"),
        lit(1.5),
    )
    lines_df = (
        spark.newSession()
        .range(300_000)
        .select(*columns)
        .toDF("file", "gene_key", "normalized_count")
    )
    assert (
        expression_folder.write_expression_folder(lines_df, str(tmp_path / "folder"))
        == 1
    )
    _, *block_sizes = map(int, (tmp_path / "f0").read_text().split())
    assert sum(block_sizes) == 300_000 * 50 and max(block_sizes) < 5 << 20


def test_coexpression_on_small_gene_panel_uses_one_python_worker_per_task(
    spark, capsys
):
    values = np.random.default_rng(0).random((5000, 3)).cumsum(axis=1)
    edges_df = coexpression.coexpression_edges(
        materialize(make_profiles_df(spark, values).coalesce(2))
    )
    edges_df.explain()
    assert (
        max(
            stage.count("MapInArrow")
            for stage in capsys.readouterr().out.split("Exchange")
        )
        == 1
    )
    expected = np.corrcoef(values.T)[np.triu_indices(3, 1)]
    assert [(edge.n, edge.weight) for edge in sorted(edges_df.collect())] == [
        (5000, pytest.approx(r)) for r in expected
    ]
