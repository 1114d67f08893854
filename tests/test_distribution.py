"""Tests for the partitioning, skew and aggregation utilities, with thresholds lowered so small datasets trigger them."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, least, lit, row_number, when

from cohortlab.operators import ordering, profiles, reduction, skew
from cohortlab.operators.expression import build_expression_profiles
from cohortlab.operators.gene_statistics import marker_auc
from cohortlab.operators.ordering import (
    range_bucket,
    with_row_numbers,
    with_running_minimum,
)
from cohortlab.operators.profiles import (
    PackingSpec,
    combine_locally,
    filter_genes,
    merge_fragments,
    explode_profiles,
)
from cohortlab.operators.skew import salted_join, skew_join
from cohortlab.queries.inputs import load_cohort
from cohortlab.sources.expression_folder import write_expression_folder
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import (
    ScratchSpace,
    materialize,
    create_work_directory,
    get_shared_directory,
)
from tests.made_up import EXPRESSION_FILE_SUFFIX, NAN, make_profiles_df
from tests.support import assert_same_rows, collect_tuples


def test_marker_auc_matches_sql_with_many_buckets(messy):
    assert_same_rows(
        marker_auc(load_cohort(messy.spark, str(messy.folder)), 9),
        messy.stated("gene_auc"),
    )


@pytest.mark.parametrize("lines_per_task", [0, 1000, 10_000])
def test_hot_file_is_not_split_by_aqe_skew_join(
    spark, configure, tmp_path, lines_per_task
):
    configure(
        {
            "autoBroadcastJoinThreshold": -1,
            "adaptive.forceOptimizeSkewedJoin": True,
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
            "adaptive.advisoryPartitionSizeInBytes": 1,
        }
    )
    hot_file = f"hot{EXPRESSION_FILE_SUFFIX}"
    id_col = col("id")
    lines_df = spark.range(0, 6000, 1, 6).select(
        lit(hot_file), concat(lit("|"), id_col % 50), id_col.cast("double")
    )
    lines_df = materialize(lines_df.toDF("file", "gene_key", "normalized_count"))
    details_df = create_local_dataframe(
        spark, [(hot_file, 1.0)], "file string, label double"
    )
    assert collect_tuples(
        build_expression_profiles(lines_df, details=details_df).select(
            F.size("gene_id")
        )
    ) == [(50,)]
    other_files_df = create_local_dataframe(
        spark, [("a", "|1", 1.0), ("a/b", "|1", 1.0)], lines_df.schema.toDDL()
    )
    assert (
        write_expression_folder(
            lines_df.union(other_files_df), str(tmp_path), lines_per_task
        )
        == 2
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", hot_file]
    assert sorted((tmp_path / hot_file).read_text().splitlines()[1:]) == sorted(
        f"|{n % 50}\t{n}.0" for n in range(6000)
    )


def test_hot_file_is_pre_aggregated_before_shuffle(spark):
    gene_id = (col("id") % 10).cast("int")
    lines_df = spark.range(0, 40_000, 1, 4).select(
        lit("hot"), gene_id, col("id").cast("double")
    )
    fragments_df = combine_locally(lines_df.toDF("file", "gene_id", "expression"))
    assert collect_tuples(fragments_df.select(F.size("gene_id"))) == [(10,)] * 4


def test_measures_are_aggregated_by_composite_key(spark):
    spec = PackingSpec(
        ("file", "batch"),
        {"low": "min", "witness": "tie_break", "high": "max", "lines": "sum"},
    )
    rows = [
        ("a", 1, 7, 2.0, 1),
        ("a", 1, 7, 1.0, 9),
        ("a", 1, 7, 1.0, 5),
        ("a", 2, 7, 3.0, 4),
        ("a", 1, -2, 0.0, 0),
    ]
    rows.append(("b", 1, None, 1.0, 1))
    lines_df = create_local_dataframe(
        spark, rows, "file string, batch int, gene_id int, low double, witness int"
    )
    lines_df = lines_df.withColumns(
        {"high": col("low"), "lines": lit(1).cast("bigint")}
    )
    expected = [
        ("a", 1, -2, 0.0, 0, 0.0, 1),
        ("a", 1, 7, 1.0, 5, 2.0, 3),
        ("a", 2, 7, 3.0, 4, 3.0, 1),
    ]
    assert_same_rows(
        explode_profiles(
            merge_fragments(combine_locally(lines_df, spec), lines_df, spec), spec
        ),
        expected,
    )


def test_filter_genes_retains_files_with_no_matching_genes(spark):
    cohort_df = make_profiles_df(
        spark, np.array([[1, 2, 3], [NAN, 5, NAN], [7, NAN, NAN]])
    ).coalesce(1)
    filtered_df = filter_genes(cohort_df, [2, 0]).select("gene_id", "expression")
    assert collect_tuples(filtered_df) == [([0, 2], [1.0, 3.0]), ([], []), ([0], [7.0])]


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a skewed DataFrame: most rows share one group, half the values tie, and the rest are nearly equal."""
    value = when(col("id") % 2 == 0, 0.5).otherwise(0.5 + F.hash("id") * 1e-20)
    return spark.range(0, 6000, 1, 5).withColumns(
        {"group": least(col("id") % 9, lit(2)), "value": value}
    )


def test_range_buckets_are_balanced_regardless_of_skew_and_partitioning(crowded):
    def get_bucket_sizes(df):
        return sorted(
            collect_tuples(
                crowded.groupBy(
                    range_bucket(df, ["value", "id"], keys_per_bucket=50)
                ).count()
            )
        )

    assert max(size for _, size in get_bucket_sizes(crowded)) < 500
    assert get_bucket_sizes(crowded) == get_bucket_sizes(crowded.repartition(3))


def test_bucket_count_is_capped_at_max_buckets(crowded, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_BUCKETS", 20)
    assert (
        crowded.select(range_bucket(crowded, ["id"], keys_per_bucket=2))
        .distinct()
        .count()
        == 20
    )


def test_bucketed_windows_match_native_windows(crowded):
    order_cols = ["value", "id"]
    bucket = range_bucket(crowded, order_cols, keys_per_bucket=50)
    group_window = Window.partitionBy("group")
    numbered_df = with_row_numbers(crowded, ["group"], order_cols, bucket).select(
        "id", "row_no", "row_count"
    )
    expected_df = crowded.select(
        "id",
        row_number().over(group_window.orderBy(*order_cols)),
        count("*").over(group_window),
    )
    assert_same_rows(numbered_df, expected_df)
    noise = F.hash("id") % 1000 - col("id")
    running_min_df = with_running_minimum(
        crowded, order_cols, bucket, noise, "lowest"
    ).select("id", "lowest")
    assert_same_rows(
        running_min_df,
        crowded.select("id", F.min(noise).over(Window.orderBy(*order_cols))),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join(spark, crowded, how):
    lookup_df = create_local_dataframe(
        spark, [(2, "hot"), (1, "cold"), (5, "unused")], "group bigint, name string"
    )
    assert_same_rows(
        salted_join(crowded, lookup_df, "group", "id", how),
        crowded.join(lookup_df, "group", how),
    )


def test_skew_join_matches_native_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    df = spark.range(300).withColumn("key", least(col("id") % 30, lit(20)))
    key_counts_df = df.groupBy("key").count()
    assert_same_rows(
        skew_join(df, key_counts_df, "key", "count"), df.join(key_counts_df, "key")
    )


def test_tree_reduce_merges_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 2)
    numbers_df = spark.range(0, 1000, 1, 9)

    def summarize(batch):
        return batch.num_rows, batch["id"].to_numpy().sum()

    assert reduction.tree_reduce(numbers_df, summarize, rows_per_slice=30) == (
        1000,
        499_500,
    )
    assert reduction.tree_reduce(numbers_df.where("id < 0"), summarize) is None


def test_intermediate_results_use_shared_checkpoint_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    work_dirs = [create_work_directory(spark, "test") for _ in range(2)]
    assert all(work_dir.startswith(shared_dir) for work_dir in work_dirs)
    assert work_dirs[0] != work_dirs[1]


def test_scratch_tables_are_deleted_on_replace_and_context_exit(spark):
    def count_scratch_dirs() -> int:
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*")))

    initial_count = count_scratch_dirs()
    with ScratchSpace() as scratch:
        original_df = scratch.table(spark.range(3))
        assert (
            scratch.replace(original_df, original_df.where("id > 0")).count() == 2
            and count_scratch_dirs() == initial_count + 1
        )
    assert count_scratch_dirs() == initial_count


def test_get_shared_directory_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_directory(SimpleNamespace(sparkContext=spark_context, conf={}))
