"""Evaluate stored predictions from cross-validation folds or standalone files."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, try_divide

from cohortlab.functions.arrays import array_literal
from cohortlab.operators.evaluation import summarize_runs
from cohortlab.operators.roc import area_under_curve, roc_curve
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.sources.filesystem import validate_paths
from cohortlab.sources.predictions import (
    read_fold_files,
    read_fold_predictions,
    report_unusable_lines,
)
from cohortlab.sources.tables import create_local_dataframe, write_table
from cohortlab.workspace import cached, materialize, materialize_table

POOLED = "pooled"


@dataclass(frozen=True)
class EvaluationResult:
    """The pooled AUC per run, a summary per model and setting, and the number of invalid lines skipped."""

    runs: DataFrame
    summary: DataFrame
    unusable_lines: int


def evaluate_predictions(folder: str, model_runs: DataFrame) -> EvaluationResult:
    """Compute each run's AUC pooled over its folds and summarize the runs listed in ``model_runs``.

    ``model_runs`` has ``run_id``, ``model`` and ``setting`` columns. The prediction files are parsed only once.
    """
    with cached(read_fold_predictions(model_runs.sparkSession, folder)) as predictions:
        invalid_line_count = report_unusable_lines(predictions, folder)
        runs = materialize(area_under_curve(predictions))
    return EvaluationResult(runs, summarize_runs(runs, model_runs), invalid_line_count)


def report_prediction_files(
    spark: SparkSession, path_lists: Mapping[str, Sequence[str]], output_folder: str
) -> DataFrame:
    """Report class counts and AUC for each path in each named list, plus a ``pooled`` row per list.

    A path is a prediction file or a folder of them, such as a study output. Each list's pooled ROC
    curve is written to the ``roc_curves`` table in the output folder, overwriting any existing table.
    """
    named_paths = [
        (name, path)
        for name, paths in path_lists.items()
        for path in dict.fromkeys(paths)
    ]
    curves_path = output_folder and f"{output_folder}/roc_curves"
    validate_paths(
        spark,
        {f"a path of {name} ({path})": path for name, path in named_paths},
        {"the output folder": curves_path},
    )
    # Use fold as a source id: paths count up from 0 and pooled lists count down from -1.
    pool_ids = {name: -index for index, name in enumerate(path_lists, 1)}
    sources = [
        (fold, name, posixpath.basename(path.rstrip("/")))
        for fold, (name, path) in enumerate(named_paths)
    ]
    sources += [(fold, name, POOLED) for name, fold in pool_ids.items()]
    sources_df = create_local_dataframe(
        spark, sources, "fold int, list_name string, source string"
    )

    per_path_df = materialize_table(
        read_fold_files(
            spark, {fold: path for fold, (_, path) in enumerate(named_paths)}
        )
    )
    pooled_df = per_path_df.withColumn(
        "fold",
        get(array_literal([pool_ids[name] for name, _ in named_paths], "int"), "fold"),
    )
    roc_points = broadcast_if_small(sources_df, len(sources)).join(
        roc_curve(pooled_df, ["fold"]), "fold"
    )
    write_table(roc_points.drop("fold", "source"), curves_path)

    predictions = per_path_df.unionByName(pooled_df)
    metrics = (
        predictions.groupBy("fold")
        .count()
        .join(area_under_curve(predictions, ["fold"]), "fold", "left")
    )
    valid_count = col("positives") + col("negatives")
    return (
        sources_df.join(metrics, "fold", "left")
        .fillna(0, ["count", "positives", "negatives"])
        .withColumns(
            {
                "unusable": col("count") - valid_count,
                "positive_share": try_divide("positives", valid_count),
            }
        )
        .select(
            "list_name",
            "source",
            "positives",
            "negatives",
            "unusable",
            "positive_share",
            "auc",
        )
    )
