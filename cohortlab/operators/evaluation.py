"""Aggregate prediction metrics across folds, runs, models and patient subgroups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from cohortlab.functions.statistics import (
    MIN_P_VALUE,
    confidence_interval_95,
    value_for_label,
    two_sided_p_value,
)
from cohortlab.operators.roc import (
    area_under_curve,
    is_valid_prediction,
    compute_placement_values,
)
from cohortlab.workspace import materialize, materialize_table

DEFAULT_SETTING = "default"
# Decision thresholds: a score at or above the threshold is a positive prediction. Regression
# models estimate the 0/1 label; all other models output a signed margin.
REGRESSION_THRESHOLD = 0.5
MARGIN_THRESHOLD = 0.0
# Standard errors below this value are treated as floating-point noise.
_MIN_STANDARD_ERROR = 1e-12


def _class_proportions(positives: Column, negatives: Column) -> tuple[Column, Column]:
    total = positives + negatives
    return (
        try_divide(positives, total).alias("positive_share"),
        try_divide(negatives, total).alias("negative_share"),
    )


def class_balance(predictions: DataFrame) -> DataFrame:
    """Return class counts and proportions per run and fold, along with the run's overall positive rate."""
    positives = col("positives")
    negatives = col("negatives")
    run_window = Window.partitionBy("run_id")
    run_positive_rate = try_divide(
        F.sum(positives).over(run_window), F.sum(positives + negatives).over(run_window)
    )
    return (
        predictions.groupBy("run_id", "fold")
        .agg(
            count_if(is_valid_prediction() & (col("label") == 1)).alias("positives"),
            count_if(is_valid_prediction() & (col("label") == 0)).alias("negatives"),
            count_if(~is_valid_prediction()).alias("unusable"),
        )
        .select(
            "*",
            *_class_proportions(positives, negatives),
            run_positive_rate.alias("run_positive_share"),
        )
    )


def summarize_runs(run_aucs: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Return the mean AUC, its normal 95% confidence interval and the class balance per model and setting.

    ``run_aucs`` is the output of ``area_under_curve``. Runs missing from ``model_runs`` are ignored.
    """
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    standard_error = try_divide(stddev_samp("auc"), sqrt(count("auc")))
    return (
        model_runs.select(
            "run_id",
            "model",
            coalesce("setting", lit(DEFAULT_SETTING)).alias("setting"),
        )
        .join(run_aucs, "run_id", "left")
        .groupBy("model", "setting")
        .agg(
            count("auc").alias("runs"),
            avg("auc").alias("mean_auc"),
            stddev_samp("auc").alias("sd_auc"),
            *confidence_interval_95(avg("auc"), standard_error),
            coalesce(positives + negatives, lit(0)).alias("predictions"),
            *_class_proportions(positives, negatives),
        )
    )


def compare_models(summaries: DataFrame) -> DataFrame:
    """Return pairwise differences in mean AUC between ``summarize_runs`` settings with at least two runs.

    The input has one row per model and setting, so it stays small regardless of the number of predictions.
    """
    setting_stats = struct(
        "model",
        "setting",
        "mean_auc",
        (col("sd_auc") ** 2 / col("runs")).alias("variance"),
    )
    following_rows = Window.orderBy("model", "setting").rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        summaries.where(col("runs") >= 2)
        .select(
            setting_stats.alias("a"),
            collect_list(setting_stats).over(following_rows).alias("others"),
        )
        .select("a", explode("others").alias("b"))
        .select(
            *(
                col(f"{side}.{name}").alias(f"{name}_{side}")
                for side in "ab"
                for name in ("model", "setting")
            ),
            (col("a.mean_auc") - col("b.mean_auc")).alias("difference"),
            sqrt(col("a.variance") + col("b.variance")).alias("se"),
        )
        .select("*", *confidence_interval_95(col("difference"), col("se")))
        .withColumn(
            "better",
            when(col("low") > 0, "a").when(col("high") < 0, "b").otherwise("neither"),
        )
    )


def run_delong_test(scores: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Test whether two models that scored the same rows differ in AUC (DeLong et al., 1988).

    ``scores`` must have ``label`` and a ``<model>_score`` column per model. Adds both ``<model>_auc`` columns,
    their ``difference``, and its ``se``, ``z`` and ``p_value``. All are null if a class has fewer than two rows.
    """
    scores = with_placements = materialize(
        scores.dropna(subset=[f"{model_a}_score", f"{model_b}_score"])
    )
    for model in (model_a, model_b):
        score_col = f"{model}_score"
        placements = compute_placement_values(
            scores.withColumnRenamed(score_col, "score")
        )
        placements = materialize_table(placements.withColumnRenamed("score", score_col))
        placement = when(col("label") == 1, col("of_positive")).otherwise(
            col("of_negative")
        )
        with_placements = with_placements.join(placements, score_col).select(
            *with_placements.columns, placement.alias(model)
        )

    variance = var_samp(col(model_a) - col(model_b)) / count("*")
    means = (avg(model).alias(model) for model in (model_a, model_b))
    class_stats = with_placements.groupBy("label").agg(
        variance.alias("variance"), *means
    )
    se = sqrt(value_for_label(0, "variance") + value_for_label(1, "variance"))
    aucs = {
        f"{model}_auc": when(se.isNotNull(), value_for_label(1, model))
        for model in (model_a, model_b)
    }
    metrics = aucs | {
        "difference": aucs[f"{model_a}_auc"] - aucs[f"{model_b}_auc"],
        "se": se,
    }
    test_stats = class_stats.agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    test_stats = test_stats.withColumn(
        "z", when(col("se") >= _MIN_STANDARD_ERROR, col("difference") / col("se"))
    )
    p_value = when(
        isnotnull("z"), greatest(two_sided_p_value(col("z")), lit(MIN_P_VALUE))
    )
    result = test_stats.withColumn("p_value", p_value).first().asDict()
    return scores.withColumns(
        {name: lit(value).cast("double") for name, value in result.items()}
    )


def compute_score_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``files``, ``positives``, ``auc``, ``mean_error`` and ``rmse`` per group, ignoring null scores."""
    valid_scores = scores.dropna(subset="score")
    error = col("score") - col("label")
    error_metrics = valid_scores.groupBy(*group_cols).agg(
        count("*").alias("files"),
        avg(error).alias("mean_error"),
        sqrt(avg(error * error)).alias("rmse"),
    )
    joined = error_metrics.join(
        area_under_curve(valid_scores, group_cols), list(group_cols)
    )
    return joined.select(*group_cols, "files", "positives", "auc", "mean_error", "rmse")


def compute_subgroup_metrics(scored_samples: DataFrame) -> DataFrame:
    """Apply ``compute_score_metrics`` overall and by gender, smoking and tumour size. The subgroups overlap."""
    subgroups = array(
        lit("all"),
        when(col("gender_code") == 0, "gender_0").otherwise("gender_1"),
        when(col("smoking") > 0, "smoker").otherwise("non_smoker"),
        when(col("tumor_size") > 0.5, "large_tumor").otherwise("small_tumor"),
    )
    return compute_score_metrics(
        scored_samples.select(explode(subgroups).alias("subgroup"), "label", "score"),
        ["subgroup"],
    )


def confusion_counts(predictions: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Return each run's confusion matrix at its model's threshold. ``predictions`` may be a streaming DataFrame."""
    threshold = when(col("model") == "regression", REGRESSION_THRESHOLD).otherwise(
        MARGIN_THRESHOLD
    )
    predicted = col("score") >= threshold
    actual = col("label") == 1
    outcomes = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "tn": ~predicted & ~actual,
        "fn": ~predicted & actual,
    }
    tp, fp, tn, fn = map(col, outcomes)
    return (
        predictions.join(model_runs.select("run_id", "model"), "run_id", "left")
        .groupBy("run_id", "model")
        .agg(
            *(
                count_if(is_valid_prediction() & condition).alias(name)
                for name, condition in outcomes.items()
            ),
            count_if(~is_valid_prediction()).alias("unusable"),
        )
        .withColumn(
            "balanced_accuracy", (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2
        )
    )
