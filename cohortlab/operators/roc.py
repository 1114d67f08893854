"""ROC curves and related classification metrics.

Predictions have ``label`` and ``score`` columns; a higher score indicates the positive class. Metrics
are computed per ``group``, such as a run. Rows are first aggregated to counts per distinct score, so
ties add no cost, and then ranked in range buckets, so no group has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortlab.functions.arrays import array_literal
from cohortlab.functions.parsing import is_finite
from cohortlab.functions.statistics import confidence_interval_95
from cohortlab.operators.ordering import range_bucket, with_running_totals

RUN_KEYS = ("run_id",)


def is_valid_prediction() -> Column:
    """Return whether the label is 0 or 1 and the score is finite. The result is never null."""
    return coalesce(col("label").isin(0.0, 1.0) & is_finite(col("score")), lit(False))


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the valid predictions, normalizing a score of -0.0 to 0.0."""
    valid_df = predictions.where(col("label").isin(0.0, 1.0) & is_finite(col("score")))
    return valid_df.withColumn("score", col("score") + 0.0)


def count_classes_by_score(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score and add its order-preserving ``bucket``."""
    valid_df = filter_valid_predictions(predictions)
    return valid_df.groupBy(
        *group, range_bucket(valid_df, ["score"], group).alias("bucket"), "score"
    ).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def _compute_threshold_counts(
    predictions: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return class counts per score, with ``tp`` and ``fp`` at that threshold and the group's class totals."""
    class_counts = {name: col(name) for name in ("positives", "negatives")}
    cumulative_df = with_running_totals(
        count_classes_by_score(predictions, group),
        group,
        ["score"],
        col("bucket"),
        class_counts,
    )

    def count_at_or_above(name: str) -> Column:
        return col(f"total_{name}") - col(f"running_{name}") + col(name)

    return cumulative_df.withColumns(
        {"tp": count_at_or_above("positives"), "fp": count_at_or_above("negatives")}
    )


def roc_curve(predictions: DataFrame, group: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute the exact ROC curve: one point per distinct score, classifying scores at or above it as positive."""
    return _compute_threshold_counts(predictions, group).select(
        *group,
        col("score").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "total_positives").alias("tpr"),
        try_divide("fp", "total_negatives").alias("fpr"),
    )


def _merge_score_ranges(
    ranges: DataFrame, group: Sequence[str], order_col: str
) -> DataFrame:
    """Merge consecutive score ranges. Each positive adds one to ``wins`` for every negative in a lower range."""
    lower_negatives = F.sum("negatives").over(
        Window.partitionBy(*group).orderBy(order_col)
    ) - col("negatives")
    concordant_pairs = col("wins") + col("positives").cast("double") * lower_negatives
    totals = (F.sum(name).alias(name) for name in ("positives", "negatives", "wins"))
    return ranges.withColumn("wins", concordant_pairs).groupBy(*group).agg(*totals)


def area_under_curve(
    predictions: DataFrame, group: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the exact ``auc``: the fraction of concordant positive-negative pairs, with ties counted as half.

    The AUC is null unless both classes are present, and values below 0.5 are not inverted. Pairs are
    counted without being materialized.
    """
    tie_credit = col("positives").cast("double") * col("negatives") / 2
    buckets = _merge_score_ranges(
        count_classes_by_score(predictions, group).withColumn("wins", tie_credit),
        [*group, "bucket"],
        "score",
    )
    return auc_from_buckets(buckets, group)


def auc_from_buckets(buckets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the AUC from each order-preserving ``bucket``'s class counts and within-bucket concordant pairs (``wins``)."""
    auc = try_divide("wins", col("positives").cast("double") * col("negatives"))
    return _merge_score_ranges(buckets, group, "bucket").select(
        *group, "positives", "negatives", auc.alias("auc")
    )


def pooled_and_fold_auc(
    predictions: DataFrame, group: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the AUC pooled over all folds, along with the mean, minimum and maximum per-fold AUC."""
    is_pooled = isnull("fold")
    expanded_df = predictions.withColumn("fold", explode(array(lit(None), col("fold"))))
    fold_auc = when(~is_pooled, col("auc"))
    return (
        area_under_curve(expanded_df, [*group, "fold"])
        .groupBy(*group)
        .agg(
            *(
                F.max(when(is_pooled, col(name))).alias(name)
                for name in ("positives", "negatives", "auc")
            ),
            avg(fold_auc).alias("mean_fold_auc"),
            F.min(fold_auc).alias("min_fold_auc"),
            F.max(fold_auc).alias("max_fold_auc"),
        )
    )


def delong_interval(
    predictions: DataFrame, group: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the AUC with its standard error and 95% confidence interval (DeLong et al., 1988).

    Groups with fewer than two rows of either class have no variance estimate and are excluded.
    """

    def compute_placement_moments(
        class_col: str, other_class_col: str, other_at_or_above_col: str
    ) -> tuple[Column, Column]:
        """Return the mean fraction of the other class that scores higher, and the variance of that mean."""
        centered = (
            try_divide(
                col(other_at_or_above_col) - col(other_class_col) / 2,
                f"total_{other_class_col}",
            )
            - 0.5
        )
        n = F.sum(class_col)
        mean = try_divide(F.sum(col(class_col) * centered), n)
        variance = (
            try_divide(F.sum(col(class_col) * centered * centered), n) - mean * mean
        )
        return mean + 0.5, try_divide(greatest(variance, lit(0.0)), n - 1)

    _, positive_variance = compute_placement_moments("positives", "negatives", "fp")
    auc, negative_variance = compute_placement_moments("negatives", "positives", "tp")
    low, high = confidence_interval_95(col("auc"), col("se"))
    return (
        _compute_threshold_counts(predictions, group)
        .where(least("total_positives", "total_negatives") >= 2)
        .groupBy(*group)
        .agg(auc.alias("auc"), sqrt(positive_variance + negative_variance).alias("se"))
        .withColumns({"low": greatest(low, lit(0.0)), "high": least(high, lit(1.0))})
    )


def compute_placement_values(predictions: DataFrame) -> DataFrame:
    """Compute, per distinct ``score``, the fraction of the other class it is correctly ranked against.

    ``of_positive`` applies to a positive with this score and ``of_negative`` to a negative. Ties count as half.
    """
    negative_fraction_above = try_divide(
        col("fp") - col("negatives") / 2, "total_negatives"
    )
    positive_fraction_above = try_divide(
        col("tp") - col("positives") / 2, "total_positives"
    )
    placement_cols = (1 - negative_fraction_above).alias(
        "of_positive"
    ), positive_fraction_above.alias("of_negative")
    return _compute_threshold_counts(predictions, []).select("score", *placement_cols)


def find_best_threshold(
    predictions: DataFrame, group: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Find the threshold that maximizes sensitivity plus specificity (Youden's J). Ties go to the highest threshold."""
    tp, fp, positives, negatives = map(
        col, ("tp", "fp", "total_positives", "total_negatives")
    )
    # Cross-multiply as decimals so that ties are exact and large counts do not overflow.
    scaled_youden_j = (
        tp.cast("decimal(18,0)") * negatives - fp.cast("decimal(18,0)") * positives
    )
    return (
        _compute_threshold_counts(predictions, group)
        .where(least(positives, negatives) > 0)
        .groupBy(*group)
        .agg(
            F.max(
                struct(
                    scaled_youden_j.alias("merit"),
                    "score",
                    tp,
                    fp,
                    positives,
                    negatives,
                )
            ).alias("best")
        )
        .select(*group, "best.*")
        .select(
            *group,
            col("score").alias("threshold"),
            tp,
            fp,
            (negatives - fp).alias("tn"),
            (positives - tp).alias("fn"),
            (tp / positives).alias("sensitivity"),
            ((negatives - fp) / negatives).alias("specificity"),
        )
    )


def average_precision(
    predictions: DataFrame, group: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the mean precision at the positives' scores, with the prevalence as the chance baseline."""
    positives = col("positives")
    precision = col("tp") / (col("tp") + col("fp"))
    return (
        _compute_threshold_counts(predictions, group)
        .groupBy(*group)
        .agg(
            (F.sum(positives) / F.sum(positives + col("negatives"))).alias(
                "prevalence"
            ),
            try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def decile_calibration(
    predictions: DataFrame, group: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the observed positive rate per score decile. Tied scores fall in the same decile."""
    total = col("total_positives") + col("total_negatives")
    count_below = total - col("tp") - col("fp")
    decile = (call_function("div", 10 * count_below, total) + 1).cast("int")
    decile_size = F.sum(col("positives") + col("negatives"))
    positive_rate = F.sum("positives") / decile_size
    return (
        _compute_threshold_counts(predictions, group)
        .groupBy(*group, decile.alias("decile"))
        .agg(
            decile_size.alias("predictions"),
            F.sum("positives").alias("positives"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            positive_rate.alias("positive_rate"),
            try_divide(positive_rate, F.max(col("total_positives") / total)).alias(
                "lift"
            ),
        )
    )


def approx_roc_curve(
    predictions: DataFrame,
    group: Sequence[str] = RUN_KEYS,
    steps: int = 100,
    quantiles: int = 500,
) -> DataFrame:
    """Approximate the ROC curve at ``steps + 1`` evenly spaced false positive rates, and its AUC, without a full sort.

    Each class is summarized in one pass by evenly spaced ``quantiles``. The error is at most
    0.7 / ``quantiles`` for either rate and twice that for the AUC. Groups without both classes are excluded.
    """
    probabilities = array_literal([(i + 0.5) / quantiles for i in range(quantiles)])
    quantile_counts = (
        filter_valid_predictions(predictions)
        .groupBy(*group, "label")
        .agg(percentile_approx("score", probabilities, 10 * quantiles).alias("scores"))
        .select(*group, "label", explode("scores").alias("score"))
        .groupBy(*group, "score")
        .agg(
            count_if(col("label") == 1).alias("rise"),
            count_if(col("label") == 0).alias("run"),
        )
    )
    # Each group now has at most 2 * quantiles rows, one per linear segment of its curve.
    rise, run, tp, fp = map(col, ("rise", "run", "tp", "fp"))
    group_window = Window.partitionBy(*group)
    cumulative_window = group_window.orderBy(desc("score"))
    segments = (
        quantile_counts.withColumns(
            {
                "tp": F.sum(rise).over(cumulative_window),
                "fp": F.sum(run).over(cumulative_window),
            }
        )
        .withColumn(
            "auc", F.sum(run * (tp - rise / 2)).over(group_window) / quantiles**2
        )
        .withColumn(
            "both_classes", F.sum(rise + run).over(group_window) == 2 * quantiles
        )
        .where(col("both_classes") & (run > 0))
    )
    step = col("step")
    first_step = when(fp == run, 0).otherwise(floor((fp - run) * steps / quantiles) + 1)
    last_step = floor(fp * steps / quantiles)
    tpr = (tp - rise * (fp - step * quantiles / steps) / run) / quantiles
    return (
        segments.where(first_step <= last_step)
        .withColumn(
            "step", explode(sequence(first_step.cast("int"), last_step.cast("int")))
        )
        .select(
            *group,
            step,
            (step / steps).alias("fpr"),
            when(step < steps, tpr).otherwise(1.0).alias("tpr"),
            "auc",
        )
    )
