"""Mergeable moments of a value column and the binary label.

A moments row holds ``n``, ``positives``, the value's ``mean``, minimum (``low``) and maximum (``high``),
``squares`` (sum of squared deviations) and ``products`` (sum of cross-products of value and label
deviations). Facts are aggregated to moments once, then merged to get correlations for folds, months
or subgroups. All sums are centred, so a large offset causes no loss of precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_set,
    count,
    covar_pop,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from cohortlab.functions.parsing import is_finite

MOMENTS_SCHEMA = "n bigint, positives double, mean double, squares double, products double, low double, high double"
# Correlations above this magnitude differ from 1 or -1 only by floating-point error.
PERFECT_CORRELATION = 1 - 1e-14


def compute_moments(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "expression",
    *extra_aggs: Column
) -> DataFrame:
    """Compute the moments of ``value_col`` and ``label``, plus any ``extra_aggs``, grouped by ``keys``."""
    n = count("*")
    return df.groupBy(*keys).agg(
        n.alias("n"),
        F.sum("label").alias("positives"),
        avg(value_col).alias("mean"),
        (var_pop(value_col) * n).alias("squares"),
        (covar_pop(value_col, "label") * n).alias("products"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        *extra_aggs,
    )


def merge_moments(
    moments: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge moments rows by ``keys``, computing ``extra_aggs`` in the same aggregation.

    ``extra_aggs`` may reference ``offset``, a row's mean minus the pooled mean.
    """
    n = col("n")
    offset = col("offset")
    key_window = Window.partitionBy(*keys)
    total_count = F.sum(n).over(key_window)
    centered = moments.withColumns(
        {
            "offset": col("mean")
            - F.sum(n * col("mean")).over(key_window) / total_count,
            "surplus_positives": col("positives")
            - n * F.sum("positives").over(key_window) / total_count,
        }
    )
    return centered.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        F.sum("positives").alias("positives"),
        (F.sum(n * col("mean")) / F.sum(n)).alias("mean"),
        F.sum(col("squares") + n * offset * offset).alias("squares"),
        F.sum(col("products") + offset * col("surplus_positives")).alias("products"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        *extra_aggs,
    )


def merge_leave_one_out_moments(
    moments: DataFrame, keys: Sequence[str], fold_col: str
) -> DataFrame:
    """For each value of ``fold_col``, merge the moments of all other folds by ``keys``. Pass a materialised table.

    Uses separate prefix and suffix sums, because subtracting a fold from the total loses precision.
    Means are taken relative to the one closest to zero, so a large outlier is never the reference.
    """
    all_folds = lit(moments.agg(collect_set(fold_col)).first()[0]).cast(
        ArrayType(moments.schema[fold_col].dataType)
    )
    grid = (
        moments.select(*keys)
        .distinct()
        .withColumn(fold_col, explode(all_folds))
        .join(moments, [*keys, fold_col], "left")
    )
    key_window = Window.partitionBy(*keys)
    frames = [
        key_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc(fold_col), desc(fold_col))
    ]
    n = col("n")
    positives = col("positives")
    offset = col("mean") - col("origin")
    sum_terms = {
        "n": n,
        "positives": positives,
        "total": n * offset,
        "squares": col("squares") + n * offset * offset,
        "products": col("products") + positives * offset,
    }
    summed = grid.withColumn(
        "origin", min_by("mean", F.abs("mean")).over(key_window)
    ).select(
        *keys,
        fold_col,
        "origin",
        *(
            sum(zeroifnull(F.sum(term).over(frame)) for frame in frames).alias(name)
            for name, term in sum_terms.items()
        ),
        least(*(F.min("low").over(frame) for frame in frames)).alias("low"),
        greatest(*(F.max("high").over(frame) for frame in frames)).alias("high"),
    )
    mean_shift = try_divide("total", n)
    centered_columns = {
        "mean": col("origin") + mean_shift,
        "squares": col("squares") - n * mean_shift * mean_shift,
        "products": col("products") - positives * mean_shift,
    }
    return summed.where(n > 0).withColumns(centered_columns).drop("origin", "total")


def is_non_constant() -> Column:
    """Return whether the values vary. Rounding error can leave ``squares`` above zero for constant values."""
    return col("low") < col("high")


def sample_stddev() -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for constant values."""
    return sqrt(
        try_divide(when(is_non_constant(), col("squares")).otherwise(0.0), col("n") - 1)
    )


def label_correlation() -> Column:
    """Return Pearson's r between the value and the label, or null if either is constant."""
    n, positives = col("n"), col("positives")
    r = try_divide("products", sqrt("squares") * sqrt(positives * (n - positives) / n))
    return when(
        is_non_constant() & is_finite(r),
        when(F.abs(r) > PERFECT_CORRELATION, signum(r)).otherwise(r),
    )
