"""Statistical expressions shared by several operators."""

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

Z_95 = 1.959963984540054
MIN_P_VALUE = 1e-300

# Correlations are rounded to this many decimals before comparison, so that Spark's nondeterministic
# summation order does not affect ranks or threshold checks.
COMPARISON_DECIMALS = 9


def round_for_comparison(correlation: Column) -> Column:
    return F.round(correlation, COMPARISON_DECIMALS)


def abs_correlation(correlation: Column) -> Column:
    """Return the rounded absolute correlation used for rankings and thresholds."""
    return F.abs(round_for_comparison(correlation))


def confidence_interval_95(
    estimate: Column, standard_error: Column
) -> tuple[Column, Column]:
    """Return the ``low`` and ``high`` bounds of the normal 95% confidence interval."""
    margin = Z_95 * standard_error
    return (estimate - margin).alias("low"), (estimate + margin).alias("high")


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z-score. Uses a UDF because Spark has no built-in erfc."""

    @arrow_udf("double")
    def erfc(values: pa.Array) -> pa.Array:
        results = [
            None if value is None else math.erfc(value) for value in values.to_pylist()
        ]
        return pa.array(results, pa.float64())

    return erfc(F.abs(z) / math.sqrt(2))


def value_for_label(label: int, value: Column | str) -> Column:
    """Aggregate a group to the ``value`` of its row with ``label``. Assumes at most one row per label."""
    return F.max(
        when(col("label") == label, col(value) if isinstance(value, str) else value)
    )
