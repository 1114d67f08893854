"""Summary statistics of the clinical factors for patients with and without metastasis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortlab.functions.statistics import value_for_label
from cohortlab.operators import moments
from cohortlab.operators.clinical import CLINICAL_FACTORS, deduplicate_forms
from cohortlab.operators.ordering import range_bucket, with_running_totals
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import materialize


def compute_exact_medians(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median``. Spark's built-in collects a group's distinct values in a single task."""
    counts = df.groupBy(*group_cols, value_col).count()
    cumulative = with_running_totals(
        counts,
        group_cols,
        [value_col],
        range_bucket(df, [value_col], group_cols),
        {"rows": col("count")},
    )

    def min_value_where(condition: Column) -> Column:
        return F.min(when(condition, col(value_col)))

    twice_running_rows = 2 * col("running_rows")
    total_rows = col("total_rows")
    median = (
        min_value_where(twice_running_rows >= total_rows)
        + min_value_where(twice_running_rows > total_rows)
    ) / 2
    return cumulative.groupBy(*group_cols).agg(median.alias("median"))


def describe_factors(coded_forms: DataFrame) -> DataFrame:
    """Return each factor's count, mean and median per class, and its label correlation ``r``. Always five rows."""
    patients = materialize(
        deduplicate_forms(coded_forms).select("label", *CLINICAL_FACTORS)
    )
    values = patients.unpivot("label", list(CLINICAL_FACTORS), "factor", "value")
    class_keys = ["factor", "label"]
    class_stats = moments.compute_moments(values, class_keys, "value").join(
        compute_exact_medians(values, class_keys, "value"), class_keys
    )
    columns = {
        f"{name}{label}": value_for_label(label, name)
        for name in ("n", "mean", "median")
        for label in (0, 1)
    }
    factor_stats = moments.merge_moments(
        class_stats, ["factor"], *(value.alias(name) for name, value in columns.items())
    )
    factors = create_local_dataframe(
        coded_forms.sparkSession,
        [(factor,) for factor in CLINICAL_FACTORS],
        "factor string",
    )
    return (
        factors.join(factor_stats, "factor", "left")
        .select("factor", *columns, moments.label_correlation().alias("r"))
        .fillna({"n0": 0, "n1": 0})
    )
