"""Per-gene statistics. Expression facts are partially aggregated within each task before the shuffle."""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atanh,
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    get,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from cohortlab.functions.arrays import array_literal
from cohortlab.functions.parsing import extract_site_code
from cohortlab.functions.statistics import (
    MIN_P_VALUE,
    value_for_label,
    two_sided_p_value,
)
from cohortlab.operators import moments
from cohortlab.operators.clinical import CLINICAL_FACTORS
from cohortlab.operators.ordering import (
    range_bucket,
    with_row_numbers,
    with_running_minimum,
)
from cohortlab.operators.profiles import explode_profiles
from cohortlab.operators.roc import auc_from_buckets
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import materialize, materialize_table

FALSE_DISCOVERY_RATE = 0.05
QUANTILE_PERCENTS = (5, 25, 50, 75, 95)
FACTS_PER_BUCKET = 1 << 19
# Number of a gene's split points that count as one row when estimating the broadcast size.
_SPLIT_POINTS_PER_ROW = 32

# Tolerances on the residual fraction of a variable's sum of squares. Below them, a factor is collinear
# with the earlier factors, and expression or label is fully explained by the factors.
_COLLINEARITY_TOLERANCE = 1e-12
_RESIDUAL_VARIANCE_TOLERANCE = 1e-9


def differential_expression(cohort: DataFrame) -> DataFrame:
    """Return each gene's per-class count, mean and standard deviation, with the fold change and Welch's ``t``."""
    class_stats = {"n": col("n"), "mean": col("mean"), "sd": moments.sample_stddev()}
    columns = {
        f"{name}{label}": value_for_label(label, value)
        for name, value in class_stats.items()
        for label in (0, 1)
    }
    n0, n1, mean0, mean1, sd0, sd1 = map(col, columns)
    return (
        moments.compute_moments(explode_profiles(cohort), ["gene_id", "label"])
        .groupBy("gene_id")
        .agg(*(value.alias(name) for name, value in columns.items()))
        .withColumn("fold_change", when((mean0 > 0) & (mean1 > 0), mean1 / mean0))
        .withColumn(
            "t", try_divide(mean1 - mean0, sqrt(sd1 * sd1 / n1 + sd0 * sd0 / n0))
        )
        .fillna({"n0": 0, "n1": 0})
    )


def add_fdr_q_values(
    correlations: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a ``p_value`` from the Fisher z-transformation and the Benjamini-Hochberg ``q_value``.

    Genes with fewer than four observations cannot be tested and are dropped.
    """
    p_value = greatest(
        two_sided_p_value(atanh("r") * sqrt(col("n") - 3)), lit(MIN_P_VALUE)
    )
    tested = correlations.where(col("n") >= 4).withColumn("p_value", p_value)
    # A q-value is a running minimum over all less significant genes, so sort by descending p-value.
    tested = materialize(tested.withColumn("evidence", -col("p_value")))
    order_cols = ["evidence", "gene_id"]
    bucket = range_bucket(tested, order_cols)
    num_genes = col("row_count")
    adjusted_p_value = col("p_value") * (num_genes / (num_genes - col("row_no") + 1))
    ranked = materialize(with_row_numbers(tested, [], order_cols, bucket))
    return with_running_minimum(
        ranked, order_cols, bucket, adjusted_p_value, "q_value"
    ).select(
        *correlations.columns,
        "p_value",
        "q_value",
        (col("q_value") <= fdr).alias("significant"),
    )


def _count_concordant_pairs_per_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def centered_u_statistic(
        positives: pa.ListScalar, negatives: pa.ListScalar
    ) -> float:
        """Return the positives' Mann-Whitney U statistic minus half the number of pairs."""
        pos = positives.values.to_numpy()
        sorted_neg = np.sort(negatives.values.to_numpy())
        return (
            sorted_neg.searchsorted(pos)
            + sorted_neg.searchsorted(pos, "right")
            - len(sorted_neg)
        ).sum() / 2

    for batch in batches:
        expected_u = batch["positives"].to_numpy() / 2 * batch["negatives"].to_numpy()
        u = expected_u + np.fromiter(
            map(
                centered_u_statistic, batch["positive_values"], batch["negative_values"]
            ),
            float,
        )
        yield batch.drop_columns(["positive_values", "negative_values"]).append_column(
            "wins", pa.array(u)
        )


def marker_auc(
    cohort: DataFrame, facts_per_bucket: int = FACTS_PER_BUCKET
) -> DataFrame:
    """Compute each gene's AUC, using its expression as the score for the label.

    Values are bucketed by per-gene quantiles and shuffled once, as arrays. A value shared by many
    files becomes a split point and gets its own bucket, where it is counted rather than collected.
    """
    profiles = materialize(cohort.select("label", "gene_id", "expression"))
    facts = explode_profiles(profiles)
    value = col("expression")
    n_splits = profiles.count() // facts_per_bucket + 1
    probs = array_literal(np.arange(1, n_splits + 1) / (n_splits + 1))
    splits = materialize_table(
        facts.groupBy("gene_id").agg(
            percentile_approx(value, probs, 8 * n_splits).alias("cuts")
        )
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get("cuts", index + step - 1) < value, index + step).otherwise(
            index
        )

    steps = lit([1 << bit for bit in reversed(range(n_splits.bit_length()))])
    indexed = facts.join(
        broadcast_if_small(
            splits, splits.count() * math.ceil(n_splits / _SPLIT_POINTS_PER_ROW)
        ),
        "gene_id",
    )
    indexed = indexed.withColumn("below", aggregate(steps, lit(0), binary_search_step))
    bucket = 2 * col("below") + get("cuts", "below").eqNullSafe(value).cast("int")
    is_split_point = col("bucket") % 2 == 1
    classes = {"positive": col("label") == 1, "negative": col("label") == 0}
    buckets = (
        indexed.withColumn("bucket", bucket)
        .groupBy("gene_id", "bucket")
        .agg(
            *(
                count_if(in_class).alias(f"{name}s")
                for name, in_class in classes.items()
            ),
            *(
                collect_list(when(in_class & ~is_split_point, value)).alias(
                    f"{name}_values"
                )
                for name, in_class in classes.items()
            ),
        )
    )
    schema = "gene_id int, bucket int, positives bigint, negatives bigint, wins double"
    return auc_from_buckets(
        buckets.mapInArrow(_count_concordant_pairs_per_bucket, schema), ["gene_id"]
    )


def compute_site_anova(cohort: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of each gene's expression by collection site."""
    by_site = moments.compute_moments(
        explode_profiles(
            cohort.withColumn("site", extract_site_code(col("patient_id")))
        ),
        ["gene_id", "site"],
    )
    n, num_sites, ss_between, ss_within = map(col, ("n", "sites", "between", "within"))
    pooled = moments.merge_moments(
        by_site,
        ["gene_id"],
        count("*").alias("sites"),
        F.sum(n * col("offset") * col("offset")).alias("between"),
        F.sum(when(moments.is_non_constant(), col("squares")).otherwise(0.0)).alias(
            "within"
        ),
    )
    return pooled.where((num_sites >= 2) & moments.is_non_constant()).select(
        "gene_id",
        n,
        num_sites,
        try_divide(ss_between, ss_between + ss_within).alias("site_share"),
        try_divide(ss_between * (n - num_sites), ss_within * (num_sites - 1)).alias(
            "f_ratio"
        ),
    )


def compute_partial_correlations(
    cohort: DataFrame, factors: Sequence[str] = CLINICAL_FACTORS
) -> DataFrame:
    """Return each gene's ``r`` with the label and its ``partial_r`` after controlling for ``factors``.

    A single aggregation computes each gene's covariance matrix over the files that contain it. The factors
    are then removed by Gaussian elimination, which avoids a second pass to compute residuals.
    """
    variables = [*factors, "expression", "label"]

    def cov_entry(left: str, right: str) -> Column:
        return col(f"{left}_by_{right}")

    def variable_pairs(start: int) -> list[tuple[str, str]]:
        return list(itertools.combinations_with_replacement(variables[start:], 2))

    # Shift the factors by an arbitrary sample's values so their raw sums lose no precision to a large offset.
    cohort = materialize(cohort.select("gene_id", *variables))
    reference_row = cohort.select(*factors).first()
    shifted = cohort.withColumns(
        {
            name: col(name) - (reference_row[name] if reference_row else 0.0)
            for name in factors
        }
    )

    def covariance(left: str, right: str) -> Column:
        if "expression" in (left, right):
            return covar_pop(left, right)
        return avg(col(left) * col(right)) - avg(left) * avg(right)

    gene_stats = moments.compute_moments(
        explode_profiles(shifted),
        ["gene_id"],
        "expression",
        *(covariance(a, b).alias(f"{a}_by_{b}") for a, b in variable_pairs(0)),
        *(avg(col(name) * col(name)).alias(f"{name}_scale") for name in factors),
        *(
            covariance(name, name).alias(f"{name}_scale")
            for name in ("expression", "label")
        ),
    )
    for i, factor in enumerate(factors, start=1):
        pivot = cov_entry(factor, factor)
        inverse = when(
            pivot > _COLLINEARITY_TOLERANCE * col(f"{factor}_scale"), 1 / pivot
        ).otherwise(0.0)
        gene_stats = gene_stats.withColumns(
            {
                f"{a}_by_{b}": cov_entry(a, b)
                - cov_entry(factor, a) * cov_entry(factor, b) * inverse
                for a, b in variable_pairs(i)
            }
        )
    residual_stddevs = [
        when(
            cov_entry(name, name) > _RESIDUAL_VARIANCE_TOLERANCE * col(f"{name}_scale"),
            sqrt(cov_entry(name, name)),
        )
        for name in ("expression", "label")
    ]
    partial_r = try_divide(
        cov_entry("expression", "label"), residual_stddevs[0] * residual_stddevs[1]
    )
    correlations = gene_stats.select(
        "gene_id",
        "n",
        moments.label_correlation().alias("r"),
        partial_r.alias("partial_r"),
    )
    return correlations.dropna(subset="r")


def compute_approx_quantiles(
    profiles: DataFrame,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    rank_error: float = 0.002,
) -> DataFrame:
    """Return an observed value per gene and ``percent`` whose relative rank is within ``rank_error`` of the target."""
    probs = [percent / 100 for percent in percents]
    return (
        explode_profiles(profiles)
        .groupBy("gene_id")
        .agg(
            count("*").alias("n"),
            percentile_approx("expression", probs, int(1 / rank_error)).alias("values"),
        )
        .select("gene_id", "n", posexplode("values").alias("place", "value"))
        .select(
            "gene_id", get(lit(list(percents)), "place").alias("percent"), "n", "value"
        )
    )
