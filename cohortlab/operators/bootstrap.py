"""Bootstrap confidence intervals for the AUC, without replicating rows per resample.

The bootstrap is stratified: each class is resampled with replacement at its original size. This is a
multinomial draw, which splits exactly into two steps: allocate the draws to score buckets, then
distribute each bucket's draws over its scores in the task that processes that bucket.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cohortlab.functions.arrays import matrix_to_lists
from cohortlab.operators.roc import RUN_KEYS, count_classes_by_score
from cohortlab.operators.skew import repartition_across_cores
from cohortlab.workspace import materialize

NUM_RESAMPLES = 200

_CLASSES = ("positives", "negatives")
_ALLOCATION_SCHEMA = (
    "bucket int, stream bigint, pairs double, "
    "positives array<bigint>, negatives array<bigint>, lower_negatives array<bigint>"
)


def _allocate_draws(
    rng: np.random.Generator, bucket_sizes: np.ndarray, resamples: int
) -> np.ndarray:
    """Return one row per bucket: its observed count for a class, followed by its draw count in each resample."""
    return np.c_[
        bucket_sizes,
        rng.multinomial(
            bucket_sizes.sum(), bucket_sizes / max(bucket_sizes.sum(), 1), resamples
        ).T,
    ]


def _merge_class_runs(scores: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return class counts in score order, merging consecutive scores that contain only the same class."""
    positives, negatives = (
        counts.to_numpy() for counts in scores.sort_by("score").select(_CLASSES).columns
    )
    class_sign = np.sign(positives) - np.sign(negatives)
    run_starts = np.flatnonzero(np.r_[True, class_sign[1:] * class_sign[:-1] != 1])
    return np.add.reduceat(positives, run_starts), np.add.reduceat(
        negatives, run_starts
    )


def _count_concordant_pairs(
    rng: np.random.Generator, scores: pa.Table, allocation: dict
) -> list[float]:
    """Count concordant pairs for a bucket's positives, first in the original data and then in each resample."""

    def resample_counts(n_draws: int, counts: np.ndarray) -> np.ndarray:
        return rng.multinomial(n_draws, counts / max(counts.sum(), 1))

    positives, negatives = _merge_class_runs(scores)
    pair_counts = []
    for resample, lower_negatives in enumerate(allocation["lower_negatives"]):
        sampled_positives = (
            resample_counts(allocation["positives"][resample], positives)
            if resample
            else positives
        )
        sampled_negatives = (
            resample_counts(allocation["negatives"][resample], negatives)
            if resample
            else negatives
        )
        pair_counts.append(
            sampled_positives
            @ (lower_negatives + np.cumsum(sampled_negatives) - sampled_negatives / 2)
        )
    return pair_counts


def bootstrap_aucs(
    predictions: DataFrame,
    group_cols: Sequence[str] = RUN_KEYS,
    resamples: int = NUM_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``auc`` per ``resample`` for each group with at least two rows of each class.

    Resample 0 is the original data. The other resamples depend only on the rows and the seed,
    not on row order or partitioning.
    """
    group_fields = [
        f"{name} {data_type}"
        for name, data_type in predictions.select(*group_cols).dtypes
    ]
    counts = materialize(count_classes_by_score(predictions, group_cols))

    def allocate_group_draws(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("bucket")
        rng = np.random.default_rng([seed, buckets["stream"][0].as_py()])
        positives, negatives = (
            _allocate_draws(rng, buckets[name].to_numpy(), resamples)
            for name in _CLASSES
        )
        class_sizes = float(positives[:, 0].sum()), float(negatives[:, 0].sum())
        allocations = pa.table(
            {
                **{name: buckets[name] for name in (*group_cols, "bucket", "stream")},
                "pairs": np.full(len(buckets), np.prod(class_sizes)),
                "positives": matrix_to_lists(positives),
                "negatives": matrix_to_lists(negatives),
                "lower_negatives": matrix_to_lists(
                    np.cumsum(negatives, axis=0) - negatives
                ),
            }
        )
        return allocations if min(class_sizes) >= 2 else allocations.slice(0, 0)

    def resample_bucket(scores: pa.Table, bucket_allocations: pa.Table) -> pa.Table:
        pair_counts = []
        for allocation in bucket_allocations.to_pylist():
            rng = np.random.default_rng(
                [seed, allocation["stream"], allocation["bucket"] + 1]
            )
            pair_counts += _count_concordant_pairs(rng, scores, allocation)
        keys = bucket_allocations.select([*group_cols, "pairs"]).take(
            np.zeros(len(pair_counts), int)
        )
        numbered = keys.append_column(
            "resample", pa.array(range(len(pair_counts)), pa.int32())
        )
        return numbered.append_column("wins", pa.array(pair_counts, pa.float64()))

    allocations = (
        counts.groupBy(*group_cols, "bucket")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
        .withColumn("stream", shiftrightunsigned(xxhash64(lit(0), *group_cols), 1))
        .groupBy(*group_cols)
        .applyInArrow(
            allocate_group_draws, ", ".join([*group_fields, _ALLOCATION_SCHEMA])
        )
    )
    return (
        repartition_across_cores(counts, *group_cols, "bucket")
        .groupBy(*group_cols, "bucket")
        .cogroup(allocations.groupBy(*group_cols, "bucket"))
        .applyInArrow(
            resample_bucket,
            ", ".join([*group_fields, "pairs double, resample int, wins double"]),
        )
        .groupBy(*group_cols, "resample")
        .agg((F.sum("wins") / F.max("pairs")).alias("auc"))
    )


def percentile_interval(
    aucs: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return the observed ``auc`` and the 2.5% and 97.5% bootstrap quantiles from ``bootstrap_aucs`` output."""
    observed, resampled = (
        when(condition, col("auc"))
        for condition in (col("resample") == 0, col("resample") > 0)
    )
    return aucs.groupBy(*group_cols).agg(
        F.max(observed).alias("auc"),
        percentile(resampled, 0.025).alias("low"),
        percentile(resampled, 0.975).alias("high"),
    )
