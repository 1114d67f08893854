"""Reproducible holdout and cross-validation splits.

Samples are ordered by a seeded hash of their name and numbered consecutively. Splits therefore have
exact sizes and do not depend on the order or partitioning of the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat_ws,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)

from cohortlab.operators.ordering import with_row_numbers
from cohortlab.operators.skew import salted_join
from cohortlab.workspace import materialize

SEED = 1447
NUM_FOLDS = 5
HOLDOUT_PERCENT = 20
# Digests are uniformly distributed, so their leading hex digits give 4,096 balanced, order-preserving buckets.
_BUCKET_DIGITS = 3


def with_hash_order(
    df: DataFrame, key: str, seed: int | Column = SEED, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no`` and ``row_count``, ordering rows by the MD5 digest of ``<seed>:<key>``."""
    digest = md5(concat_ws(":", lit(seed).cast("string"), key))
    bucket = substring("_digest", 1, _BUCKET_DIGITS)
    return with_row_numbers(
        df.withColumn("_digest", digest), group, ["_digest", key], bucket
    ).drop("_digest")


def _fold_id(folds: int) -> Column:
    """Map contiguous ranges of row numbers to folds: ``ceil(folds * row_no / row_count)``."""
    return (
        (call_function("div", folds * col("row_no") - 1, col("row_count")) + 1)
        .cast("int")
        .alias("fold")
    )


def holdout_split(
    samples: DataFrame, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``idx`` and ``split``, which is ``test`` where ``idx < floor(row_count * percent / 100)`` and ``train`` otherwise."""
    boundary = call_function("div", col("row_count") * percent, lit(100))
    split = when(col("row_no") < boundary, "test").otherwise("train")
    numbered = with_hash_order(samples, "file", seed)
    return numbered.select(
        *samples.columns, col("row_no").alias("idx"), split.alias("split")
    )


def kfold_split(
    samples: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``idx`` and ``fold``, without stratifying by label or grouping by patient."""
    return with_hash_order(samples, "file", seed).select(
        *samples.columns, col("row_no").alias("idx"), _fold_id(folds)
    )


def repeated_kfold_split(
    samples: DataFrame,
    seeds: Sequence[int],
    folds: int = NUM_FOLDS,
    stratified: bool = False,
) -> DataFrame:
    """Add ``folds``, an array of the file's fold for each seed. Only file names and strata are replicated per seed."""
    strata = ["label"] if stratified else []
    files_by_seed = samples.select(
        "file", *strata, posexplode(lit(list(seeds))).alias("place", "seed")
    )
    assignments = (
        with_hash_order(files_by_seed, "file", col("seed"), ["place", *strata])
        .groupBy("file")
        .agg(
            sort_array(collect_list(struct("place", _fold_id(folds))))["fold"].alias(
                "folds"
            )
        )
    )
    return samples.join(assignments.hint("merge"), "file")


def stratified_kfold_split(
    samples: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``class_idx`` and a ``fold`` stratified by label, so all folds have the same class balance."""
    numbered = with_hash_order(samples, "file", seed, ["label"])
    return numbered.select(
        *samples.columns, col("row_no").alias("class_idx"), _fold_id(folds)
    )


def patient_kfold_split(
    samples: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``patient_idx`` and a ``fold`` per patient, so no patient leaks between training and test data."""
    samples = materialize(samples)
    patients = with_hash_order(
        samples.select("patient_id").distinct(), "patient_id", seed
    )
    assignments = patients.select(
        "patient_id", col("row_no").alias("patient_idx"), _fold_id(folds)
    )
    return salted_join(samples, assignments, "patient_id", "file").select(
        *samples.columns, "patient_idx", "fold"
    )


def flag_shared_patients(split_df: DataFrame) -> DataFrame:
    """Add ``shared_patient``, which is true if the file's patient also has a file in another fold."""
    split_df = materialize(split_df)
    patient_flags = split_df.groupBy("patient_id").agg(
        (F.min("fold") < F.max("fold")).alias("shared_patient")
    )
    return salted_join(split_df, patient_flags, "patient_id", "file").select(
        *split_df.columns, "shared_patient"
    )
