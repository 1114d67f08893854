"""Training designs: labelled feature vectors together with their train/test splits.

The models for every fold of every split share the same training passes over the vectors, plus one
scoring pass. Each fit uses only its own training rows, including for feature scaling.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col
from pyspark.sql.types import StructType

from cohortlab.functions.arrays import lists_to_matrix
from cohortlab.models.linear import LinearModel, Scaling
from cohortlab.operators import splits
from cohortlab.operators.scatter import NO_PART, Scatter, scatter_by_part
from cohortlab.operators.skew import repartition_across_cores
from cohortlab.workspace import materialize

# Vectors inherit their partitioning from the much larger profiles, so coalesce to more rows per task.
_ROWS_PER_TASK = 200_000


class FitKey(NamedTuple):
    """Identifies the model trained on all rows outside ``fold`` in the split with index ``split``."""

    split: int
    fold: int

    def holds_out(self, folds: np.ndarray) -> np.ndarray:
        return folds[:, self.split] == self.fold

    def trains_on(self, folds: np.ndarray) -> np.ndarray:
        return ~self.holds_out(folds) & (folds[:, self.split] != NO_PART)


HOLDOUT_FIT = FitKey(0, 1)

# A fit maps to None if no model can be trained from its training rows.
ModelsByFit = Mapping[FitKey, LinearModel | None]


@dataclass(frozen=True)
class Design:
    """Labelled vectors with their fold assignments and per-fit training statistics.

    ``rows`` has the columns ``features``, ``label`` and ``folds`` (the row's fold in each split, or ``NO_PART``).
    ``training`` maps each fit that has training rows to the scatter statistics of their features and label.
    """

    rows: DataFrame
    fits: tuple[FitKey, ...]
    training: Mapping[FitKey, Scatter]

    @classmethod
    def of(cls, rows: DataFrame, fits: Iterable[FitKey]) -> "Design":
        """Compute each fit's training statistics. ``rows`` should be materialised because every pass reads it."""
        fits = tuple(fits)
        scatter_by_fold = scatter_by_part(
            rows, array_append("features", col("label")), col("folds")
        )
        training = {}
        for fit in fits:
            train_scatters = [
                scatter
                for (split, fold), scatter in scatter_by_fold.items()
                if split == fit.split and fold != fit.fold
            ]
            if train_scatters:
                training[fit] = functools.reduce(Scatter.merge, train_scatters)
        n_rows = sum(
            scatter.n for (split, _), scatter in scatter_by_fold.items() if split == 0
        )
        n_partitions = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_rows / _ROWS_PER_TASK),
        )
        return cls(rows.coalesce(n_partitions), fits, training)

    @classmethod
    def holdout(
        cls,
        vectors: DataFrame,
        percent: int = splits.HOLDOUT_PERCENT,
        seed: int = splits.SEED,
    ) -> "Design":
        """Build a design with the single fit ``HOLDOUT_FIT``, whose held-out fold is the test set."""
        folds = array((col("split") == "test").cast("int"))
        return cls.of(
            materialize(
                splits.holdout_split(vectors, percent, seed).withColumn("folds", folds)
            ),
            [HOLDOUT_FIT],
        )

    @classmethod
    def kfold(
        cls,
        vectors: DataFrame,
        seeds: Sequence[int] = (splits.SEED,),
        n_folds: int = splits.NUM_FOLDS,
        stratified: bool = False,
    ) -> "Design":
        """Build a cross-validation design with one split per seed. ``stratified`` folds have the same class balance."""
        if len(seeds) == 1:
            split_fn = (
                splits.stratified_kfold_split if stratified else splits.kfold_split
            )
            return cls.from_folds(split_fn(vectors, n_folds, seeds[0]), n_folds)
        fits = [
            FitKey(split, fold)
            for split in range(len(seeds))
            for fold in range(1, n_folds + 1)
        ]
        # Repartition because this many fits make each row expensive, and Spark sizes tasks by bytes alone.
        return cls.of(
            materialize(
                repartition_across_cores(
                    splits.repeated_kfold_split(vectors, seeds, n_folds, stratified),
                    "file",
                )
            ),
            fits,
        )

    @classmethod
    def from_folds(
        cls, vectors: DataFrame, n_folds: int = splits.NUM_FOLDS
    ) -> "Design":
        """Build a cross-validation design from the existing ``fold`` column of ``vectors``."""
        fits = [FitKey(0, fold) for fold in range(1, n_folds + 1)]
        return cls.of(
            materialize(vectors.withColumn("folds", array("fold")).drop("fold")), fits
        )

    def scaling(self, fit: FitKey) -> Scaling:
        scatter = self.training[fit]
        return Scaling(scatter.mean[:-1], scatter.inverse_deviation()[:-1])

    def class_sizes(self, fit: FitKey) -> tuple[int, int]:
        """Return the number of training rows with label 0 and with label 1."""
        if fit not in self.training:
            return 0, 0
        scatter = self.training[fit]
        n_positive = round(scatter.mean[-1] * scatter.n)
        return scatter.n - n_positive, n_positive

    def scaled_rows(self, fit: FitKey = HOLDOUT_FIT) -> DataFrame:
        """Return all rows, including held-out ones, with features scaled by the training statistics of ``fit``."""
        if fit not in self.training:
            return self.rows.limit(0)
        return self.rows.withColumn("features", self.scaling(fit).scaled_features())

    def held_out_scores(self, *variants: ModelsByFit) -> DataFrame:
        """Score each row with the models that were not trained on it.

        ``features`` and ``folds`` are replaced by ``variant`` (the index into ``variants``),
        ``split_no``, ``fold`` and ``score``, which is null where the fit has no model.
        """
        return self.scores(FitKey.holds_out, *variants)

    def scores(
        self,
        row_filter: Callable[[FitKey, np.ndarray], np.ndarray],
        *variants: ModelsByFit,
    ) -> DataFrame:
        """Like ``held_out_scores``, but score the rows that ``row_filter`` selects for each fit by their folds."""
        passthrough_cols = self.rows.drop("features", "folds").columns
        score_fields = StructType.fromDDL(
            "variant int, split_no int, fold int, score double"
        )
        schema = StructType(
            [*self.rows.select(*passthrough_cols).schema, *score_fields]
        )

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = lists_to_matrix(batch["features"])
                folds = lists_to_matrix(batch["folds"])
                for variant, models in enumerate(variants):
                    for fit, model in models.items():
                        indices = np.flatnonzero(row_filter(fit, folds))
                        key_cols = [
                            np.full(len(indices), key, np.int32)
                            for key in (variant, *fit)
                        ]
                        scores = (
                            model.predict(features[indices])
                            if model
                            else pa.nulls(len(indices), pa.float64())
                        )
                        yield pa.record_batch(
                            [
                                *batch.select(passthrough_cols).take(indices).columns,
                                *key_cols,
                                scores,
                            ],
                            schema.names,
                        )

        return self.rows.mapInArrow(score_partition, schema)
