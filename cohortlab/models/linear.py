"""Standard scaling and linear scoring, as Spark expressions on a ``features`` array and on NumPy matrices in tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, get, lit, transform, zip_with

from cohortlab.functions.arrays import array_literal
from cohortlab.operators.clinical import CLINICAL_FACTORS
from cohortlab.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class Scaling:
    """Each feature's training mean and inverse sample standard deviation (0 for a constant feature)."""

    centre: np.ndarray
    factor: np.ndarray

    def scaled_features(self) -> Column:
        centre = array_literal(self.centre)
        factor = array_literal(self.factor)
        return transform(
            "features", lambda x, i: (x - get(centre, i)) * get(factor, i) + 0.0
        )

    def apply(self, features: np.ndarray) -> np.ndarray:
        scaled = features - self.centre
        scaled *= self.factor
        return scaled


@dataclass(frozen=True)
class LinearModel:
    """A linear model that scales its features before applying the weights."""

    scaling: Scaling
    weights: np.ndarray
    intercept: float = 0.0

    def score(self) -> Column:
        terms = zip_with(
            self.scaling.scaled_features(),
            array_literal(self.weights),
            lambda z, weight: z * weight,
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Score with row-wise sums, because a matrix product may round identical rows differently and break ties."""
        return (self.scaling.apply(features) * self.weights).sum(
            axis=1
        ) + self.intercept


def build_weight_table(
    spark: SparkSession, model: LinearModel | None, gene_ids: Sequence[int]
) -> DataFrame:
    """Convert a model of the feature matrix to a table: the intercept at ``position`` 0, then one row per feature.

    ``gene_id`` is null for the intercept and the clinical factors. The table is empty if ``model`` is None.
    """
    rows = []
    if model is not None:
        feature_gene_ids = [None] * len(CLINICAL_FACTORS) + list(gene_ids)
        features = zip(
            feature_gene_ids,
            model.weights,
            model.scaling.centre,
            model.scaling.factor,
            strict=True,
        )
        rows = [
            (0, None, model.intercept, None, None),
            *((position, *row) for position, row in enumerate(features, 1)),
        ]
    return create_local_dataframe(
        spark,
        rows,
        "position int, gene_id int, weight double, centre double, factor double",
    )
