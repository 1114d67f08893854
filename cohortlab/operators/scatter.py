"""Means and scatter matrices (centered cross-products) of feature vectors, for many subsets of a table in one pass.

These are sufficient statistics for scaling, least-squares fits and feature correlations. They can be
merged across subsets, and their size depends only on the vector length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cohortlab.functions.arrays import lists_to_matrix
from cohortlab.operators.reduction import tree_reduce

# Sentinel part id for a row that is excluded from a split.
NO_PART = -1


class Scatter(NamedTuple):
    n: int
    mean: np.ndarray
    cross: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Scatter":
        mean = vectors.mean(axis=0)
        centered = vectors - mean
        return cls(
            len(vectors),
            mean,
            centered.T @ centered,
            vectors.min(axis=0),
            vectors.max(axis=0),
        )

    def merge(self, other: "Scatter") -> "Scatter":
        n = self.n + other.n
        delta = other.mean - self.mean
        return type(self)(
            n,
            self.mean + delta * (other.n / n),
            self.cross + other.cross + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def inverse_deviation(self) -> np.ndarray:
        """Return the reciprocal of each column's sample standard deviation, or 0 for a constant column."""
        sum_squares = np.diag(self.cross)
        has_variance = (self.low < self.high) & (sum_squares > 0)
        return np.sqrt(
            np.divide(
                self.n - 1,
                sum_squares,
                out=np.zeros_like(sum_squares),
                where=has_variance,
            )
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant."""
        inv_std = self.inverse_deviation()
        inv_std = np.where(inv_std > 0, inv_std, np.nan)
        return np.clip(
            self.cross * np.outer(inv_std, inv_std) / max(self.n - 1, 1), -1, 1
        )


def scatter_by_part(
    df: DataFrame, vector: Column, parts: Column
) -> dict[tuple[int, int], Scatter]:
    """Compute the scatter statistics of ``vector`` for each part of each split of the rows.

    ``parts`` is an integer array holding the row's part id in each split, such as its fold for each
    seed. The result is keyed by (split index, part id) and omits empty parts.
    """

    def summarize_batch(batch: pa.RecordBatch) -> dict:
        vectors = lists_to_matrix(batch["vector"])
        return {
            (split_index, int(part_id)): tuple(
                Scatter.of(vectors[assignments == part_id])
            )
            for split_index, assignments in enumerate(lists_to_matrix(batch["parts"]).T)
            for part_id in np.setdiff1d(assignments, NO_PART)
        }

    def merge_summaries(left: dict, right: dict) -> dict:
        merged_overlap = {
            key: tuple(Scatter(*left[key]).merge(Scatter(*right[key])))
            for key in left.keys() & right.keys()
        }
        return left | right | merged_overlap

    merged = tree_reduce(
        df.select(vector.alias("vector"), parts.alias("parts")),
        summarize_batch,
        merge_summaries,
    )
    return {key: Scatter(*fields) for key, fields in sorted((merged or {}).items())}
