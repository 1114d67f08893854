"""Save and load a trained model's gene list, scaling and weights as one small Parquet table."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlab.models.linear import LinearModel, Scaling, build_weight_table
from cohortlab.operators.matrix import filter_complete_vectors
from cohortlab.sources.filesystem import escape_glob
from cohortlab.sources.tables import write_table


class SavedModel(NamedTuple):
    """A persisted model and its gene ids. ``model`` is None if there was no training data."""

    gene_ids: list[int]
    model: LinearModel | None

    def score(self, assembled: DataFrame) -> DataFrame:
        """Return ``file``, ``patient_id`` and ``score`` for the assembled files that have all the model's genes."""
        score = lit(None).cast("double") if self.model is None else self.model.score()
        return filter_complete_vectors(assembled).select(
            "file", "patient_id", score.alias("score")
        )


def save_model(
    spark: SparkSession, model: LinearModel | None, gene_ids: Sequence[int], path: str
) -> None:
    write_table(build_weight_table(spark, model, gene_ids).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    rows = sorted(
        spark.read.parquet(escape_glob(path)).collect(), key=lambda row: row.position
    )
    if not rows:
        return SavedModel([], None)
    intercept_row, *feature_rows = rows
    weights, centre, factor = np.array(
        [(row.weight, row.centre, row.factor) for row in feature_rows]
    ).T
    gene_ids = [row.gene_id for row in feature_rows if row.gene_id is not None]
    return SavedModel(
        gene_ids, LinearModel(Scaling(centre, factor), weights, intercept_row.weight)
    )
