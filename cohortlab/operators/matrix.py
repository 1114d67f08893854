"""Build the feature matrix: one vector per file, with the five clinical factors followed by the selected genes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    transform,
)

from cohortlab.functions.arrays import array_literal
from cohortlab.operators.clinical import CLINICAL_FACTORS
from cohortlab.operators.profiles import filter_genes
from cohortlab.operators.selection import NUM_SELECTED_GENES, top_genes
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import cached, materialize


def assemble_features(profiles: DataFrame, gene_ids: Sequence[int]) -> DataFrame:
    """Replace the clinical factor and profile columns with ``features`` and ``missing_genes``.

    Profiles are already ordered by gene id, so this needs neither a shuffle nor a sort.
    """
    required_genes = array_literal(sorted(gene_ids), "int")
    return (
        filter_genes(profiles, gene_ids)
        .withColumn("features", concat(array(*CLINICAL_FACTORS), "expression"))
        .withColumn("missing_genes", array_except(required_genes, "gene_id"))
        .drop(*CLINICAL_FACTORS, "gene_id", "expression")
    )


def filter_complete_vectors(assembled: DataFrame) -> DataFrame:
    """Keep files that have every selected gene. Incomplete vectors are dropped rather than padded or misaligned."""
    has_genes = size("features") > len(CLINICAL_FACTORS)
    return assembled.where((size("missing_genes") == 0) & has_genes).drop(
        "missing_genes"
    )


def get_incomplete_files(assembled: DataFrame) -> DataFrame:
    return assembled.where(size("missing_genes") > 0).select(
        "file", "patient_id", "missing_genes"
    )


def padded_features(gene_ids: Sequence[int]) -> Column:
    """Return a profile's ``features`` with missing genes zero-filled, for models that ignore those positions."""
    positions = transform(
        array_literal(gene_ids, "int"),
        lambda gene: array_position("gene_id", gene).cast("int"),
    )
    gene_values = transform(
        positions, lambda position: coalesce(get("expression", position - 1), lit(0.0))
    )
    return concat(array(*CLINICAL_FACTORS), gene_values).alias("features")


def with_clinical_factors(vectors: DataFrame) -> DataFrame:
    """Extract the clinical factors at the start of ``features`` into separate columns."""
    return vectors.withColumns(
        {name: col("features")[index] for index, name in enumerate(CLINICAL_FACTORS)}
    )


def select_gene_features(vectors: DataFrame) -> DataFrame:
    """Slice ``features`` to keep only the gene values."""
    return vectors.withColumn(
        "features", F.slice("features", len(CLINICAL_FACTORS) + 1, size("features"))
    )


def flatten(vectors: DataFrame, gene_ids: Sequence[int]) -> DataFrame:
    """Explode vectors to one row per 1-based ``position``, with its ``value`` and, for genes, its ``gene_id``."""
    # Use an outer explode: Spark adds two array checks before an inner one and recomputes derived features for each.
    exploded = vectors.select(
        "*", posexplode_outer("features").alias("place", "value")
    ).where(isnotnull("place"))
    gene_id = get(array_literal(gene_ids, "int"), col("place") - len(CLINICAL_FACTORS))
    return exploded.withColumns(
        {"position": col("place") + 1, "gene_id": gene_id}
    ).drop("place", "features")


@dataclass(frozen=True)
class FeatureMatrix:
    """A gene selection and the cohort's assembled feature vectors, computed once and reused downstream."""

    genes: tuple[Row, ...]
    assembled: DataFrame

    @classmethod
    def of(cls, cohort: DataFrame, k: int = NUM_SELECTED_GENES) -> "FeatureMatrix":
        """Build the matrix from the top ``k`` genes of the whole cohort, scanning the raw lines only once."""
        with cached(cohort):
            genes = tuple(
                sorted(top_genes(cohort, k).collect(), key=lambda gene: gene.gene_order)
            )
            return cls(
                genes,
                materialize(
                    assemble_features(cohort, [gene.gene_id for gene in genes])
                ),
            )

    @property
    def gene_ids(self) -> list[int]:
        return [gene.gene_id for gene in self.genes]

    @property
    def selected(self) -> DataFrame:
        """``gene_id`` and ``r`` of the selected genes."""
        rows = [(gene.gene_id, gene.r) for gene in self.genes]
        return create_local_dataframe(
            self.assembled.sparkSession, rows, "gene_id int, r double"
        )

    @property
    def vectors(self) -> DataFrame:
        """``file``, ``patient_id``, ``label`` and ``features`` of the files with all selected genes."""
        return filter_complete_vectors(self.assembled)

    @property
    def incomplete(self) -> DataFrame:
        return get_incomplete_files(self.assembled)
