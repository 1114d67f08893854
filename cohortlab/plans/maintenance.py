"""Clinical and expression tables maintained by incremental batch upserts.

A batch only writes records that are newer than the stored state. Batches are therefore idempotent:
they can be applied in any order and safely retried after an interruption.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlab.operators import deliveries, revisions
from cohortlab.sources.bucketed_table import BucketedTable
from cohortlab.sources.tables import SCHEMAS
from cohortlab.workspace import materialize

NUM_BATCHES = 3


def build_id_range_predicates(
    df: DataFrame, column: str, num_batches: int
) -> list[Column]:
    """Build predicates that split the full range of an integer ``column`` into consecutive ranges.

    Range predicates are pushed down to the Parquet scan, so each row of a table sorted by id is read once.
    """
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return []
    bounds = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        col(column).between(start, end - 1) for start, end in itertools.pairwise(bounds)
    ]


class ClinicalStore:
    """Stores clinical forms in ``<folder>/forms`` and invalid revisions in ``<folder>/quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        schema = revisions.STORED_FORM_SCHEMA
        self.forms = BucketedTable(
            spark, f"{folder}/forms", schema, "patient_id", buckets=buckets
        )
        schema = f"{SCHEMAS['clinical_revisions']}, reason string"
        self.quarantine = BucketedTable(
            spark, f"{folder}/quarantine", schema, "revision_id", buckets=buckets
        )

    def initialize(self, clinical_raw: DataFrame) -> None:
        """Load the exported forms if the table is empty."""
        if self.forms.read().isEmpty():
            self.forms.upsert(revisions.get_base_forms(clinical_raw))

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch of revisions and return its latest valid revision per patient."""
        self.quarantine.upsert(revisions.get_invalid_revisions(batch))
        latest = materialize(revisions.get_latest_revisions(batch))
        existing = self.forms.buckets_of(latest)
        self.forms.upsert(
            revisions.filter_newer_records(
                latest, existing, "patient_id", revisions.REVISION_ORDER
            )
        )
        return latest

    def merge_all(
        self, clinical_revisions: DataFrame, num_batches: int = NUM_BATCHES
    ) -> None:
        """Apply a backlog of revisions in batches. Completed batches stay committed if a later one fails."""
        for predicate in build_id_range_predicates(
            clinical_revisions, "revision_id", num_batches
        ):
            self.merge(clinical_revisions.where(predicate))

    def read(self) -> DataFrame:
        return revisions.get_active_forms(self.forms.read())


class ExpressionStore:
    """Stores one row per gene file and gene, from the file's latest delivery with valid lines."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        schema = "file string, gene_id int, expression double, delivery_id bigint, received_at timestamp_ntz"
        self.table = BucketedTable(spark, path, schema, "file", buckets=buckets)

    def load(self, expression_raw: DataFrame, file_deliveries: DataFrame) -> None:
        """Load complete deliveries. A delivery newer than the stored one replaces all of that file's rows."""
        fragments = materialize(
            deliveries.pack_delivery_fragments(expression_raw, file_deliveries)
        )
        latest = deliveries.get_latest_deliveries(fragments)
        newer = revisions.filter_newer_records(
            latest, self.table.buckets_of(fragments), "file", deliveries.ARRIVAL_ORDER
        )
        self.table.upsert(
            deliveries.get_delivery_values(fragments, expression_raw, newer)
        )

    def load_all(
        self,
        expression_raw: DataFrame,
        file_deliveries: DataFrame,
        num_batches: int = NUM_BATCHES,
    ) -> None:
        """Load a backlog of deliveries in batches. Completed batches stay committed if a later one fails."""
        for predicate in build_id_range_predicates(
            file_deliveries, "delivery_id", num_batches
        ):
            self.load(expression_raw.where(predicate), file_deliveries.where(predicate))

    def read(self) -> DataFrame:
        return self.table.read().drop("received_at")
