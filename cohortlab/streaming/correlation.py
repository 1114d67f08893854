"""Incrementally update each gene's correlation with the label from a stream of expression lines."""

from pyspark.sql import DataFrame

from cohortlab.operators import moments
from cohortlab.operators.expression import pack_line_fragments
from cohortlab.operators.profiles import merge_fragments, explode_profiles
from cohortlab.operators.selection import (
    NUM_SELECTED_GENES,
    correlations_from_moments,
    flag_genes,
    select_top_k,
)
from cohortlab.sources.bucketed_table import BucketedTable, PartitionedTable
from cohortlab.streaming.job import StreamJob
from cohortlab.workspace import cached, materialize

_PROFILE_SCHEMA = (
    "file string, gene_id array<int>, expression array<double>, label double"
)
_MOMENT_SCHEMA = f"gene_id int, {moments.MOMENTS_SCHEMA}, bucket int"


class StreamingCorrelations(StreamJob):
    """Publishes ``n``, ``r`` and ``selected`` for every gene after each micro-batch.

    A later, smaller count replaces an earlier one, so per-gene moments are stored per bucket of files.
    Each batch recomputes the moments of the affected buckets and merges them with those of the others.
    """

    def __init__(
        self,
        samples: DataFrame,
        directory: str,
        k: int = NUM_SELECTED_GENES,
        buckets: int | None = None,
    ):
        spark = samples.sparkSession
        super().__init__(
            spark,
            directory,
            "gene_id int, n bigint, r double, selected boolean",
            "gene_id",
            buckets=1,
        )
        self.k = k
        self.labels = materialize(samples.select("file", "label"))
        self.profiles = BucketedTable(
            spark, f"{directory}/profiles", _PROFILE_SCHEMA, "file", buckets=buckets
        )
        self.moments = PartitionedTable(
            spark, f"{directory}/moments", _MOMENT_SCHEMA, "bucket"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(pack_line_fragments(batch)) as new_fragments:
            fragments = new_fragments.unionByName(
                self.profiles.lookup(new_fragments).drop("label")
            )
            self.profiles.upsert(merge_fragments(fragments, batch, details=self.labels))
            bucket_moments = moments.compute_moments(
                explode_profiles(self.profiles.buckets_of(new_fragments)),
                ["bucket", "gene_id"],
            )
        self.moments.overwrite(bucket_moments.hint("rebalance", "bucket"))
        correlations = correlations_from_moments(
            moments.merge_moments(self.moments.read(), ["gene_id"])
        )
        self.output.replace(
            flag_genes(correlations, select_top_k(correlations, self.k), "selected")
        )
