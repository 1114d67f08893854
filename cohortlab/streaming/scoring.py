"""Score a stream of samples with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from cohortlab.models.store import load_model
from cohortlab.operators.clinical import CLINICAL_FACTORS
from cohortlab.operators.expression import pack_line_fragments
from cohortlab.operators.matrix import assemble_features
from cohortlab.operators.profiles import filter_genes, merge_fragments
from cohortlab.sources.bucketed_table import BucketedTable
from cohortlab.streaming.job import StreamJob
from cohortlab.workspace import cached, materialize


class StreamingSampleScorer(StreamJob):
    """Scores a file once all of the model's genes have arrived, and rescores it when any of them changes.

    Only the model's genes are stored. Incomplete files are buffered in ``profiles`` across micro-batches.
    """

    def __init__(
        self,
        model_path: str,
        samples: DataFrame,
        directory: str,
        buckets: int | None = None,
    ):
        spark = samples.sparkSession
        super().__init__(
            spark,
            directory,
            "file string, patient_id string, score double",
            "file",
            buckets=buckets,
        )
        self.saved = load_model(spark, model_path)
        self.samples = materialize(
            samples.select("file", "patient_id", *CLINICAL_FACTORS)
        )
        profile_schema = "file string, gene_id array<int>, expression array<double>"
        self.profiles = BucketedTable(
            spark, f"{directory}/profiles", profile_schema, "file", buckets=buckets
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            filter_genes(pack_line_fragments(batch), self.saved.gene_ids).where(
                size("gene_id") > 0
            )
        ) as new_fragments:
            merged = materialize(
                merge_fragments(
                    new_fragments.unionByName(self.profiles.lookup(new_fragments)),
                    batch,
                )
            )
        self.profiles.upsert(merged)
        self.output.upsert(
            self.saved.score(
                assemble_features(
                    merged.join(self.samples, "file"), self.saved.gene_ids
                )
            )
        )
