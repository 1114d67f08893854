"""Streaming counts of patients, deliveries and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cohortlab.operators.deliveries import summarize_weekly_deliveries
from cohortlab.operators.evaluation import confusion_counts
from cohortlab.operators.revisions import get_patient_groups
from cohortlab.plans.maintenance import ClinicalStore
from cohortlab.sources.bucketed_table import PartitionedTable
from cohortlab.streaming.job import AggregateJob, StreamJob


class CohortCountMonitor(StreamJob):
    """Publishes patient counts by tumour size and label after each micro-batch of clinical revisions.

    Counts are stored per bucket of patients. All buckets are counted at startup, and each batch
    then recounts only the affected buckets.
    """

    def __init__(
        self, clinical_raw: DataFrame, directory: str, buckets: int | None = None
    ):
        spark = clinical_raw.sparkSession
        schema = "tumor_size double, label double, patients bigint"
        super().__init__(spark, directory, schema, "tumor_size", "label", buckets=1)
        self.store = ClinicalStore(spark, directory, buckets)
        self.counts = PartitionedTable(
            spark, f"{directory}/counts", f"{schema}, bucket int", "bucket"
        )
        self.store.initialize(clinical_raw)
        self._recount(self.store.forms.read())

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._recount(self.store.forms.buckets_of(self.store.merge(batch)))

    def _recount(self, full_bucket_forms: DataFrame) -> None:
        # Add a null-group row per form so that buckets with no eligible patients left are also overwritten.
        placeholders = full_bucket_forms.select("patient_id")
        patient_groups = get_patient_groups(full_bucket_forms).unionByName(
            placeholders, allowMissingColumns=True
        )
        grouped = patient_groups.groupBy(
            "tumor_size", "label", self.store.forms.bucket.alias("bucket")
        )
        self.counts.overwrite(
            grouped.agg(count("label").alias("patients")).hint("rebalance", "bucket")
        )
        totals = (
            self.counts.read()
            .groupBy("tumor_size", "label")
            .agg(F.sum("patients").alias("patients"))
        )
        self.output.replace(totals.where(col("patients") > 0))


class WeeklyDeliveryMonitor(AggregateJob):
    """Maintains one row per lab and production week. A late delivery updates the week it was produced in."""

    def __init__(self, spark: SparkSession, directory: str):
        metrics_schema = "deliveries bigint, files bigint, late_deliveries bigint, max_delay_hours double"
        super().__init__(
            spark,
            directory,
            f"lab string, week_start date, {metrics_schema}",
            "lab",
            "week_start",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return summarize_weekly_deliveries(stream)


class PredictionMonitor(AggregateJob):
    """Publishes each run's confusion counts and balanced accuracy. The state is one row per run."""

    def __init__(self, model_runs: DataFrame, directory: str):
        metrics_schema = "tp bigint, fp bigint, tn bigint, fn bigint, unusable bigint, balanced_accuracy double"
        super().__init__(
            model_runs.sparkSession,
            directory,
            f"run_id bigint, model string, {metrics_schema}",
            "run_id",
        )
        self.model_runs = model_runs

    def transform(self, stream: DataFrame) -> DataFrame:
        return confusion_counts(stream, self.model_runs)
