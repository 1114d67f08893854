"""Expression data over time: which delivery is current, and what was known in each month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    isnull,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    trunc,
)

from cohortlab.functions.arrays import array_literal
from cohortlab.operators import moments
from cohortlab.operators.expression import line_pieces
from cohortlab.operators.profiles import (
    Packing,
    combine_locally,
    gather_pieces,
    merge_pieces,
    merge_within_partitions,
    unpack,
)
from cohortlab.operators.selection import SELECTED_GENES, correlations_of, strongest
from cohortlab.workspace import materialize

ARRIVAL_ORDER = ("received_at", "delivery_id")
UNKNOWN_LAB = "unknown"
LATE_AFTER_HOURS = 48

_PER_DELIVERY = Packing(keys=("file", "delivery_id"))
_PER_MONTH = Packing(keys=("file", "month"))


def delivered_pieces(
    expression_raw: DataFrame, file_deliveries: DataFrame
) -> DataFrame:
    """The usable lines of listed deliveries, packed by file and delivery, with their ``received_at``."""
    pieces = line_pieces(expression_raw, _PER_DELIVERY)
    return pieces.join(
        file_deliveries.select("delivery_id", "received_at"), "delivery_id"
    )


def latest_deliveries(pieces: DataFrame) -> DataFrame:
    """For each file, the ``received_at`` and ``delivery_id`` of the last delivery among the rows."""
    latest = F.max(struct(*ARRIVAL_ORDER)).alias("latest")
    return pieces.groupBy("file").agg(latest).select("file", "latest.*")


def values_of_deliveries(
    pieces: DataFrame, expression_raw: DataFrame, chosen: DataFrame
) -> DataFrame:
    """One row per gene of each delivery in ``chosen``, a result of ``latest_deliveries``."""
    return unpack(
        merge_pieces(
            pieces.drop("received_at"), expression_raw, _PER_DELIVERY, details=chosen
        )
    )


def current_profiles(
    expression_raw: DataFrame, file_deliveries: DataFrame, samples: DataFrame
) -> DataFrame:
    """Each of the ``samples`` with the profile of its file's latest delivery that had usable lines."""
    pieces = materialize(delivered_pieces(expression_raw, file_deliveries))
    current = latest_deliveries(pieces).join(samples, "file")
    return merge_pieces(
        pieces.drop("received_at"), expression_raw, _PER_DELIVERY, details=current
    ).drop(*ARRIVAL_ORDER)


def _month_received() -> Column:
    return trunc(col("received_at").cast("date"), "month")


def _profile_history(
    labels: DataFrame, expression_raw: DataFrame, file_deliveries: DataFrame
) -> DataFrame:
    """Each labelled file's profile as it stood from one ``month`` with a delivery ``until`` the next.

    Most files arrive once and have a single row, however many months follow.
    """

    def monthly_pieces(files: Column) -> DataFrame:
        dated = delivered_pieces(
            expression_raw.where(files), file_deliveries
        ).withColumn("month", _month_received())
        return combine_locally(dated, _PER_MONTH)

    monthly = gather_pieces(monthly_pieces, expression_raw, _PER_MONTH, details=labels)
    own_and_later = Window.partitionBy("file").orderBy(desc("month"))
    lent = (
        monthly.withColumn(
            "months", sort_array(collect_set("month").over(own_and_later))
        )
        .drop("month")
        .select("*", posexplode("months").alias("place", "month"))
        .withColumn("until", get("months", col("place") + 1))
        .drop("months", "place")
    )
    # The join, the window and this merge all work on the one shuffle by file.
    return merge_within_partitions(lent, _PER_MONTH)


def top_genes_by_month(
    samples: DataFrame,
    expression_raw: DataFrame,
    file_deliveries: DataFrame,
    k: int = SELECTED_GENES,
) -> DataFrame:
    """The gene selection on all that had arrived by the end of each month, and the genes that ``entered``.

    The lines are read once. Facts are reduced to moments per period of validity, and only those
    moments are repeated for the months they cover.
    """
    months = sorted(
        row[0]
        for row in file_deliveries.select(_month_received().cast("string"))
        .distinct()
        .collect()
    )
    history = _profile_history(
        samples.select("file", "label"), expression_raw, file_deliveries
    )
    in_force = (
        moments.summarize(unpack(history), ["month", "until", "gene_id"])
        .select(
            "*",
            posexplode(array_literal(months, "date")).alias("month_no", "month_start"),
        )
        .where(
            (col("month") <= col("month_start"))
            & (isnull("until") | (col("month_start") < col("until")))
        )
    )
    month = ["month_no", "month_start"]
    selected = strongest(
        correlations_of(moments.pool(in_force, [*month, "gene_id"]), month), k, month
    )
    last_selected = lag("month_no").over(
        Window.partitionBy("gene_id").orderBy("month_no")
    )
    entered = ~last_selected.eqNullSafe(col("month_no") - 1)
    return selected.select(
        "month_start", "gene_id", "gene_rank", "n", "r", entered.alias("entered")
    )


def weekly_deliveries(file_deliveries: DataFrame) -> DataFrame:
    """Deliveries, distinct files and delays per lab and week of production. The input may be a stream.

    A stream cannot count distinct values, so the first sighting of each file is fed in as a row of
    its own. There is no watermark: a delivery counts in its own week however late it comes.
    """
    produced = coalesce("produced_at", "received_at")
    delay_seconds = (col("received_at") - produced).cast("decimal(20,6)").cast("double")
    timed = file_deliveries.select(
        coalesce("lab", lit(UNKNOWN_LAB)).alias("lab"),
        trunc(produced.cast("date"), "week").alias("week_start"),
        "file",
        (delay_seconds / 3600).alias("delay_hours"),
    )
    first_sightings = timed.drop("delay_hours").dropDuplicates()
    return (
        timed.drop("file")
        .unionByName(first_sightings, allowMissingColumns=True)
        .groupBy("lab", "week_start")
        .agg(
            count("delay_hours").alias("deliveries"),
            count("file").alias("files"),
            count_if(col("delay_hours") > LATE_AFTER_HOURS).alias("late_deliveries"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )
