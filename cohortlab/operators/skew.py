"""Join and partitioning helpers that balance tasks when keys are skewed or rows are small but expensive to process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

SALTS = 4096
BROADCAST_ROWS = 1 << 18
MAX_HOT_KEYS = 4096


def find_hot_keys(rows: DataFrame, key: str, min_rows: int) -> list:
    """Return the most frequent keys above ``min_rows`` rows. Any other key has at most that many, or under 1/4,096 of all rows."""
    key_counts = rows.groupBy(key).count().where(col("count") > min_rows)
    return [
        row[key]
        for row in key_counts.orderBy(desc("count"), key).limit(MAX_HOT_KEYS).collect()
    ]


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``BROADCAST_ROWS`` rows.

    The rows are counted unless ``max_rows`` gives an upper bound. Larger DataFrames fall back to a
    shuffle join, in which Spark splits skewed partitions.
    """
    row_count = df.count() if max_rows is None else max_rows
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join of ``rows`` to ``lookup``, which must be unique on ``key``.

    The salt is a hash of ``spread_by``. Each lookup row is replicated only for the salts that occur
    with its key, so a rare key needs one copy and a hot key at most ``SALTS``.
    """
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)))
    salted_lookup = salted_rows.select(key, "_salt").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def skew_join(rows: DataFrame, lookup: DataFrame, key: str, size: str) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must be unique on ``key`` and hold each key's row count in ``size``.

    The ``MAX_HOT_KEYS`` largest keys use a broadcast join, so their rows are not shuffled. Each remaining key
    holds under 1 / ``MAX_HOT_KEYS`` of the rows. Both inputs are scanned twice, so materialize them first.
    """
    hot_lookup = broadcast(lookup.orderBy(desc(size), key).limit(MAX_HOT_KEYS))
    return rows.join(hot_lookup, key).unionByName(
        rows.join(hot_lookup, key, "left_anti").join(lookup, key)
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to use all cores. The explicit count stops Spark from coalescing small partitions."""
    spark = rows.sparkSession
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)
