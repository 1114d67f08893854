"""Row numbers and running totals that never send a whole group to one task.

A plain window sorts each group in a single task. Here the order is cut into buckets, the window
runs inside each bucket, and a much smaller table of bucket totals carries the state across.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

KEYS_PER_BUCKET = 1 << 15
MAX_BUCKETS = 1 << 16


def range_bucket(
    rows: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    keys_per_bucket: int | None = None,
) -> Column:
    """A bucket number that never falls as the ``order`` columns rise. Costs one pass over ``rows``.

    Each distinct combination of ``group`` and ``order`` becomes a boundary if its hash says so. The
    buckets therefore hold ``keys_per_bucket`` combinations on average whatever the distribution, and
    are the same for any partitioning of the rows. Beyond ``MAX_BUCKETS`` they grow evenly.
    """
    key = struct(*order) if len(order) > 1 else col(order[0])
    draw = xxhash64(*group, *order)
    threshold = -(1 << 63) + ((1 << 64) - 1) // (keys_per_bucket or KEYS_PER_BUCKET)
    drawn = (
        rows.where(draw <= threshold)
        .select(draw.alias("draw"), key.alias("key"))
        .distinct()
    )
    chosen = drawn.orderBy("draw", "key").limit(MAX_BUCKETS - 1)
    count, as_json = chosen.agg(F.count("*"), to_json(collect_list("key"))).first()
    boundaries = sort_array(
        from_json(lit(as_json), ArrayType(drawn.schema["key"].dataType))
    )

    def bisect(passed: Column, step: Column) -> Column:
        return when(get(boundaries, passed + step - 1) <= key, passed + step).otherwise(
            passed
        )

    steps = [1 << bit for bit in reversed(range(max(count, 1).bit_length()))]
    # Known to be non-null, the search is not repeated in a filter ahead of a join on the bucket.
    return coalesce(aggregate(lit(steps), lit(0), bisect), lit(0))


def _preceding_buckets_window(group: Sequence[str]) -> Window:
    return (
        Window.partitionBy(*group)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_bucket_window(
    group: Sequence[str], order: Sequence[str | Column]
) -> Window:
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (up to and including the row) and ``total_<name>`` for each amount.

    ``order`` must be unique within a group, ``bucket`` must never fall along it, and the ``group``
    columns must not be null.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    earlier = _preceding_buckets_window(group)
    whole = earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = (
        bucketed.groupBy(*group, "_bucket")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group,
            "_bucket",
            *(
                coalesce(F.sum(name).over(earlier), lit(0)).alias(f"running_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(whole).alias(f"total_{name}") for name in amounts),
        )
    )
    so_far = _running_bucket_window(group, order)
    running = {
        f"running_{name}": col(f"running_{name}") + F.sum(amount).over(so_far)
        for name, amount in amounts.items()
    }
    # The join and the window share one shuffle on the bucket.
    joined = bucketed.join(carried.hint("shuffle_hash"), [*group, "_bucket"])
    return joined.withColumns(running).drop("_bucket")


def with_row_numbers(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], bucket: Column
) -> DataFrame:
    """Add ``row_no``, from 1 without gaps within each group, and the group's ``row_count``."""
    numbered = with_running_totals(rows, group, order, bucket, {"rows": lit(1)})
    return numbered.withColumnsRenamed(
        {"running_rows": "row_no", "total_rows": "row_count"}
    )


def with_running_minimum(
    rows: DataFrame,
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the smallest ``value`` up to and including each row, as the column ``name``."""
    bucketed = rows.withColumn("_bucket", bucket)
    carried = (
        bucketed.groupBy("_bucket")
        .agg(F.min(value).alias(name))
        .withColumn(name, F.min(name).over(_preceding_buckets_window(())))
    )
    joined = bucketed.join(carried.hint("shuffle_hash"), "_bucket")
    return joined.withColumn(
        name, least(name, F.min(value).over(_running_bucket_window((), order)))
    ).drop("_bucket")
