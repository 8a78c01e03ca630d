"""Skew-aware as-of join."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from streetpulse.functions.times import to_micros, micros_between, period_index
from streetpulse.operators.skew import SkewAwareGroups


def asof_join(
    events: DataFrame, states: DataFrame, key: str, max_age: timedelta
) -> DataFrame:
    """Add ``state``: the latest row of ``states`` with the same join key, at or before each event.

    Both inputs need an ``event_time``, which must be unique per key in ``states``. ``state`` is
    null if there is no match within ``max_age``. The inputs are unioned and sorted in time buckets
    of that length, with each state added to its own bucket and the next, so no candidate pairs are
    generated. If a key has too many events in one bucket, they are sharded and its few states are
    replicated to each shard. ``events`` is read twice, so it should be materialised.
    """
    time_bucket = period_index("event_time", max_age)
    right = states.filter(isnotnull(key)).select(
        key,
        "event_time",
        struct(*states.drop(key).columns).alias("state"),
        explode(array(time_bucket, time_bucket + 1)).alias("_slice"),
    )
    # Null keys never match, so distribute those rows by hash to avoid a skewed partition.
    salted_bucket = when(isnull(key), xxhash64(*events.columns)).otherwise(time_bucket)
    left = events.withColumns({"_slice": salted_bucket, "_asks": lit(True)})
    groups = SkewAwareGroups(left.filter(isnotnull(key)), [key, "_slice"])
    left = groups.with_shard(left)
    right = groups.for_each_shard(right)
    running_window = (
        Window.partitionBy(key, "_slice", "shard")
        .orderBy("event_time", asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_fresh = micros_between("state.event_time", "event_time") <= to_micros(max_age)
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("state", last("state", ignorenulls=True).over(running_window))
        .filter("_asks")
        .select(*events.columns, when(is_fresh, col("state")).alias("state"))
    )
