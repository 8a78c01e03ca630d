"""Time-window aggregations for batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window

from streetpulse.functions.times import to_micros


def time_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    """Return a tumbling or sliding window over ``event_time``, aligned to the epoch."""
    return window(
        "event_time", _format_interval(duration), _format_interval(slide or duration)
    )


def aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    window_duration: timedelta,
    watermark_delay: timedelta | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Compute the count, min, max, sum and mean of ``value`` per key and ``event_time`` window.

    Null values are ignored, and ``drop_repeats`` deduplicates on key and event time. On a stream,
    set ``watermark_delay`` to bound the state: rows older than the watermark are dropped, and
    append mode emits each window once it is final.
    """
    if watermark_delay is not None:
        df = df.withWatermark("event_time", _format_interval(watermark_delay))
    if drop_repeats:
        df = df.dropDuplicates([*keys, "event_time"])
    summary_df = (
        df.filter("value IS NOT NULL")
        .groupBy(*keys, time_window(window_duration))
        .agg(
            count("*").alias("observations"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
            avg("value").alias("mean_value"),
        )
    )
    return summary_df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
