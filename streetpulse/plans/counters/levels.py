"""Hourly and daily statistics for counter readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, max_by, percentile_approx

from streetpulse.feeds import INTENSITY
from streetpulse.functions.times import (
    HOUR,
    LOCAL_ZONE,
    local_day,
    local_hour,
    period_index,
    start_of_period,
)
from streetpulse.sources.history import read_observations

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def compute_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean reading (``level``) and latest ``point`` per ``entity_id`` and ``hour_no``.

    One row per counter and hour keeps downstream window partitions small at any message volume.
    """
    hour = period_index("event_time", HOUR).alias("hour_no")
    return (
        read_observations(spark, data_dir, INTENSITY)
        .groupBy("entity_id", hour)
        .agg(
            avg("intensidad").alias("level"),
            max_by("point", "event_time").alias("point"),
        )
    )


def intensity_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's hourly level, hourly change, 24-hour lag and 24-hour moving average."""
    counter_window = Window.partitionBy("entity_id").orderBy("hour_no")
    return compute_hourly_levels(spark, data_dir).select(
        col("entity_id").alias("punto_medida"),
        start_of_period(col("hour_no"), HOUR).alias("hour_start"),
        "level",
        (col("level") - F.max("level").over(counter_window.rangeBetween(-1, -1))).alias(
            "hourly_change"
        ),
        F.max("level")
        .over(counter_window.rangeBetween(-24, -24))
        .alias("level_day_before"),
        avg("level").over(counter_window.rangeBetween(-23, 0)).alias("moving_mean"),
    )


def counter_daily_peaks(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the peak reading, peak time and peak-to-mean ratio per counter and local day."""
    by_counter_day = read_observations(spark, data_dir, INTENSITY).groupBy(
        col("entity_id").alias("punto_medida"),
        local_day("event_time", zone).alias("local_day"),
    )
    peaks = by_counter_day.agg(
        expr("count(*) AS observations"),
        expr("avg(intensidad) AS mean_value"),
        expr("max(intensidad) AS peak_value"),
        expr("min(struct(-intensidad, event_time)).event_time AS peak_time"),
    )
    return peaks.selectExpr(
        "*", "if(mean_value > 0, peak_value / mean_value, NULL) AS peak_ratio"
    )


def approx_intensity_percentiles(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles of all readings by local hour."""
    by_hour = read_observations(spark, data_dir, INTENSITY).groupBy(
        local_hour("event_time", zone).alias("local_hour")
    )
    percentiles = by_hour.agg(
        count("*").alias("observations"),
        percentile_approx("intensidad", [0.5, 0.9, 0.99], _RANK_ACCURACY).alias("p"),
    )
    return percentiles.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )
