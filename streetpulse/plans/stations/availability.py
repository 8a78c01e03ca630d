"""Station availability: stockouts, turnover and fleet totals over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, expr, lead, least, try_sum

from streetpulse.feeds import STATIONS
from streetpulse.feeds.stations import HAS_VALID_COUNT, IS_OPEN
from streetpulse.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
    start_of_period,
    utc_day,
)
from streetpulse.operators.ranking import latest
from streetpulse.operators.sequences import compute_daily_durations, with_previous
from streetpulse.sources.history import keyed_records, read_observations

_ONE_MICROSECOND = timedelta(microseconds=1)


def station_stockouts(
    spark: SparkSession, data_dir: str, *, max_hold: timedelta = HOUR
) -> DataFrame:
    """Compute each station's daily open seconds, and how many of those it was empty or full."""
    durations = compute_daily_durations(
        read_observations(spark, data_dir, STATIONS), max_hold
    ).filter(IS_OPEN)
    return durations.groupBy(col("entity_id").alias("id"), "event_day").agg(
        expr("sum(held_micros) / 1e6 AS open_seconds"),
        expr("sum(if(free_bikes = 0, held_micros, 0)) / 1e6 AS empty_seconds"),
        expr("sum(if(empty_slots = 0, held_micros, 0)) / 1e6 AS full_seconds"),
    )


def station_turnover(
    spark: SparkSession, data_dir: str, *, max_gap: timedelta = HOUR
) -> DataFrame:
    """Estimate bikes taken and returned per station and day from deltas between observations."""
    observations = read_observations(spark, data_dir, STATIONS).filter(HAS_VALID_COUNT)
    deltas = (
        with_previous(observations, "free_bikes")
        .filter(
            micros_between("previous.event_time", "event_time") <= to_micros(max_gap)
        )
        .withColumn("rise", expr("free_bikes - previous.free_bikes"))
    )
    by_station_day = deltas.groupBy(
        col("entity_id").alias("id"), utc_day("event_time").alias("event_day")
    )
    return by_station_day.agg(
        expr("count(*) AS intervals"),
        expr("try_sum(greatest(-rise, 0)) AS bikes_taken"),
        expr("try_sum(greatest(rise, 0)) AS bikes_returned"),
        expr("try_sum(rise) AS net_change"),
    )


def fleet_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    step: timedelta = HOUR / 4,
    max_age: timedelta = 2 * HOUR,
) -> DataFrame:
    """Sum the network's available bikes at every ``step``, using each station's latest report.

    Only the latest report per station and tick is kept, which bounds the window size however often
    a station reports. A report is forward-filled until it is superseded or ``max_age`` old.
    """
    first_tick = (
        period_index(shift_timestamp("event_time", -_ONE_MICROSECOND), step) + 1
    )
    reports = keyed_records(spark, data_dir, STATIONS).withColumn(
        "first_tick", first_tick
    )
    next_report_tick = lead("first_tick").over(
        Window.partitionBy("entity_id").orderBy("first_tick")
    )
    last_fresh_tick = period_index(
        shift_timestamp("event_time", max_age - _ONE_MICROSECOND), step
    )
    forward_filled = (
        latest(reports, ["entity_id", "first_tick"], STATIONS.recency)
        .withColumn("last_tick", least(next_report_tick - 1, last_fresh_tick))
        .filter(f"{HAS_VALID_COUNT} AND first_tick <= last_tick")
        .selectExpr("free_bikes", "explode(sequence(first_tick, last_tick)) AS tick_no")
    )
    return forward_filled.groupBy(
        start_of_period(col("tick_no"), step).alias("tick")
    ).agg(
        count("*").alias("stations"),
        try_sum("free_bikes").alias("free_bikes"),
        count_if(col("free_bikes") == 0).alias("empty_stations"),
    )
