"""Traffic congestion reports by location, time and duration."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, try_divide, when

from streetpulse.feeds import TRAFFIC
from streetpulse.feeds.traffic import (
    CLOSED,
    CONGESTED,
    IS_CONGESTED,
    STATUS_LABELS,
    with_line,
)
from streetpulse.functions.lines import line_length
from streetpulse.functions.times import (
    HOUR,
    LOCAL_ZONE,
    local_hour,
    local_weekday,
    to_micros,
    micros_between,
    truncate_timestamp,
)
from streetpulse.operators.ranking import latest, top_n_per_group
from streetpulse.operators.sequences import compute_daily_durations, runs, with_previous
from streetpulse.sources.history import keyed_records, read_observations


def congested_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congestion observations, after corrections, with each segment's first vertex."""
    congested = read_observations(spark, data_dir, TRAFFIC).filter(IS_CONGESTED)
    return TRAFFIC.locate(congested).selectExpr(
        "entity_id AS idtramo", "event_time", "denominacion", "lat", "lon"
    )


def traffic_status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly segment counts by latest status, and the congested share of road length."""
    records = with_line(keyed_records(spark, data_dir, TRAFFIC)).withColumns(
        {
            "hour_start": truncate_timestamp("event_time", HOUR),
            "metres": line_length("line"),
        }
    )
    codes = list(STATUS_LABELS)
    congested_metres = expr(f"sum(if({IS_CONGESTED}, metres, 0))")
    return (
        latest(records, ["entity_id", "hour_start"], TRAFFIC.recency)
        .groupBy("hour_start")
        .agg(
            *(
                count_if(col("estado") == code).alias(STATUS_LABELS[code])
                for code in codes
            ),
            count_if(~col("estado").isin(codes)).alias("other_codes"),
            F.sum("metres").alias("length_m"),
            try_divide(congested_metres, F.sum("metres")).alias("congested_share"),
        )
    )


def congestion_episodes(
    spark: SparkSession, data_dir: str, *, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return continuous episodes of congestion or closure for each segment.

    ``ended_at`` is null if no observation follows the episode within ``max_gap``.
    """
    episodes = runs(read_observations(spark, data_dir, TRAFFIC), ["estado"], max_gap)
    has_known_end = micros_between("last_time", "next_time") <= to_micros(max_gap)
    return episodes.filter(col("estado").isin(CONGESTED, CLOSED)).select(
        col("entity_id").alias("idtramo"),
        "first_time",
        "estado",
        "last_time",
        when(has_known_end, col("next_time")).alias("ended_at"),
        "observations",
    )


def worst_segments_daily(
    spark: SparkSession, data_dir: str, *, places: int = 10, max_hold: timedelta = HOUR
) -> DataFrame:
    """Return each day's top ``places`` segments, ranked by time spent congested."""
    durations = compute_daily_durations(
        read_observations(spark, data_dir, TRAFFIC), max_hold
    ).filter(IS_CONGESTED)
    daily = durations.groupBy("event_day", "entity_id").agg(
        F.sum("held_micros").alias("micros")
    )
    return top_n_per_group(
        daily, ["event_day"], [desc("micros"), "entity_id"], places
    ).selectExpr(
        "event_day",
        "place",
        "entity_id AS idtramo",
        "micros / 1e6 AS congested_seconds",
    )


def traffic_status_transitions(
    spark: SparkSession, data_dir: str, *, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return status transition counts and probabilities for each segment."""
    transitions = with_previous(
        read_observations(spark, data_dir, TRAFFIC), "estado"
    ).filter(micros_between("previous.event_time", "event_time") <= to_micros(max_gap))
    counts = transitions.groupBy(
        col("entity_id").alias("idtramo"),
        col("previous.estado").alias("from_estado"),
        col("estado").alias("to_estado"),
    ).agg(count("*").alias("transitions"))
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("idtramo", "from_estado")
    )
    return counts.withColumn("probability", col("transitions") / total_outgoing)


def congestion_weekly_profile(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each segment's congested share and most frequent status by local weekday and hour."""
    status_counts = (
        read_observations(spark, data_dir, TRAFFIC)
        .groupBy(
            col("entity_id").alias("idtramo"),
            local_weekday("event_time", zone).alias("weekday"),
            local_hour("event_time", zone).alias("local_hour"),
            "estado",
        )
        .agg(count("*").alias("times"))
    )
    return status_counts.groupBy("idtramo", "weekday", "local_hour").agg(
        expr("sum(times) AS observations"),
        expr(f"sum(if({IS_CONGESTED}, times, 0)) / sum(times) AS congested_share"),
        expr("max(struct(times, estado)).estado AS usual_estado"),
    )
