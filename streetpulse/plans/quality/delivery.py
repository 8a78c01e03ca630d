"""Delivery latency and completeness of the timed feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lead,
    struct,
    to_json,
    when,
)

from streetpulse.feeds import TIMED_FEEDS, MapFeed
from streetpulse.feeds.base import PUBLISH_ORDER
from streetpulse.functions.evaluation import add_pushdown_barrier
from streetpulse.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_index,
    truncate_timestamp,
    utc_day,
)
from streetpulse.operators.skew import SkewAwareGroups, ensure_parallelism
from streetpulse.operators.unions import parallel_union
from streetpulse.sources.history import read_decoded_messages, keyed_records
from streetpulse.sources.snapshots import parse_snapshots, extract_snapshot_messages
from streetpulse.sources.tables import get_publish_time_range, read_snapshots
from streetpulse.workspace import materialise

_OBSERVATION_KEY = ["feed", "entity_id", "event_time"]

# Measurement columns for each timed feed, excluding descriptive entity attributes.
_VALUE_COLUMNS_BY_FEED = {
    "traffic": ["estado"],
    "intensity": ["intensidad"],
    "stations": ["free_bikes", "empty_slots", "status"],
}


def delivery_health(
    spark: SparkSession, data_dir: str, *, late_after: timedelta = 2 * HOUR
) -> DataFrame:
    """Report duplicate, invalid and late deliveries and the median lag per feed and publish hour."""
    group_key = ["feed", "hour_start"]
    is_valid = isnull("reason")
    columns = ["feed", "message_id", "publish_time", "event_time", "reason"]
    deliveries = parallel_union(
        spark,
        TIMED_FEEDS,
        lambda feed: feed.with_fields(
            read_decoded_messages(spark, data_dir, feed)
        ).select(columns),
    )
    messages = materialise(
        deliveries.groupBy(
            "feed",
            "message_id",
            truncate_timestamp("publish_time", HOUR).alias("hour_start"),
            is_valid.alias("is_valid"),
            when(is_valid, micros_between("event_time", "publish_time") / 1e6).alias(
                "lag_s"
            ),
        )
        .agg(count("*").alias("copies"))
        .drop("message_id")
    )
    return (
        SkewAwareGroups(messages, group_key)
        .with_median_input(messages, "lag_s")
        .groupBy(*group_key)
        .agg(
            expr("sum(copies) AS deliveries"),
            expr("count(*) AS messages"),
            expr("count_if(NOT is_valid) AS invalid"),
            expr("count_if(is_valid AND lag_s IS NULL) AS untimed"),
            expr(f"count_if(lag_s > {late_after.total_seconds()}D) AS late"),
            expr("count_if(lag_s < 0) AS early"),
            expr("median(median_input) AS median_lag_s"),
        )
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, *, longer_than: timedelta = 2 * HOUR
) -> DataFrame:
    """Find reporting gaps per segment, counter and station. Ongoing gaps have a null ``gap_end``.

    A qualifying gap cannot fit inside a period of length ``longer_than``, so only the first and
    last event time of each period are needed. With the default threshold, this leaves at most 12
    rows per entity per day, regardless of message volume.
    """

    def get_period_bounds(feed: MapFeed) -> DataFrame:
        _, latest_publish_time = get_publish_time_range(spark, data_dir, feed)
        reports = keyed_records(spark, data_dir, feed).filter(
            col("event_time") <= latest_publish_time
        )
        period = period_index("event_time", longer_than).alias("period")
        return reports.groupBy("feed", "entity_id", period).agg(
            F.min("event_time").alias("first_heard"),
            F.max("event_time").alias("gap_start"),
            latest_publish_time.alias("present"),
        )

    entity_window = Window.partitionBy("feed", "entity_id").orderBy("period")
    gap_micros = micros_between("gap_start", coalesce("gap_end", "present"))
    return (
        parallel_union(spark, TIMED_FEEDS, get_period_bounds)
        .withColumn("gap_end", lead("first_heard").over(entity_window))
        .filter(gap_micros > to_micros(longer_than))
        .select(
            "feed",
            "entity_id",
            "gap_start",
            "gap_end",
            (gap_micros / 1e6).alias("gap_seconds"),
        )
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resent and corrected observations and the maximum correction delay per feed and day.

    A message is a correction if its values or status differ from the previous message for the same
    observation, even if a later message reverts the change. The delay runs from the first message
    to the last change, and indicates how long dashboard values remain subject to revision.
    """

    def read_reports(feed: MapFeed) -> DataFrame:
        message = struct(
            *PUBLISH_ORDER,
            to_json(struct(*_VALUE_COLUMNS_BY_FEED[feed.name])).alias("report"),
        )
        return keyed_records(spark, data_dir, feed).select(
            *_OBSERVATION_KEY, message.alias("message")
        )

    reports = materialise(parallel_union(spark, TIMED_FEEDS, read_reports))
    groups = SkewAwareGroups(reports, _OBSERVATION_KEY)
    reports = groups.with_totals(reports, {"final": F.max("message")})
    last_outdated = expr("max(if(message.report <> final.report, message, NULL))")
    observations = (
        groups.with_totals(reports, {"last_outdated": last_outdated})
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            expr("min(message.message_id) <> max(message.message_id) AS sent_again"),
            expr("min(message.publish_time) AS first_sent"),
            expr(
                "min(if(message > last_outdated, message.publish_time, NULL)) AS settled"
            ),
        )
    )
    return observations.groupBy("feed", utc_day("event_time").alias("event_day")).agg(
        count("*").alias("observations"),
        count_if("sent_again").alias("sent_again"),
        count("settled").alias("corrected"),
        F.max(micros_between("first_sent", "settled") / 1e6).alias(
            "slowest_correction_s"
        ),
    )


def snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations present in landed snapshots but never delivered as valid messages."""
    delivered_keys = parallel_union(
        spark,
        TIMED_FEEDS,
        lambda feed: keyed_records(spark, data_dir, feed).select(_OBSERVATION_KEY),
    )
    snapshot_observations = _parse_snapshot_observations(
        read_snapshots(spark, data_dir)
    )
    expected = snapshot_observations.groupBy(*_OBSERVATION_KEY).agg(
        count_distinct("snapshot_id").alias("snapshots"),
        F.min(struct("snapshot_id", "element_no", "value")).alias("first"),
    )
    return expected.join(
        delivered_keys.distinct(), _OBSERVATION_KEY, "left_anti"
    ).select(*_OBSERVATION_KEY, "snapshots", "first.snapshot_id", "first.value")


def _parse_snapshot_observations(snapshots: DataFrame) -> DataFrame:
    """Parse valid timed-feed observations in a single scan. Each feed decodes only its own rows."""
    timed_snapshots = snapshots.filter(
        col("feed").isin([feed.name for feed in TIMED_FEEDS])
    )
    element_key = ["snapshot_id", "element_no"]
    elements = extract_snapshot_messages(
        parse_snapshots(ensure_parallelism(timed_snapshots))
    ).selectExpr(*element_key, "feed AS source", "payload AS element", "NULL AS record")
    for feed in TIMED_FEEDS:
        feed_payload = when(col("source") == feed.name, col("element"))
        record = when(isnull("reason"), struct(*_OBSERVATION_KEY, "value"))
        elements = feed.with_fields(
            feed.decode(elements.withColumn("payload", feed_payload))
        ).select(
            *element_key,
            "source",
            "element",
            coalesce("record", record).alias("record"),
        )
    return (
        add_pushdown_barrier(elements, "record")
        .select(*element_key, "record.*")
        .dropna(subset=_OBSERVATION_KEY)
    )
