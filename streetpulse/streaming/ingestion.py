"""Ingest landed responses into the feed subscriptions, or end to end into the live map."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streetpulse.feeds import FEEDS, MapFeed
from streetpulse.feeds.base import drop_valid_payloads
from streetpulse.operators.ranking import latest
from streetpulse.operators.unions import union_all
from streetpulse.parallel import parallel_map
from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.change_table import key_hash_bucket
from streetpulse.sources.snapshots import (
    INVALID_SNAPSHOT_SCHEMA,
    parse_snapshots,
    extract_snapshot_messages,
    filter_invalid_snapshots,
)
from streetpulse.sources.subscriptions import Subscription, read_snapshot_stream
from streetpulse.sources.tables import MESSAGE_SCHEMA
from streetpulse.streaming.feed_jobs import FeedJob
from streetpulse.streaming.job import StreamJob
from streetpulse.workspace import cached

_MAP_SCHEMA = """
    feed string, entity_id string, event_time timestamp, lat double, lon double, metric string,
    value double, snapshot_id bigint, publish_time timestamp, element_no int
"""


class SnapshotSplitter(StreamJob):
    """Splits each landed response into messages and writes them to one table per feed."""

    name = "split_snapshot"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.unusable = _response_quarantine_table(self)
        schema = f"{MESSAGE_SCHEMA}, feed string, snapshot_id bigint, element_no int"
        self.messages = {
            feed: AppendTable(spark, f"{self.output_dir}/messages/{feed.name}", schema)
            for feed in FEEDS
        }

    def subscription(self, feed: MapFeed) -> Subscription:
        """Return the subscription a ``FeedJob`` uses to consume this job's messages."""
        return Subscription(self.messages[feed].folder.path)

    def process(self, batch: DataFrame, load_id: str) -> None:
        with cached(parse_snapshots(batch)) as parsed:
            self.unusable.append(filter_invalid_snapshots(parsed), load_id)
            messages = extract_snapshot_messages(parsed)
            parallel_map(
                self.spark,
                lambda feed: self.messages[feed].append(
                    _filter_by_feed(messages, feed), load_id
                ),
                FEEDS,
            )

    def result(self) -> DataFrame:
        return union_all(table.read() for table in self.messages.values()).selectExpr(
            "snapshot_id",
            "element_no",
            "feed",
            "publish_time AS fetched_at",
            "message_key AS entity_id",
            "payload",
        )


class LiveMap(StreamJob):
    """Runs the full pipeline in one job: split, normalise, index, and upsert into the map."""

    name = "snapshot_to_live_map"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.unusable = _response_quarantine_table(self)
        self.feeds = {
            feed: FeedJob(spark, feed, self.output_dir, taps=()) for feed in FEEDS
        }
        self.map = self.table(
            "map",
            _MAP_SCHEMA,
            key_hash_bucket("feed", "entity_id"),
            _get_latest_records,
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        with ExitStack() as caches:
            parsed = caches.enter_context(cached(parse_snapshots(batch)))
            self.unusable.append(filter_invalid_snapshots(parsed), load_id)
            messages = extract_snapshot_messages(parsed).drop("message_key")

            def index_feed(feed: MapFeed) -> DataFrame:
                decoded = drop_valid_payloads(
                    feed.decode(_filter_by_feed(messages, feed))
                )
                self.feeds[feed].store(caches.enter_context(cached(decoded)), load_id)
                return feed.locate(feed.keyed_records(decoded)).select(self.map.columns)

            self.map.append(
                union_all(parallel_map(self.spark, index_feed, FEEDS)), load_id
            )

    def result(self) -> DataFrame:
        return self.map.read().drop("publish_time", "element_no")


def split_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the landed responses into one message per entity, and return the messages."""
    return SnapshotSplitter(spark, output_dir).drain(
        read_snapshot_stream(spark, data_dir)
    )


def snapshot_to_live_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed responses into the five indexes and the live map, and return the map."""
    return LiveMap(spark, output_dir).drain(read_snapshot_stream(spark, data_dir))


def _response_quarantine_table(job: StreamJob) -> AppendTable:
    return AppendTable(
        job.spark, f"{job.output_dir}/quarantine/responses", INVALID_SNAPSHOT_SCHEMA
    )


def _filter_by_feed(messages: DataFrame, feed: MapFeed) -> DataFrame:
    return messages.filter(col("feed") == feed.name)


def _get_latest_records(records: DataFrame) -> DataFrame:
    order_by = ["event_time", "publish_time", "snapshot_id", "element_no"]
    return latest(records, ["feed", "entity_id"], order_by)
