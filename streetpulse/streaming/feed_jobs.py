"""Feed jobs that stream a subscription into an index, with a quarantine table and a console tap."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streetpulse.feeds import DOCKS, FEEDS, INTENSITY, LANES, PARKING, STATIONS, TRAFFIC
from streetpulse.feeds.base import Feed, MapFeed, drop_valid_payloads
from streetpulse.operators.unions import union_all
from streetpulse.sinks import Sink
from streetpulse.sinks.console import ConsoleTap
from streetpulse.sinks.indexes import index_table, quarantine_table
from streetpulse.sources.subscriptions import read_message_stream
from streetpulse.sources.tables import read_messages
from streetpulse.streaming.job import StreamJob, run_concurrently
from streetpulse.workspace import cached, new_scratch_path


class FeedJob(StreamJob):
    """Runs one feed, writing every delivery exactly once to its index or its quarantine table.

    Each batch is read and parsed once. Its documents are written to each of the ``taps`` and then
    to the index. If any sink fails, the restart replays the same load to all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        output_dir: str | None = None,
        taps: Sequence[Sink] = (ConsoleTap(),),
    ) -> None:
        self.name = feed.name
        super().__init__(spark, output_dir)
        self.feed = feed
        self.taps = taps
        self.index = index_table(spark, self.output_dir, feed)
        self.quarantine = quarantine_table(spark, self.output_dir, feed)

    def process(self, batch: DataFrame, load_id: str) -> None:
        with cached(drop_valid_payloads(self.feed.decode(batch))) as decoded:
            self.store(decoded, load_id)

    def store(self, decoded: DataFrame, load_id: str) -> None:
        """Write a decoded batch to the quarantine table, the taps and the index."""
        rejects = self.feed.rejects(decoded)
        self.quarantine.append(
            rejects.withColumn("payload", col("payload").cast("string")), load_id
        )
        documents = self.feed.documents(decoded)
        # ConsoleTap reads only a few rows. Cache for other taps to avoid repeating the reprojection.
        should_cache = any(type(tap) is not ConsoleTap for tap in self.taps)
        with cached(documents) if should_cache else nullcontext():
            for sink in (*self.taps, self.index):
                sink.append(documents, load_id)

    def result(self) -> DataFrame:
        return self.index.read()

    def deliveries(self) -> DataFrame:
        """Return the ``message_id``, ``load`` and ``indexed`` flag of every stored row."""
        return union_all(
            table.read(with_load=True).select(
                "message_id", "load", lit(indexed).alias("indexed")
            )
            for table, indexed in ((self.index, True), (self.quarantine, False))
        )


def traffic_status_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream road states into their index, with a numeric status and line geometry in degrees."""
    return _run_feed_job(spark, data_dir, TRAFFIC, output_dir)


def bike_parking_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream bike racks into their index, flattened and with a map point."""
    return _run_feed_job(spark, data_dir, PARKING, output_dir)


def vehicle_intensity_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream counter readings into their index, with numeric measures and a map point."""
    return _run_feed_job(spark, data_dir, INTENSITY, output_dir)


def bike_lanes_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream bike lanes into their index, with geometry in degrees and an ingestion timestamp."""
    return _run_feed_job(spark, data_dir, LANES, output_dir)


def bike_stations_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream station availability into its index, flattened and with a map point."""
    return _run_feed_job(spark, data_dir, STATIONS, output_dir)


def custom_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream station messages through a user-defined feed that emits one record per dock state."""
    return FeedJob(spark, DOCKS, output_dir).drain(
        read_message_stream(spark, data_dir, STATIONS)
    )


def multi_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the five feeds concurrently and return received, indexed and rejected counts per feed.

    The counts come independently from the input, index and quarantine, so they can be reconciled.
    """
    output_dir = output_dir or new_scratch_path(spark, "feeds")
    jobs = [FeedJob(spark, feed, output_dir) for feed in FEEDS]
    streams = {job: read_message_stream(spark, data_dir, job.feed) for job in jobs}
    run_concurrently(streams, until_drained=True)

    stages = ["received", "indexed", "rejected"]
    counts = []
    for job in jobs:
        tables = (
            read_messages(spark, data_dir, job.feed),
            job.index.read(),
            job.quarantine.read(),
        )
        for stage, df in zip(stages, tables):
            labels = {"feed": lit(job.name), "place": lit(stage)}
            counts.append(df.groupBy().count().withColumns(labels))
    return union_all(counts).groupBy("feed").pivot("place", stages).sum("count")


def _run_feed_job(
    spark: SparkSession, data_dir: str, feed: MapFeed, output_dir: str | None
) -> DataFrame:
    return FeedJob(spark, feed, output_dir).drain(
        read_message_stream(spark, data_dir, feed)
    )
