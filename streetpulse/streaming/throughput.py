"""Live throughput metrics for each feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, unix_seconds, zeroifnull

from streetpulse.feeds import FEEDS
from streetpulse.functions.times import HOUR, truncate_timestamp
from streetpulse.sinks.change_table import latest_version
from streetpulse.sources.subscriptions import union_streams, read_message_stream
from streetpulse.streaming.job import StreamJob

_SCHEMA = """
    feed string, window_start timestamp, deliveries bigint, payload_bytes bigint,
    largest_payload bigint
"""


class FeedThroughput(StreamJob):
    """Counts deliveries and bytes per feed and publish-time window from ``union_streams`` output.

    Each batch adds its totals to the stored windows exactly once. There is no watermark, so every
    delivery is counted, no matter how far one feed lags behind another.
    """

    name = "stream_feed_throughput"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        width: timedelta = HOUR / 4,
    ) -> None:
        super().__init__(spark, output_dir)
        self.width = width
        self.windows = self.table(
            "windows", _SCHEMA, unix_seconds("window_start"), _combine_window_totals
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        payload_size = zeroifnull(octet_length("payload"))
        deliveries = batch.select(
            "feed",
            truncate_timestamp("publish_time", self.width).alias("window_start"),
            lit(1).alias("deliveries"),
            payload_size.alias("payload_bytes"),
            payload_size.alias("largest_payload"),
        )
        self.windows.append(deliveries, load_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_feed_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all five feeds into 15-minute counts of deliveries and payload bytes."""
    streams = {feed: read_message_stream(spark, data_dir, feed) for feed in FEEDS}
    return FeedThroughput(spark, output_dir).drain(union_streams(streams))


def _combine_window_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("feed", "window_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("largest_payload").alias("largest_payload"),
        latest_version(),
    )
