"""Base views of a feed's message history, used as report inputs.

Each view exposes all of the feed's record columns; Catalyst prunes unused columns
before any shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streetpulse.feeds import FEEDS, MapFeed
from streetpulse.feeds.base import PUBLISH_ORDER
from streetpulse.operators.ranking import latest
from streetpulse.operators.skew import ensure_parallelism
from streetpulse.operators.unions import parallel_union
from streetpulse.sources.tables import read_messages

View = Callable[[SparkSession, str, MapFeed], DataFrame]

_MAP_COLUMNS = (
    "feed",
    "message_id",
    "entity_id",
    "event_time",
    "lat",
    "lon",
    "metric",
    "value",
)


def read_decoded_messages(
    spark: SparkSession, data_dir: str, feed: MapFeed
) -> DataFrame:
    """Read, parse and validate every delivered message."""
    return feed.decode(
        ensure_parallelism(read_messages(spark, data_dir, feed), "_metadata.row_index")
    )


def records(spark: SparkSession, data_dir: str, feed: MapFeed) -> DataFrame:
    """Return one typed record per valid message, including redeliveries."""
    return feed.records(read_decoded_messages(spark, data_dir, feed))


def keyed_records(spark: SparkSession, data_dir: str, feed: MapFeed) -> DataFrame:
    """Return the records that have an entity id and, for timed feeds, an event time."""
    return feed.keyed_records(read_decoded_messages(spark, data_dir, feed))


def read_observations(spark: SparkSession, data_dir: str, feed: MapFeed) -> DataFrame:
    """Return one record per entity and event time of a timed feed, with corrections applied."""
    return last_published(keyed_records(spark, data_dir, feed))


def current(spark: SparkSession, data_dir: str, feed: MapFeed) -> DataFrame:
    """Return the latest record per entity. Late data never replaces a newer observation."""
    if feed.timed:
        return latest(keyed_records(spark, data_dir, feed), ["entity_id"], feed.recency)
    # Inventory feeds resend most payloads daily, so deduplicate before parsing.
    # Payloads share a common prefix, so sort on a hash first to keep comparisons cheap.
    hashed = read_messages(spark, data_dir, feed).selectExpr(
        "*", "xxhash64(payload) AS _hash"
    )
    deduplicated = latest(hashed, ["_hash", "payload"], PUBLISH_ORDER).drop("_hash")
    return latest(
        feed.keyed_records(feed.decode(deduplicated)), ["entity_id"], feed.recency
    )


def read_map_records(
    spark: SparkSession, data_dir: str, view: View = records
) -> DataFrame:
    """Union ``view`` across all feeds, as geolocated measurements with an ``estado`` column."""

    def read_feed_records(feed: MapFeed) -> DataFrame:
        status_expr = "estado" if feed.metric == "estado" else "bigint(NULL) AS estado"
        return feed.locate(view(spark, data_dir, feed)).selectExpr(
            *_MAP_COLUMNS, status_expr
        )

    return parallel_union(spark, FEEDS, read_feed_records)


def last_published(keyed: DataFrame) -> DataFrame:
    """Deduplicate on ``entity_id`` and ``event_time``, keeping the last published record."""
    return latest(keyed, ["entity_id", "event_time"], PUBLISH_ORDER)


def get_latest_per_entity(
    observations: DataFrame, time_col: str = "event_time"
) -> DataFrame:
    """Return the latest row per entity, for reports that need both history and current state."""
    return latest(observations, ["entity_id"], [time_col])
