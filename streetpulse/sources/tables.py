"""Input table readers. Each table is a ``<name>.parquet`` file or directory in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros

from streetpulse.feeds import MapFeed

MESSAGE_SCHEMA = (
    "message_id bigint, publish_time timestamp, message_key string, payload string"
)
SNAPSHOT_SCHEMA = "snapshot_id bigint, feed string, fetched_at timestamp, http_status int, body string"
DEAD_LETTER_SCHEMA = (
    "message_id bigint, feed string, publish_time timestamp, payload_bytes binary"
)
AREA_SCHEMA = (
    "area_id bigint, area_name string, outline array<struct<lon: double, lat: double>>"
)

SNAPSHOT_TABLE = "api_snapshots"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_messages(spark: SparkSession, data_dir: str, feed: MapFeed) -> DataFrame:
    """Read all of a feed's delivered messages. Rows with the same ``message_id`` are duplicates."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, feed.table))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses collected by polling the source APIs."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(
        table_path(data_dir, SNAPSHOT_TABLE)
    )


def read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages that the broker dead-lettered after failed deliveries."""
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(
        table_path(data_dir, "dead_letters")
    )


def read_map_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the areas that dashboard users drew on the map."""
    return spark.read.schema(AREA_SCHEMA).parquet(table_path(data_dir, "map_areas"))


def get_publish_time_range(
    spark: SparkSession, data_dir: str, feed: MapFeed
) -> tuple[Column, Column]:
    """Return the min and max ``publish_time`` as literals. The max is the feed's current time."""
    times = read_messages(spark, data_dir, feed).selectExpr(
        "unix_micros(publish_time) AS at"
    )
    bounds = times.agg(F.min("at"), F.max("at")).first()
    min_time, max_time = (
        timestamp_micros(lit(bound).cast("bigint")) for bound in bounds
    )
    return min_time, max_time
