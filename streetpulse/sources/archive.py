"""Message archive, stored as JSON Lines under ``<archive>/<feed>/publish_day=<date>/``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streetpulse.feeds import Feed
from streetpulse.functions.times import utc_day

_SCHEMA = "message_id bigint, publish_time timestamp, payload string, publish_day date"

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def archive_messages(messages: DataFrame, archive_dir: str, feed: Feed) -> None:
    """Append messages to a feed's archive, partitioned by UTC publish date."""
    archive_df = messages.select(
        "message_id",
        "publish_time",
        "payload",
        utc_day("publish_time").alias("publish_day"),
    )
    archive_df.write.partitionBy("publish_day").json(
        f"{archive_dir}/{feed.name}", mode="append", timestampFormat=_TIME_FORMAT
    )


def read_archive(
    spark: SparkSession, archive_dir: str, feed: Feed, start_date: date, end_date: date
) -> DataFrame:
    """Read the archived messages in an inclusive date range. Other partitions are pruned.

    A corrupt record fails the read, so that a reload never silently loses messages.
    """
    archive_df = spark.read.json(f"{archive_dir}/{feed.name}", _SCHEMA, mode="FAILFAST")
    return archive_df.filter(col("publish_day").between(start_date, end_date))
