"""The index and quarantine tables of each feed under an output directory."""

from dataclasses import replace
from functools import cache

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from streetpulse.feeds import Feed
from streetpulse.feeds.base import REJECT_SCHEMA
from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.bulk import REJECTION_SCHEMA, BulkSink
from streetpulse.sinks.folders import Folder
from streetpulse.sinks.transports import Transport
from streetpulse.sinks.versioned_table import VersionedTable
from streetpulse.sources.tables import MESSAGE_SCHEMA


@cache
def document_fields(spark: SparkSession, feed: Feed) -> tuple[StructField, ...]:
    """Return the fields of a feed's document schema without reading any data."""
    return tuple(
        feed.documents(feed.decode(spark.createDataFrame([], MESSAGE_SCHEMA))).schema
    )


def index_table(spark: SparkSession, output_dir: str, feed: Feed) -> AppendTable:
    """Return the table of a feed's documents, with the message ID as the first column."""
    schema = StructType(list(document_fields(spark, feed)))
    return AppendTable(spark, f"{output_dir}/indexes/{feed.index}", schema)


def copy_index(
    spark: SparkSession, output_dir: str, feed: Feed, source: str, target: str
) -> None:
    """Copy the documents in index ``source`` that are missing from index ``target``.

    Progress is tracked per feed rather than per index, so a feed that is then switched to
    ``target`` resumes where it left off.
    """
    if not Folder(spark, output_dir).has(f"indexes/{source}"):
        raise FileNotFoundError(f"{output_dir} holds no index {source}")
    src, dst = (
        index_table(spark, output_dir, replace(feed, index=name))
        for name in (source, target)
    )
    dst.copy_from(src)


def quarantine_table(spark: SparkSession, output_dir: str, feed: Feed) -> AppendTable:
    """Return the table of a feed's invalid messages, with their payload and rejection reason."""
    return AppendTable(spark, f"{output_dir}/quarantine/{feed.name}", REJECT_SCHEMA)


def partitioned_quarantine_table(
    spark: SparkSession, output_dir: str, feed: Feed
) -> VersionedTable:
    """Return a quarantine table partitioned by ``publish_day``, for jobs that may reload a day."""
    path = f"{output_dir}/quarantine/{feed.name}"
    schema = f"{REJECT_SCHEMA}, publish_day date"
    return VersionedTable(spark, path, schema, col("publish_day"))


def search_index_sink(
    spark: SparkSession, output_dir: str, feed: Feed, transport: Transport
) -> BulkSink:
    """Return a sink that indexes via ``transport`` and stores rejections under ``output_dir``."""
    rejections = AppendTable(
        spark, f"{output_dir}/refused/{feed.index}", REJECTION_SCHEMA
    )
    return BulkSink(feed.index, transport, rejections)
