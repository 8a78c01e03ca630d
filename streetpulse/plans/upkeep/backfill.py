"""Backfill a feed's document history from its archive by overwriting daily partitions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from streetpulse.feeds import MapFeed
from streetpulse.feeds.base import drop_valid_payloads
from streetpulse.sinks.indexes import partitioned_quarantine_table, document_fields
from streetpulse.sinks.versioned_table import VersionedTable
from streetpulse.sources.archive import read_archive
from streetpulse.workspace import cached


class DocumentHistory:
    """The documents and rejects that a feed's streaming job produces, partitioned by publish day."""

    def __init__(self, spark: SparkSession, feed: MapFeed, output_dir: str) -> None:
        self.spark = spark
        self.feed = feed
        metadata_fields = StructType.fromDDL("publish_day date, entity_id string")
        schema = StructType([*document_fields(spark, feed), *metadata_fields])
        path = f"{output_dir}/history"
        self.documents = VersionedTable(
            spark, f"{path}/{feed.index}", schema, col("publish_day")
        )
        self.rejects = partitioned_quarantine_table(spark, path, feed)

    def backfill(self, archive_dir: str, first_day: date, last_day: date) -> None:
        """Overwrite the inclusive date range from the archive. Other partitions are unchanged."""
        if last_day < first_day:
            raise ValueError(f"the range of days is empty: {first_day} to {last_day}")
        days = {
            str(first_day + timedelta(n))
            for n in range((last_day - first_day).days + 1)
        }
        messages = read_archive(self.spark, archive_dir, self.feed, first_day, last_day)
        with cached(drop_valid_payloads(self.feed.decode(messages))) as decoded:
            self.rejects.replace(days, self.feed.rejects(decoded, ["publish_day"]))
            metadata_columns = ["message_id", "publish_day", "entity_id"]
            documents = self.feed.documents(
                self.feed.with_fields(decoded), metadata_columns
            )
            self.documents.replace(days, documents, regroup=False)

    def daily_counts(self) -> DataFrame:
        """Return daily counts of stored documents, rejects and distinct entities."""
        documents = self.documents.read().selectExpr(
            "publish_day", "entity_id", "true AS is_valid"
        )
        rejects = self.rejects.read().selectExpr("publish_day", "NULL", "false")
        return (
            documents.union(rejects)
            .groupBy(lit(self.feed.name).alias("feed"), "publish_day")
            .agg(
                expr("count_if(is_valid) AS documents"),
                expr("count_if(NOT is_valid) AS rejects"),
                expr("count(DISTINCT entity_id) AS entities"),
            )
        )
