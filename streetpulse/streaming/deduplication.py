"""Streaming deduplication of traffic reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from streetpulse.feeds import TRAFFIC
from streetpulse.sources.subscriptions import read_message_stream
from streetpulse.streaming.job import StreamJob

_SCHEMA = "idtramo string, event_time timestamp, estado bigint, message_id bigint"
_REPORT = ["idtramo", "event_time", "estado"]


class ReportDeduplicator(StreamJob):
    """Appends only unseen reports, no matter how late an original or a duplicate arrives.

    The output table serves as the deduplication state. Duplicates always share an event time, so
    each batch looks up only its own event times and no state accumulates on the executors.
    """

    name = "stream_deduplicate"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.reports = self.table("reports", _SCHEMA, unix_seconds("event_time"))

    def process(self, batch: DataFrame, load_id: str) -> None:
        records = TRAFFIC.keyed_records(TRAFFIC.decode(batch))
        reports = (
            records.withColumnRenamed("entity_id", "idtramo")
            .groupBy(*_REPORT)
            .agg(F.min("message_id").alias("message_id"))
        )
        self.reports.add_new(reports, _REPORT, load_id)

    def result(self) -> DataFrame:
        return self.reports.read()


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream traffic messages into a table with one row per segment, event time and status."""
    return ReportDeduplicator(spark, output_dir).drain(
        read_message_stream(spark, data_dir, TRAFFIC)
    )
