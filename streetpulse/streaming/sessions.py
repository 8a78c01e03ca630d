"""Sessionisation of the periods in which a station has no bikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_seconds

from streetpulse.feeds import STATIONS
from streetpulse.feeds.stations import IS_EMPTY
from streetpulse.functions.times import (
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from streetpulse.sinks.change_table import net_rows
from streetpulse.sources.subscriptions import read_message_stream
from streetpulse.streaming.job import StreamJob

_REPORT_SCHEMA = "entity_id string, event_time timestamp"
_SESSION_SCHEMA = """
    id string, first_time timestamp, last_time timestamp, reports bigint, weight bigint
"""


class EmptyStationSessions(StreamJob):
    """Groups each station's empty reports into sessions, splitting on gaps over ``max_gap``.

    Each new report is merged into the stored sessions as a single-report session, so a late report
    can extend a session or merge two. A batch reads only the sessions its reports could affect,
    retracts them, and appends the merged sessions.
    """

    name = "stream_empty_sessions"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        max_gap: timedelta = timedelta(minutes=45),
    ) -> None:
        super().__init__(spark, output_dir)
        self.max_gap = max_gap
        self.reports = self.table("reports", _REPORT_SCHEMA, unix_seconds("event_time"))
        bounds = shift_timestamp("first_time", -max_gap), shift_timestamp(
            "last_time", max_gap
        )
        self.sessions = self.table(
            "sessions", _SESSION_SCHEMA, tuple(map(unix_seconds, bounds)), net_rows
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        columns = self.reports.columns
        empty_reports = STATIONS.keyed_records(STATIONS.decode(batch)).filter(IS_EMPTY)
        new_reports = self.reports.add_new(
            empty_reports.select(columns).distinct(), columns, load_id
        )
        new_sessions = new_reports.selectExpr(
            "entity_id AS id", "event_time", "event_time", "1L"
        )
        candidates = self.sessions.near(new_reports, unix_seconds("event_time")).drop(
            "weight"
        )
        affected = candidates.join(
            new_sessions.select("id").distinct(), "id", "left_semi"
        )
        merged = self._chain(affected.union(new_sessions)).selectExpr(
            *affected.columns, "1L AS weight"
        )
        self.sessions.append(merged.union(affected.selectExpr("*", "-1L")), load_id)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("weight")

    def _chain(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most ``max_gap`` apart.

        Sessions starting in the same ``max_gap``-wide time bucket always merge. Pre-aggregating
        them limits the window input to a few dozen rows per station and day at any report rate.
        """
        agg_exprs = (
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("reports").alias("reports"),
        )
        buckets = sessions.groupBy("id", period_index("first_time", self.max_gap)).agg(
            *agg_exprs
        )
        window_spec = Window.partitionBy("id").orderBy("first_time")
        previous_end = F.max("last_time").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = buckets.withColumn(
            "is_break",
            micros_between(previous_end, "first_time") > to_micros(self.max_gap),
        )
        numbered = flagged.withColumn(
            "session_no", count_if("is_break").over(window_spec)
        )
        return numbered.groupBy("id", "session_no").agg(*agg_exprs)


def stream_empty_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream station messages into sessions during which an open station had no bikes."""
    return EmptyStationSessions(spark, output_dir).drain(
        read_message_stream(spark, data_dir, STATIONS)
    )
