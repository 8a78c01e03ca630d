"""Alerts for sustained road congestion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_seconds

from streetpulse.feeds import TRAFFIC
from streetpulse.feeds.traffic import CONGESTED
from streetpulse.operators.ranking import latest
from streetpulse.operators.sequences import runs, with_previous
from streetpulse.sinks.change_table import key_hash_bucket, net_rows
from streetpulse.sources.history import last_published
from streetpulse.sources.subscriptions import read_message_stream
from streetpulse.streaming.job import StreamJob
from streetpulse.streaming.lateness import MAX_DELAY, is_on_time
from streetpulse.workspace import cached

_REPORT_COLUMNS = ["entity_id", "event_time", "publish_time", "message_id", "congested"]

# ``is_second`` is true when a report has the same ``congested`` value as the previous one.
_REPORT_SCHEMA = """
    entity_id string, event_time timestamp, publish_time timestamp, message_id bigint,
    congested boolean,
    previous struct<event_time: timestamp, congested: boolean, is_second: boolean>
"""
_LATEST_SCHEMA = (
    "entity_id string, event_time timestamp, congested boolean, is_second boolean"
)
_ALERT_SCHEMA = (
    "entity_id string, raised_at timestamp, cleared_at timestamp, weight bigint"
)

_MAX_TIME = 1 << 60


class CongestionAlerts(StreamJob):
    """Raises an alert after three consecutive congested reports; two uncongested in a row clear it.

    Late reports and corrections can shift, split or retract alerts, so each segment in a batch is
    recomputed from its earliest report in that batch. A single row holds all the prior state
    needed: the segment's latest report or, for late data, the ``previous`` struct stored with
    the next report.
    """

    name = "stream_congestion_alerts"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        max_delay: timedelta = MAX_DELAY,
    ) -> None:
        super().__init__(spark, output_dir)
        self.max_delay = max_delay
        self.reports = self.table(
            "reports", _REPORT_SCHEMA, unix_seconds("event_time"), _deduplicate_reports
        )
        self.latest = self.table(
            "latest", _LATEST_SCHEMA, key_hash_bucket("entity_id"), _get_latest_reports
        )
        end_seconds = coalesce(unix_seconds("cleared_at"), lit(_MAX_TIME))
        self.alerts = self.table(
            "alerts", _ALERT_SCHEMA, (unix_seconds("raised_at"), end_seconds), net_rows
        )
        self._onwards = unix_seconds("since"), lit(_MAX_TIME)

    def process(self, batch: DataFrame, load_id: str) -> None:
        records = TRAFFIC.keyed_records(TRAFFIC.decode(batch)).filter(
            is_on_time(self.max_delay)
        )
        flagged = records.withColumn("congested", col("estado") == CONGESTED)
        with (
            cached(flagged.select(_REPORT_COLUMNS)) as incoming,
            cached(
                incoming.groupBy("entity_id").agg(F.min("event_time").alias("since"))
            ) as start_times,
            cached(self._replayed(incoming, start_times)) as reports,
        ):
            # Write alerts first: once the reports are stored, replaying them produces no changes.
            self.alerts.append(self._alert_changes(reports, start_times), load_id)
            self.reports.append(reports, load_id)
            self.latest.append(reports, load_id)

    def result(self) -> DataFrame:
        return self.alerts.read().selectExpr(
            "entity_id AS idtramo", "raised_at", "cleared_at"
        )

    def _replayed(self, incoming: DataFrame, start_times: DataFrame) -> DataFrame:
        """Replay each segment's reports from ``since``, deriving ``is_second`` and ``previous``."""
        stored = self.reports.near(start_times, self._onwards).join(
            start_times, "entity_id"
        )
        stored = stored.filter("event_time >= since")
        states = self.latest.near(start_times).join(start_times, "entity_id")
        states = states.unionByName(stored.select("entity_id", "previous.*", "since"))
        prior_state = states.filter("event_time < since").drop("since").distinct()

        reports = last_published(incoming.union(stored.select(_REPORT_COLUMNS)))
        lagged = with_previous(
            reports.unionByName(prior_state, allowMissingColumns=True), "congested"
        )
        is_second = expr("coalesce(is_second, congested = previous.congested, false)")
        flagged = lagged.withColumn("is_second", is_second).drop("previous")
        return with_previous(flagged, "congested", "is_second").filter(
            "message_id IS NOT NULL"
        )

    def _alert_changes(self, reports: DataFrame, start_times: DataFrame) -> DataFrame:
        """Retract alerts not cleared before the replay start, and emit the recomputed alerts."""
        stored = self.alerts.near(start_times, self._onwards).join(
            start_times, "entity_id"
        )
        affected = stored.filter("cleared_at IS NULL OR cleared_at >= since")
        # These reports set the alert state regardless of its prior value; others don't change it.
        triggers = reports.filter("is_second AND (NOT congested OR previous.is_second)")
        signals = triggers.selectExpr("entity_id", "event_time", "congested AS alarm")
        open_alerts = affected.filter("raised_at < since")
        initial_signals = open_alerts.selectExpr("entity_id", "raised_at", "true")
        intervals = runs(signals.union(initial_signals), ["alarm"]).filter("alarm")
        retractions = affected.selectExpr(
            "entity_id", "raised_at", "cleared_at", "-1L AS weight"
        )
        return retractions.union(
            intervals.selectExpr("entity_id", "first_time", "next_time", "1L")
        )


def stream_congestion_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream traffic messages into sustained-congestion alerts with start and end times."""
    return CongestionAlerts(spark, output_dir).drain(
        read_message_stream(spark, data_dir, TRAFFIC)
    )


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    return latest(reports, ["entity_id", "event_time"], ["version"])


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return latest(reports, ["entity_id"], ["event_time", "version"])
