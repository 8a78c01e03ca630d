"""Station history with one row per observation, where corrections are applied as upserts."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, timestamp_micros, unix_micros

from streetpulse.feeds import STATIONS
from streetpulse.feeds.base import PUBLISH_ORDER, drop_valid_payloads
from streetpulse.functions.times import micros_between, utc_day
from streetpulse.operators.ranking import latest
from streetpulse.operators.skew import ensure_parallelism
from streetpulse.sinks.indexes import partitioned_quarantine_table
from streetpulse.sinks.versioned_table import VersionedTable
from streetpulse.sources.tables import get_publish_time_range, read_messages
from streetpulse.workspace import cached, new_scratch_path

NO_KEY = "no_key"

_SCHEMA = """
    id string, event_time timestamp, message_id bigint, publish_time timestamp,
    free_bikes bigint, empty_slots bigint, status string
"""


class StationHistory:
    """The history table, keyed by station and event time, and its quarantine table.

    The latest published message takes precedence, so loads are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/station_history"
        self.table = VersionedTable(spark, path, _SCHEMA, utc_day("event_time"))
        self.quarantine = partitioned_quarantine_table(spark, path, STATIONS)

    def upsert(self, messages: DataFrame) -> None:
        """Upsert messages, quarantining those that are invalid or have no ID or event time."""
        is_key_missing = "entity_id IS NULL OR event_time IS NULL"
        validated = STATIONS.with_fields(STATIONS.decode(messages)).withColumns(
            {
                "id": col("entity_id"),
                "publish_day": utc_day("publish_time"),
                "reason": expr(
                    f"coalesce(reason, if({is_key_missing}, '{NO_KEY}', NULL))"
                ),
            }
        )
        required_columns = [
            *self.table.schema.names,
            "publish_day",
            "payload",
            "reason",
        ]
        with cached(drop_valid_payloads(validated).select(required_columns)) as batch:
            self.quarantine.merge(
                STATIONS.rejects(batch, ["publish_day"]), _deduplicate_rejects
            )
            self.table.merge(batch.filter("reason IS NULL"), _get_latest_published)


def observation_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Upsert station messages into the history table in ``loads`` equal publish-time intervals."""
    history = StationHistory(spark, output_dir or new_scratch_path(spark, "history"))
    min_time, max_time = get_publish_time_range(spark, data_dir, STATIONS)
    interval = floor(micros_between(min_time, max_time) / loads) + 1
    bounds = [
        timestamp_micros(unix_micros(min_time) + n * interval) for n in range(loads + 1)
    ]
    messages = read_messages(spark, data_dir, STATIONS)
    published = col("publish_time")
    # The bounds are constant-folded, so each load's filter is pushed down to the Parquet scan.
    for start, end in pairwise(bounds):
        history.upsert(
            ensure_parallelism(
                messages.filter((published >= start) & (published < end))
            )
        )
    return history.table.read()


def _deduplicate_rejects(rejects: DataFrame) -> DataFrame:
    return rejects.distinct()


def _get_latest_published(rows: DataFrame) -> DataFrame:
    return latest(rows, ["id", "event_time"], PUBLISH_ORDER)
