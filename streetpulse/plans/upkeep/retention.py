"""Counter history retention: roll up old readings into daily summaries to limit table size."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_list, expr, lit, sort_array

from streetpulse.feeds import INTENSITY
from streetpulse.feeds.base import PUBLISH_ORDER
from streetpulse.functions.times import DAY, truncate_timestamp, utc_day
from streetpulse.operators.ranking import latest
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.sinks.versioned_table import VersionedTable
from streetpulse.sources.history import read_observations
from streetpulse.sources.tables import get_publish_time_range
from streetpulse.workspace import cached, new_scratch_path

_SCHEMA = """
    punto_medida string, period_start timestamp, tier string, observations bigint,
    min_value double, max_value double, mean_value double,
    checksum bigint, publish_time timestamp, message_id bigint, instants array<timestamp>
"""
_KEY = ["punto_medida", "period_start"]
_IS_RAW = "tier = 'raw'"


class CounterHistory:
    """A history table in which each row is a ``raw`` reading or a counter's ``daily`` summary.

    A summary stores its readings' timestamps in ``instants``, so that replayed readings are never
    double-counted, and a ``checksum`` of their values. Hot keys are sharded across several rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/counter_history"
        self.table = VersionedTable(spark, path, _SCHEMA, utc_day("period_start"))

    def read(self) -> DataFrame:
        """Return one row per raw reading and one row per counter and summarised day."""
        df = self.table.read()
        summaries = (
            df.filter(f"NOT {_IS_RAW}")
            .groupBy(*_KEY, "tier")
            .agg(*_summary_aggregates())
        )
        return summaries.union(df.filter(_IS_RAW).select(summaries.columns))

    def add(self, observations: DataFrame) -> None:
        """Upsert new and corrected counter observations.

        A summary does not retain individual values, so a correction applies only if all of its
        readings are replayed. Only the affected daily partitions are rewritten.
        """
        readings = observations.selectExpr(
            "entity_id AS punto_medida",
            "event_time AS period_start",
            "'raw' AS tier",
            "1L AS observations",
            *(f"intensidad AS {stat}_value" for stat in ("min", "max", "mean")),
            "xxhash64(entity_id, event_time, intensidad) AS checksum",
            *PUBLISH_ORDER,
            "cast(NULL AS array<timestamp>) AS instants",
        )
        if not self.table.partitions:
            self.table.replace((), readings)
            return
        with cached(readings):
            stored = self.table.read(self.table.partitions_of(readings))
            summarised_keys = stored.selectExpr(
                "punto_medida",
                "explode(instants) AS period_start",
                "checksum AS summary",
            )
            stale = _find_stale_summaries(summarised_keys, readings)
            keys_to_skip = summarised_keys.join(
                stale, expr("summary = checksum"), "left_anti"
            )
            updates = readings.join(keys_to_skip, _KEY, "left_anti")
            updates = updates.join(
                stored.filter(_IS_RAW), [*_KEY, *PUBLISH_ORDER], "left_anti"
            )
            if days := self.table.partitions_of(updates):
                existing = self.table.read(days)
                summaries = existing.filter(f"NOT {_IS_RAW}").join(
                    stale, "checksum", "left_anti"
                )
                raw = latest(
                    existing.filter(_IS_RAW).unionByName(updates), _KEY, PUBLISH_ORDER
                )
                self.table.replace(days, raw.unionByName(summaries))

    def expire(self, cutoff: Column) -> None:
        """Roll up raw readings before ``cutoff`` into daily summaries.

        Summaries replace the readings in one atomic commit, so an interrupted run loses no data.
        Only partitions that contain expired readings are rewritten.
        """
        is_expired = expr(_IS_RAW) & (col("period_start") < cutoff)
        days = self.table.partitions_of(self.table.read().filter(is_expired))
        if not days:
            return
        existing = self.table.read(days)
        expired = existing.filter(is_expired).withColumns(
            {
                "instant": col("period_start"),
                "period_start": truncate_timestamp("period_start", DAY),
            }
        )
        summaries = (
            SkewAwareGroups(expired, _KEY)
            .with_shard(expired)
            .groupBy(*_KEY, "shard")
            .agg(
                lit("daily").alias("tier"),
                *_summary_aggregates(),
                bit_xor("checksum").alias("checksum"),
                sort_array(collect_list("instant")).alias("instants"),
            )
            .drop("shard")
        )
        self.table.replace(
            days,
            existing.filter(~is_expired).unionByName(
                summaries, allowMissingColumns=True
            ),
        )


def history_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Roll up the counter history before ``cutoff``, which defaults to the latest day's start.

    Each run first updates the history from the message table.
    """
    history = CounterHistory(spark, output_dir or new_scratch_path(spark, "history"))
    history.add(read_observations(spark, data_dir, INTENSITY))
    if cutoff is None:
        _, max_publish_time = get_publish_time_range(spark, data_dir, INTENSITY)
        history.expire(truncate_timestamp(max_publish_time, DAY))
    else:
        history.expire(lit(cutoff))
    return history.read()


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("observations").alias("observations"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        expr("sum(mean_value * observations) / sum(observations)").alias("mean_value"),
    ]


def _find_stale_summaries(summarised_keys: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the ``checksum`` of each fully replayed summary whose readings have changed."""
    by_summary = summarised_keys.join(readings, _KEY, "left").groupBy("summary")
    is_stale = expr(
        "count(checksum) = count(*) AND bit_xor(checksum) <> summary AS differs"
    )
    return by_summary.agg(is_stale).filter("differs").selectExpr("summary AS checksum")
