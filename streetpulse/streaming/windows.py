"""Windowed aggregations that stay exact with late, duplicate and corrected messages.

A watermark would drop late data, and a single timestamp a year in the future would advance it past
all valid events. These jobs store readings in tables instead. Each batch looks up only its own
event times and appends partial aggregates for each window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, unix_seconds, when, zeroifnull

from streetpulse.feeds import INTENSITY, STATIONS
from streetpulse.functions.times import HOUR, shift_timestamp, truncate_timestamp
from streetpulse.operators.rollups import time_window, aggregate_by_window
from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.change_table import latest_version
from streetpulse.sources.history import last_published
from streetpulse.sources.subscriptions import read_message_stream
from streetpulse.streaming.job import StreamJob
from streetpulse.streaming.lateness import MAX_DELAY, is_on_time
from streetpulse.workspace import cached

_COUNTER_READING_SCHEMA = """
    entity_id string, event_time timestamp, publish_time timestamp, message_id bigint, value double
"""
_COUNTER_WINDOW_SCHEMA = """
    entity_id string, window_start timestamp, observations bigint,
    min_value double, max_value double, sum_value double, is_whole boolean
"""
_READING = ["entity_id", "event_time"]
_WINDOW = ["entity_id", "window_start"]
_STATION_READING_SCHEMA = "entity_id string, event_time timestamp, free_bikes bigint"
_STATION_WINDOW_SCHEMA = """
    id string, window_start timestamp, readings bigint,
    min_bikes bigint, max_bikes bigint, total_bikes double
"""


class CounterWindows(StreamJob):
    """Aggregates counter readings that were published on time into tumbling windows.

    New readings are aggregated incrementally. A correction replaces a reading, which cannot be
    retracted from a running minimum, so only its window is recomputed from the stored readings.
    """

    name = "stream_time_rollup"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        width: timedelta = 3 * HOUR,
        max_delay: timedelta = MAX_DELAY,
    ) -> None:
        super().__init__(spark, output_dir)
        self.width = width
        self.max_delay = max_delay
        event_time = unix_seconds("event_time")
        window_start = unix_seconds("window_start")
        self.readings = self.table(
            "readings", _COUNTER_READING_SCHEMA, event_time, last_published
        )
        self.windows = self.table(
            "windows", _COUNTER_WINDOW_SCHEMA, window_start, _combine_counter_windows
        )
        self.not_on_time = AppendTable(
            spark, f"{self.output_dir}/{self.name}/not_on_time", _COUNTER_READING_SCHEMA
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        records = INTENSITY.keyed_records(INTENSITY.decode(batch))
        on_time = is_on_time(self.max_delay)
        with cached(records.select(self.readings.columns)) as readings:
            self.not_on_time.append(readings.filter(~on_time), load_id)
            # Write windows first, because their updates depend on the previously stored readings.
            if not self.windows.holds(load_id):
                self._update_windows(last_published(readings.filter(on_time)), load_id)
            self.readings.append(readings.filter(on_time), load_id)

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "entity_id AS punto_medida",
            "window_start",
            "observations AS readings",
            "min_value",
            "max_value",
            "sum_value / observations AS mean_value",
        )

    def _update_windows(self, updates: DataFrame, load_id: str) -> None:
        start = truncate_timestamp("event_time", self.width).alias("window_start")
        existing = self.readings.near(updates).select(
            *_READING, col("value").alias("known")
        )
        with cached(
            updates.join(existing, _READING, "left").select("*", start)
        ) as joined:
            stale_windows = joined.filter("value != known").select(_WINDOW)
            end = shift_timestamp("window_start", self.width)
            bounds = unix_seconds("window_start"), unix_seconds(end)
            readings = (
                self.readings.near(stale_windows, bounds)
                .union(updates)
                .select("*", start)
            )
            to_recompute = readings.join(stale_windows, _WINDOW, "left_semi")
            new_readings = joined.filter("known IS NULL").join(
                stale_windows, _WINDOW, "left_anti"
            )
            full_aggs, partial_aggs = (
                aggregate_by_window(df, ["entity_id"], self.width).withColumn(
                    "is_whole", lit(is_full)
                )
                for df, is_full in (
                    (last_published(to_recompute), True),
                    (new_readings, False),
                )
            )
            self.windows.append(full_aggs.union(partial_aggs), load_id)


class SlidingAvailability(StreamJob):
    """Aggregates each station's deduplicated bike availability readings into sliding windows."""

    name = "stream_sliding_availability"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        width: timedelta = 2 * HOUR,
        slide: timedelta = HOUR / 2,
    ) -> None:
        super().__init__(spark, output_dir)
        self.window = time_window(width, slide)
        event_time = unix_seconds("event_time")
        window_start = unix_seconds("window_start")
        self.readings = self.table("readings", _STATION_READING_SCHEMA, event_time)
        self.windows = self.table(
            "windows", _STATION_WINDOW_SCHEMA, window_start, _combine_station_windows
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        columns = self.readings.columns
        records = STATIONS.keyed_records(STATIONS.decode(batch)).filter(
            "free_bikes IS NOT NULL"
        )
        new_readings = self.readings.add_new(
            records.select(columns).distinct(), columns, load_id
        )
        partial_aggs = new_readings.select("*", self.window).selectExpr(
            "entity_id AS id",
            "window.start AS window_start",
            "1L AS readings",
            "free_bikes AS min_bikes",
            "free_bikes AS max_bikes",
            "double(free_bikes) AS total_bikes",
        )
        self.windows.append(partial_aggs, load_id)

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "* EXCEPT (total_bikes)", "total_bikes / readings AS mean_bikes"
        )


def stream_time_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate on-time counter readings into three-hour windows and store the rest separately."""
    return CounterWindows(spark, output_dir).drain(
        read_message_stream(spark, data_dir, INTENSITY)
    )


def stream_sliding_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate station messages into two-hour windows that slide every 30 minutes."""
    return SlidingAvailability(spark, output_dir).drain(
        read_message_stream(spark, data_dir, STATIONS)
    )


def _combine_counter_windows(parts: DataFrame) -> DataFrame:
    """Merge each window's aggregates, ignoring any older than its latest full recomputation."""
    last_full_version = F.max(when(col("is_whole"), col("version"))).over(
        Window.partitionBy(_WINDOW)
    )
    current_aggs = parts.withColumn("since", zeroifnull(last_full_version)).filter(
        "version >= since"
    )
    return current_aggs.groupBy(_WINDOW).agg(
        F.sum("observations").alias("observations"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
        bool_or("is_whole").alias("is_whole"),
        latest_version(),
    )


def _combine_station_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("id", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.min("min_bikes").alias("min_bikes"),
        F.max("max_bikes").alias("max_bikes"),
        F.sum("total_bikes").alias("total_bikes"),
        latest_version(),
    )
