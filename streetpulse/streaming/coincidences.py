"""Stream-stream join of empty stations with congestion on nearby roads."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_seconds

from streetpulse.feeds import STATIONS, TRAFFIC, MapFeed
from streetpulse.feeds.stations import IS_EMPTY
from streetpulse.feeds.traffic import IS_CONGESTED
from streetpulse.functions.times import (
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from streetpulse.operators.proximity import Within
from streetpulse.operators.spaces import GLOBE, on_globe
from streetpulse.sinks.append_table import AppendTable
from streetpulse.sources.subscriptions import union_streams, read_message_stream
from streetpulse.streaming.job import StreamJob

_EVENT_SCHEMA = """
    feed string, message_id bigint, entity_id string, event_time timestamp, lat double, lon double,
    load string
"""
_PAIR_SCHEMA = """
    station_message_id bigint, traffic_message_id bigint, id string, idtramo string,
    station_time timestamp, traffic_time timestamp, distance_m double
"""


class EmptyStationCongestionJoin(StreamJob):
    """Appends each matching pair of empty-station and congestion events once both have arrived.

    The input is both feeds merged by ``union_streams``. Events are stored by event time, so a
    match is found no matter how late either side arrives. Each batch joins its new station events
    to all congestion events, and its new congestion events to station events from previous
    batches, so every pair is emitted exactly once.
    """

    name = "stream_empty_near_congestion"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        max_distance_m: float = 500.0,
        max_time_diff: timedelta = timedelta(minutes=15),
    ) -> None:
        super().__init__(spark, output_dir)
        self.search = Within(max_distance_m, GLOBE, same=["slot"])
        self.max_apart = max_time_diff
        self.sightings = self.table(
            "sightings", _EVENT_SCHEMA, unix_seconds("event_time")
        )
        self.pairs = AppendTable(
            spark, f"{self.output_dir}/{self.name}/pairs", _PAIR_SCHEMA
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        events = _extract_events(batch, STATIONS, IS_EMPTY).union(
            _extract_events(batch, TRAFFIC, IS_CONGESTED)
        )
        keys = ["feed", "message_id", "event_time"]
        new_events = self.sightings.add_new(
            events.distinct().withColumn("load", lit(load_id)), keys, load_id
        )

        candidates = self.sightings.near(
            new_events, tuple(map(unix_seconds, self._time_limits()))
        )
        previous_events = candidates.filter(col("load") != load_id)
        pairs = self._pair(new_events, candidates)
        if not previous_events.isEmpty():
            pairs = pairs.union(self._pair(previous_events, new_events))
        self.pairs.append(pairs, load_id)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _time_limits(self) -> list[Column]:
        return [
            shift_timestamp("event_time", -self.max_apart),
            shift_timestamp("event_time", self.max_apart),
        ]

    def _pair(self, station_events: DataFrame, traffic_events: DataFrame) -> DataFrame:
        """Join by distance and time, exploding congestion into the two time buckets it can match."""
        bucket_width = 2 * self.max_apart
        empty_stations = on_globe(
            station_events.filter(col("feed") == STATIONS.name), "at"
        ).select(
            col("message_id").alias("station_message_id"),
            col("entity_id").alias("id"),
            col("event_time").alias("station_time"),
            "at",
            period_index("event_time", bucket_width).alias("slot"),
        )
        buckets = array(
            *(period_index(bound, bucket_width) for bound in self._time_limits())
        )
        congestion = on_globe(
            traffic_events.filter(col("feed") == TRAFFIC.name), "to"
        ).select(
            col("message_id").alias("traffic_message_id"),
            col("entity_id").alias("idtramo"),
            col("event_time").alias("traffic_time"),
            "to",
            explode(buckets).alias("slot"),
        )
        time_diff = F.abs(micros_between("station_time", "traffic_time"))
        pairs = self.search.pairs(empty_stations, congestion).filter(
            time_diff <= to_micros(self.max_apart)
        )
        return pairs.select(self.pairs.schema.names)


def stream_empty_near_congestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the station and traffic streams to find empty stations near congestion."""
    streams = {
        feed: read_message_stream(spark, data_dir, feed) for feed in (STATIONS, TRAFFIC)
    }
    return EmptyStationCongestionJoin(spark, output_dir).drain(union_streams(streams))


def _extract_events(batch: DataFrame, feed: MapFeed, condition: str) -> DataFrame:
    records = feed.keyed_records(feed.decode(batch.filter(col("feed") == feed.name)))
    geolocated = feed.locate(records.filter(condition)).filter("lat IS NOT NULL")
    return geolocated.select(
        "feed", "message_id", "entity_id", "event_time", "lat", "lon"
    )
