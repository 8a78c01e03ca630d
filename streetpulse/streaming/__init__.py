"""Streaming jobs.

Each job is a ``StreamJob`` that can run continuously on any message stream. The functions
exported here run a job over all available input in a data directory and return its output
table. Rerunning with the same ``output_dir`` processes only new data.
"""

from streetpulse.streaming.alerts import stream_congestion_alerts
from streetpulse.streaming.area_congestion import stream_area_congestion
from streetpulse.streaming.coincidences import stream_empty_near_congestion
from streetpulse.streaming.deduplication import stream_deduplicate
from streetpulse.streaming.drills import fan_out
from streetpulse.streaming.feed_jobs import (
    bike_lanes_feed,
    bike_parking_feed,
    bike_stations_feed,
    custom_feed,
    multi_feed,
    traffic_status_feed,
    vehicle_intensity_feed,
)
from streetpulse.streaming.ingestion import snapshot_to_live_map, split_snapshot
from streetpulse.streaming.sessions import stream_empty_sessions
from streetpulse.streaming.station_board import stream_current_state, stream_live_grid
from streetpulse.streaming.throughput import stream_feed_throughput
from streetpulse.streaming.windows import (
    stream_sliding_availability,
    stream_time_rollup,
)

__all__ = [
    "bike_lanes_feed",
    "bike_parking_feed",
    "bike_stations_feed",
    "custom_feed",
    "fan_out",
    "multi_feed",
    "snapshot_to_live_map",
    "split_snapshot",
    "stream_area_congestion",
    "stream_congestion_alerts",
    "stream_current_state",
    "stream_deduplicate",
    "stream_empty_near_congestion",
    "stream_empty_sessions",
    "stream_feed_throughput",
    "stream_live_grid",
    "stream_sliding_availability",
    "stream_time_rollup",
    "traffic_status_feed",
    "vehicle_intensity_feed",
]
