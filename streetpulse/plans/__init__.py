"""Batch jobs and reports.

Each job takes a Spark session and a data directory and returns a DataFrame. Jobs that write a table
also take an ``output_dir``, which defaults to a new directory under the shared checkpoint directory.
Thresholds and window sizes are keyword arguments.
"""

from streetpulse.plans.counters.faults import counter_outliers, stuck_counters
from streetpulse.plans.counters.gap_fill import counter_gap_fill
from streetpulse.plans.counters.levels import (
    approx_intensity_percentiles,
    counter_daily_peaks,
    intensity_hourly_trend,
)
from streetpulse.plans.counters.passages import counter_passages
from streetpulse.plans.dashboard.cells import (
    area_supply,
    geohash_pyramid,
    grid_rollup,
    map_point_sample,
)
from streetpulse.plans.dashboard.layers import (
    current_state,
    map_layer,
    simplify_lines,
    status_labels,
    time_rollup,
)
from streetpulse.plans.dashboard.tiles import map_tile_export
from streetpulse.plans.lanes.coverage import road_lane_coverage
from streetpulse.plans.lanes.inventory import (
    lane_inventory,
    lane_length_by_cell,
    lane_road_crossings,
)
from streetpulse.plans.lanes.network import (
    lane_distance_to_station,
    lane_network_components,
)
from streetpulse.plans.parking.racks import rack_capacity_totals, rack_hotspots
from streetpulse.plans.quality.delivery import (
    correction_audit,
    delivery_health,
    reporting_gaps,
    snapshot_reconcile,
)
from streetpulse.plans.quality.entities import (
    approx_chatty_entities,
    approx_reporting_entities,
)
from streetpulse.plans.quality.payloads import schema_drift, status_coercion_audit
from streetpulse.plans.records.documents import (
    bike_lanes,
    bike_parking,
    bike_stations,
    document_sink,
    quarantine,
    traffic_status,
    vehicle_intensity,
)
from streetpulse.plans.records.reprojection import reproject_lines, reproject_points
from streetpulse.plans.stations.availability import (
    fleet_timeline,
    station_stockouts,
    station_turnover,
)
from streetpulse.plans.stations.forecast import station_bikes_forecast
from streetpulse.plans.stations.moves import (
    station_rebalancing_plan,
    station_trip_flows,
)
from streetpulse.plans.stations.profiles import (
    station_occupancy_profile,
    station_usage_clusters,
)
from streetpulse.plans.stations.sites import station_site_plan
from streetpulse.plans.stations.surroundings import (
    nearest_stations_with_bikes,
    racks_near_stations,
    station_traffic_asof,
)
from streetpulse.plans.stations.versions import station_attribute_history
from streetpulse.plans.traffic.closures import closure_detours
from streetpulse.plans.traffic.forecast import congestion_forecast
from streetpulse.plans.traffic.jams import congestion_clusters
from streetpulse.plans.traffic.status import (
    congested_segments,
    congestion_episodes,
    congestion_weekly_profile,
    traffic_status_by_hour,
    traffic_status_transitions,
    worst_segments_daily,
)
from streetpulse.plans.upkeep.dead_letters import dead_letter_replay
from streetpulse.plans.upkeep.inventories import (
    inventory_daily_changes,
    rack_inventory_merge,
)
from streetpulse.plans.upkeep.retention import history_retention
from streetpulse.plans.upkeep.station_history import observation_upsert

__all__ = [
    "approx_chatty_entities",
    "approx_intensity_percentiles",
    "approx_reporting_entities",
    "area_supply",
    "bike_lanes",
    "bike_parking",
    "bike_stations",
    "closure_detours",
    "congested_segments",
    "congestion_clusters",
    "congestion_episodes",
    "congestion_forecast",
    "congestion_weekly_profile",
    "correction_audit",
    "counter_daily_peaks",
    "counter_gap_fill",
    "counter_outliers",
    "counter_passages",
    "current_state",
    "dead_letter_replay",
    "delivery_health",
    "document_sink",
    "fleet_timeline",
    "geohash_pyramid",
    "grid_rollup",
    "history_retention",
    "intensity_hourly_trend",
    "inventory_daily_changes",
    "lane_distance_to_station",
    "lane_inventory",
    "lane_length_by_cell",
    "lane_network_components",
    "lane_road_crossings",
    "map_layer",
    "map_point_sample",
    "map_tile_export",
    "nearest_stations_with_bikes",
    "observation_upsert",
    "quarantine",
    "rack_capacity_totals",
    "rack_hotspots",
    "rack_inventory_merge",
    "racks_near_stations",
    "reporting_gaps",
    "reproject_lines",
    "reproject_points",
    "road_lane_coverage",
    "schema_drift",
    "simplify_lines",
    "snapshot_reconcile",
    "station_attribute_history",
    "station_bikes_forecast",
    "station_occupancy_profile",
    "station_rebalancing_plan",
    "station_site_plan",
    "station_stockouts",
    "station_traffic_asof",
    "station_trip_flows",
    "station_turnover",
    "station_usage_clusters",
    "status_coercion_audit",
    "status_labels",
    "stuck_counters",
    "time_rollup",
    "traffic_status",
    "traffic_status_by_hour",
    "traffic_status_transitions",
    "vehicle_intensity",
    "worst_segments_daily",
]
