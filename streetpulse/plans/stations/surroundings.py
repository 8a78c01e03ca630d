"""Spatial joins from stations to nearby stations, racks and roads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streetpulse.feeds import PARKING, STATIONS, TRAFFIC
from streetpulse.feeds.stations import IS_OPEN
from streetpulse.feeds.traffic import with_line
from streetpulse.functions.times import HOUR
from streetpulse.functions.utm import with_lat_lon_from_utm
from streetpulse.operators.asof import asof_join
from streetpulse.operators.proximity import Within
from streetpulse.operators.ranking import top_n_per_group
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.operators.spaces import GLOBE, on_globe
from streetpulse.sources.history import (
    current,
    get_latest_per_entity,
    read_observations,
)
from streetpulse.workspace import materialise, materialise_all


def read_geolocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current stations that have coordinates, with ``id`` and globe position ``at``."""
    stations = STATIONS.locate(current(spark, data_dir, STATIONS)).filter(
        "lat IS NOT NULL"
    )
    return on_globe(stations, "at").selectExpr(
        "entity_id AS id", "at", "status", "free_bikes", "empty_slots"
    )


def nearest_stations_with_bikes(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    max_distance_m: float = 1000.0,
) -> DataFrame:
    """Find each station's nearest neighbours that are currently open and have a bike available."""
    stations = materialise(read_geolocated_stations(spark, data_dir))
    stocked = stations.filter(f"{IS_OPEN} AND free_bikes >= 1").selectExpr(
        "id AS target_id", "at AS to", "free_bikes"
    )
    # Fetch one extra neighbour because a station may match itself.
    candidates = Within(max_distance_m, GLOBE).nearest(
        stations.select("id", "at"), stocked, count + 1
    )
    neighbours = candidates.filter("id <> target_id").withColumnRenamed(
        "place", "found_as"
    )
    return top_n_per_group(neighbours, ["id"], ["found_as"], count).selectExpr(
        "id", "place", "target_id AS other_id", "free_bikes", "distance_m"
    )


def racks_near_stations(
    spark: SparkSession, data_dir: str, *, max_distance_m: float = 300.0
) -> DataFrame:
    """Count the racks and parking spaces near each station, and find the nearest rack."""
    stations, racks = materialise_all(
        read_geolocated_stations(spark, data_dir).select("id", "at"),
        on_globe(PARKING.locate(current(spark, data_dir, PARKING)), "to").selectExpr(
            "entity_id AS target_id", "to", "1L AS racks", "plazas"
        ),
    )
    radius_search = Within(max_distance_m, GLOBE)
    totals = radius_search.totals(stations, racks, ["racks", "plazas"]).drop("at")
    nearest = radius_search.nearest(stations, racks, resolution_m=1e-9).selectExpr(
        "id", "target_id AS nearest_rack_id", "distance_m"
    )
    return (
        stations.select("id")
        .join(totals, "id", "left")
        .join(nearest, "id", "left")
        .fillna(0, ["racks", "plazas"])
    )


def station_traffic_asof(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance_m: float = 500.0,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Join each station observation to the nearest road's traffic status as of its event time.

    The nearest road is the one with the vertex closest to the station's latest position.
    """
    readings, traffic = materialise_all(
        STATIONS.locate(read_observations(spark, data_dir, STATIONS)).select(
            "entity_id", "event_time", "free_bikes", "lat", "lon"
        ),
        read_observations(spark, data_dir, TRAFFIC).select(
            "entity_id", "event_time", "estado", "coordinates"
        ),
    )
    utm_vertices = with_line(get_latest_per_entity(traffic)).selectExpr(
        "entity_id", "explode_outer(line) AS vertex"
    )
    road_vertices = with_lat_lon_from_utm(utm_vertices, col("vertex"))
    stations, vertices = materialise_all(
        on_globe(get_latest_per_entity(readings), "at").selectExpr(
            "entity_id AS id", "at"
        ),
        on_globe(road_vertices, "to").selectExpr("entity_id AS target_id", "to"),
    )
    nearest = Within(max_distance_m, GLOBE).nearest(
        stations, vertices, resolution_m=0.01
    )
    station_roads = nearest.selectExpr("id", "target_id AS idtramo")

    readings = readings.selectExpr("entity_id AS id", "event_time", "free_bikes")
    readings_with_road = materialise(
        SkewAwareGroups(readings, ["id"]).join(readings, station_roads)
    )
    road_states = traffic.selectExpr("entity_id AS idtramo", "event_time", "estado")
    return asof_join(readings_with_road, road_states, "idtramo", max_age).selectExpr(
        "* EXCEPT (state)", "state.event_time AS traffic_time", "state.estado"
    )
