"""Graph analysis of the lane network, with lanes as edges and their endpoints as nodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from streetpulse.feeds import LANES
from streetpulse.functions.lines import endpoint_keys, line_length
from streetpulse.functions.points import z_order
from streetpulse.functions.utm import with_lat_lon_from_utm
from streetpulse.operators.components import with_networks
from streetpulse.operators.proximity import Within
from streetpulse.operators.shortest_paths import distances_to_sources
from streetpulse.operators.spaces import GLOBE, on_globe
from streetpulse.plans.stations.surroundings import read_geolocated_stations
from streetpulse.sources.history import current
from streetpulse.workspace import materialise, materialise_all

_JUNCTION_MM = (
    "bigint(split_part(node, ',', 1)) AS easting_mm",
    "bigint(split_part(node, ',', 2)) AS northing_mm",
)


def lane_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's connected component, with the component's lane count and total length."""
    return with_networks(_read_lane_links(spark, data_dir).drop("locality")).selectExpr(
        "id AS lane_id",
        "network_id",
        "network_lines AS lanes",
        "network_length_m AS length_m",
    )


def lane_distance_to_station(
    spark: SparkSession, data_dir: str, *, served_within_m: float = 100.0
) -> DataFrame:
    """Compute each junction's shortest-path distance to a junction served by a station.

    The distance is null if no served junction is reachable.
    """
    links, stations = materialise_all(
        _read_lane_links(spark, data_dir).selectExpr(
            "src", "dst", "length_m AS length", "locality"
        ),
        read_geolocated_stations(spark, data_dir).selectExpr(
            "at AS to", "true AS is_served"
        ),
    )
    junctions = links.selectExpr("explode(array(src, dst)) AS node").distinct()
    utm_point = expr("array(easting_mm / 1e3, northing_mm / 1e3)")
    geolocated = with_lat_lon_from_utm(
        junctions.selectExpr("node", *_JUNCTION_MM), utm_point
    )
    junction_positions = materialise(on_globe(geolocated, "at").select("node", "at"))
    served_junctions = Within(served_within_m, GLOBE).kinds(
        junction_positions, stations, "is_served"
    )
    return distances_to_sources(links, served_junctions).selectExpr(
        *_JUNCTION_MM, "distance AS distance_m"
    )


def _read_lane_links(spark: SparkSession, data_dir: str) -> DataFrame:
    src_key, dst_key = endpoint_keys("line")
    lanes = current(spark, data_dir, LANES).filter("size(line) >= 2")
    return lanes.select(
        col("entity_id").alias("id"),
        src_key.alias("src"),
        dst_key.alias("dst"),
        line_length("line").alias("length_m"),
        z_order("floor(line[0][0])", "floor(line[0][1])", bits=24).alias("locality"),
    )
