"""Site selection for new stations to cover racks with no station nearby."""

from pyspark.sql import DataFrame, SparkSession

from streetpulse.feeds import PARKING
from streetpulse.operators.covering import select_covering_points
from streetpulse.operators.proximity import Within
from streetpulse.operators.spaces import GLOBE, GRID, on_globe
from streetpulse.plans.stations.surroundings import read_geolocated_stations
from streetpulse.sources.history import current
from streetpulse.workspace import materialise, materialise_all


def station_site_plan(
    spark: SparkSession, data_dir: str, *, walk_m: float = 300.0
) -> DataFrame:
    """Select a small set of racks as new station sites so that every rack has a station nearby.

    Returns each rack that currently has no station within ``walk_m`` and its nearest proposed site.
    """
    geolocated_racks = on_globe(PARKING.locate(current(spark, data_dir, PARKING)), "at")
    racks, stations = materialise_all(
        geolocated_racks.selectExpr("entity_id AS id", "at", "point"),
        read_geolocated_stations(spark, data_dir).selectExpr(
            "at AS to", "true AS is_served"
        ),
    )
    served = Within(walk_m, GLOBE).kinds(racks.drop("point"), stations, "is_served")
    unserved = materialise(
        racks.join(served, "id", "left_anti").selectExpr("id", "point AS at")
    )
    sites = materialise(
        select_covering_points(unserved, walk_m).toDF("target_id", "to")
    )
    nearest = Within(walk_m, GRID).nearest(unserved, sites, resolution_m=1e-7)
    return nearest.selectExpr("id", "target_id AS site_id", "distance_m")
