"""Bike parking capacity and hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from streetpulse.feeds import PARKING
from streetpulse.operators.density import find_density_clusters
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.sources.history import current
from streetpulse.workspace import materialise

_GROUPING_LEVEL_EXPR = """
    CASE WHEN grouping(square_x) = 0 AND grouping(tipo) = 0 THEN 'square_tipo'
         WHEN grouping(square_x) = 0 THEN 'square'
         WHEN grouping(tipo) = 0 THEN 'tipo'
         ELSE 'total' END
"""


def rack_capacity_totals(
    spark: SparkSession, data_dir: str, *, square_m: float = 1000.0
) -> DataFrame:
    """Count racks and parking spaces by grid cell and rack type, with subtotals and a grand total."""
    racks = current(spark, data_dir, PARKING).selectExpr(
        f"floor(point[0] / {square_m!r}D) AS square_x",
        f"floor(point[1] / {square_m!r}D) AS square_y",
        "tipo",
        "plazas",
    )
    cell_key = ["square_x", "square_y"]
    totals = racks.groupingSets(
        [[*cell_key, "tipo"], cell_key, ["tipo"], []], *cell_key, "tipo"
    ).agg(
        expr(_GROUPING_LEVEL_EXPR).alias("breakdown"),
        count("*").alias("racks"),
        F.sum("plazas").alias("plazas"),
    )
    return totals.filter("racks > 0").select(
        "breakdown", *cell_key, "tipo", "racks", "plazas"
    )


def rack_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance_m: float = 50.0,
    min_racks: int = 5,
) -> DataFrame:
    """Cluster racks with DBSCAN and return each rack's role, hotspot ID and hotspot capacity.

    A ``core`` rack has at least ``min_racks`` racks within ``max_distance_m``, including itself. A
    ``border`` rack is within that distance of a core rack. All other racks are ``noise``.
    """
    racks = materialise(
        current(spark, data_dir, PARKING).selectExpr(
            "entity_id AS id", "slice(point, 1, 2) AS at", "plazas"
        )
    )
    clusters = find_density_clusters(racks, max_distance_m, min_racks)
    members = materialise(racks.drop("at").join(clusters, "id"))
    members_with_totals = SkewAwareGroups(members, ["cluster_id"]).with_totals(
        members, {"total": F.sum("plazas")}
    )
    all_racks = racks.select("id").join(members_with_totals, "id", "left")
    return all_racks.selectExpr(
        "id",
        "CASE is_core WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END AS role",
        "cluster_id AS hotspot_id",
        "total AS hotspot_plazas",
    )
