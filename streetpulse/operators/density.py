"""Density-based point clustering (DBSCAN)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streetpulse.operators.components import connected_components
from streetpulse.operators.proximity import Within
from streetpulse.operators.spaces import GRID
from streetpulse.workspace import materialise

# A square's diagonal-to-side ratio, rounded up so opposite corners are safely within the radius.
_DIAGONAL_FACTOR = 1.4143


def find_density_clusters(
    points: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """Return ``id``, ``is_core`` and ``cluster_id`` for each point that belongs to a cluster.

    ``points`` should be materialised and have ``id`` and a grid position ``at``. A core point has
    at least ``min_points`` points within ``radius_m``, including itself. Connected core points form
    a cluster, labelled with its smallest core id. A border point is assigned the smallest cluster
    id among the core points within its radius.

    Grid squares are small enough that all points in a square are neighbours. Points in a square
    with at least ``min_points`` are therefore core without any distance calculations. Connected
    components runs on a graph of squares, whose degree is bounded regardless of point density.
    """
    search = Within(radius_m, GRID)
    side_m = radius_m / _DIAGONAL_FACTOR
    points = points.selectExpr(
        "id",
        "at",
        f"concat(floor(at[0] / {side_m!r}D), ',', floor(at[1] / {side_m!r}D)) AS square",
    )
    dense_squares = materialise(
        points.groupBy("square").count().filter(f"count >= {min_points}")
    )
    counts = search.totals(
        points.join(dense_squares, "square", "left_anti"),
        points.selectExpr("at AS to", "1L AS neighbours"),
        ["neighbours"],
    )
    classified = materialise(
        counts.selectExpr(
            "id", "at", "square", f"neighbours >= {min_points} AS is_core"
        ).union(
            points.join(dense_squares, "square", "left_semi").selectExpr(
                "id", "at", "square", "true"
            )
        )
    )

    core_points = classified.filter("is_core")
    core_neighbours = materialise(
        search.kinds(
            classified, core_points.selectExpr("at AS to", "square AS node"), "node"
        )
    )
    edges = core_neighbours.filter("is_core").selectExpr("square AS src", "node AS dst")
    components = connected_components(edges.filter("src >= dst").distinct())
    squares = core_points.groupBy(col("square").alias("node")).agg(
        F.min("id").alias("id")
    )
    labels = (
        squares.join(components, "node")
        .groupBy("component")
        .agg(F.min("id").alias("name"))
    )
    return (
        core_neighbours.join(components.join(materialise(labels), "component"), "node")
        .groupBy("id", "is_core")
        .agg(F.min("name").alias("cluster_id"))
    )
