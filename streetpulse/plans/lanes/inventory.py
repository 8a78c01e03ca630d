"""Lane inventory, lane length by grid cell and lane-road intersections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, max_by, struct

from streetpulse.feeds import LANES, TRAFFIC
from streetpulse.feeds.base import PUBLISH_ORDER
from streetpulse.feeds.traffic import IS_CONGESTED, with_line
from streetpulse.functions.lines import line_length
from streetpulse.operators.crossings import find_intersecting_pairs
from streetpulse.operators.edges import explode_edges, length_in_square, with_squares
from streetpulse.sinks.versioned_table import refresh_table
from streetpulse.sources.history import current, read_observations, records
from streetpulse.workspace import materialise_all

# Per-cell lane lengths below this threshold are dropped as slivers.
_SLIVER_M = 0.01


def lane_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per lane with its latest status, length, and first and last publish times."""
    messages = records(spark, data_dir, LANES).select(
        col("entity_id").alias("lane_id"),
        *PUBLISH_ORDER,
        "estado",
        array_size("line").alias("vertices"),
        line_length("line").alias("length_m"),
    )
    attributes = struct("estado", "vertices", "length_m")
    lanes = (
        messages.distinct()
        .groupBy("lane_id")
        .agg(
            max_by(attributes, struct(*PUBLISH_ORDER)).alias("now"),
            count("*").alias("messages"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
        )
    )
    inventory = lanes.selectExpr("lane_id", "now.*", "* EXCEPT (lane_id, now)")
    return refresh_table(inventory, output_dir, "lane_inventory").read()


def lane_length_by_cell(
    spark: SparkSession, data_dir: str, *, square_m: float = 500.0
) -> DataFrame:
    """Sum the length of current lanes, in metres, by grid cell and status."""
    edges = explode_edges(current(spark, data_dir, LANES).select("estado", "line"))
    return (
        with_squares(edges, "edge", square_m)
        .groupBy("square_x", "square_y", "estado")
        .agg(F.sum(expr(length_in_square("edge", square_m))).alias("length_m"))
        .filter(col("length_m") >= _SLIVER_M)
    )


def lane_road_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intersecting pairs of lanes and monitored roads, with each road's congestion rate."""
    segments = (
        read_observations(spark, data_dir, TRAFFIC)
        .groupBy(col("entity_id").alias("id"))
        .agg(
            expr("max_by(struct(estado, coordinates), event_time) AS now"),
            expr(f"avg(double({IS_CONGESTED})) AS congested_share"),
        )
    )
    lanes, roads = materialise_all(
        current(spark, data_dir, LANES).selectExpr("entity_id AS id", "estado", "line"),
        with_line(segments.select("id", "now.*", "congested_share")),
    )
    lane_attributes = lanes.selectExpr("id AS lane_id", "estado AS lane_estado")
    road_attributes = roads.selectExpr(
        "id AS idtramo", "estado AS road_estado", "congested_share"
    )
    return (
        find_intersecting_pairs(lanes, roads)
        .toDF("lane_id", "idtramo")
        .join(lane_attributes, "lane_id")
        .join(road_attributes, "idtramo")
        .select("lane_id", "idtramo", "lane_estado", "road_estado", "congested_share")
    )
