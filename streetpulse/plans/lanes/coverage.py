"""Bike-lane coverage of monitored roads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct

from streetpulse.feeds import LANES, TRAFFIC
from streetpulse.feeds.traffic import with_line
from streetpulse.functions.lines import line_length
from streetpulse.operators.edges import explode_edges, with_squares
from streetpulse.operators.proximity import Within
from streetpulse.operators.spaces import GRID_EDGES
from streetpulse.operators.unions import union_all
from streetpulse.sources.history import current
from streetpulse.workspace import materialise, materialise_all

_SEGMENT_LENGTHS_M = (256.0, 4.0)
_STEP_M = 0.05


def road_lane_coverage(
    spark: SparkSession, data_dir: str, *, reach_m: float = 20.0
) -> DataFrame:
    """Return each road segment's total length and its length within ``reach_m`` of a bike lane.

    Roads are split into progressively shorter segments. Those far from every lane are dropped, and
    those with both endpoints within range of the nearest lane edge are fully covered. The rest are
    sampled every 5 cm, so the error at each end of a covered section is at most 2.5 cm. The
    proximity searches avoid all-pairs joins in dense areas.
    """
    roads, lanes = materialise_all(
        with_line(current(spark, data_dir, TRAFFIC)).selectExpr(
            "entity_id AS idtramo", "line"
        ),
        current(spark, data_dir, LANES).select("line"),
    )
    lane_edges = explode_edges(lanes)
    unresolved = explode_edges(roads).withColumn("times", lit(1))
    covered_dfs = []
    for max_length_m in _SEGMENT_LENGTHS_M:
        search = Within(reach_m + max_length_m / 2, GRID_EDGES)
        nearest = search.nearest(
            _split_into_distinct_segments(unresolved, max_length_m),
            _as_targets(lane_edges),
        )
        endpoint_distances = (
            GRID_EDGES.gap(endpoint) for endpoint in ("edge", "slice(edge, 3, 2)")
        )
        is_fully_covered = (greatest(*endpoint_distances) <= reach_m).alias("is_whole")
        classified = materialise(
            nearest.select("idtramo", "edge", "metres", "times", is_fully_covered)
        )
        covered_dfs.append(classified.filter("is_whole"))
        unresolved = classified.filter("NOT is_whole")
        lane_edges = materialise(
            _find_nearby_lane_segments(lane_edges, unresolved, reach_m)
        )
    samples = _split_into_distinct_segments(unresolved, _STEP_M).drop("id")
    covered_dfs.append(
        Within(reach_m, GRID_EDGES).kinds(samples, _as_targets(lane_edges), "is_lane")
    )

    lengths = union_all(
        df.selectExpr("idtramo", "metres * times AS metres") for df in covered_dfs
    )
    covered_lengths = lengths.groupBy("idtramo").agg(F.sum("metres").alias("metres"))
    road_lengths = roads.select("idtramo", line_length("line").alias("length_m"))
    return road_lengths.join(covered_lengths, "idtramo", "left").selectExpr(
        "idtramo", "length_m", "least(round(nvl(metres, 0D), 6), length_m) AS covered_m"
    )


def _as_targets(lane_edges: DataFrame) -> DataFrame:
    return lane_edges.selectExpr(
        "edge AS to", "xxhash64(edge) AS target_id", "true AS is_lane"
    )


def _find_nearby_lane_segments(
    lane_edges: DataFrame, road_segments: DataFrame, reach_m: float
) -> DataFrame:
    """Return a superset of the lane segments within ``reach_m`` of ``road_segments``."""
    cell_size_m = _SEGMENT_LENGTHS_M[0]
    cells = with_squares(
        road_segments, "edge", cell_size_m, reach_m + cell_size_m / 2
    ).select("square_x", "square_y")
    lane_segments = _split_edges(lane_edges, cell_size_m).selectExpr(
        "edge",
        f"floor(at[0] / {cell_size_m}D) AS square_x",
        f"floor(at[1] / {cell_size_m}D) AS square_y",
    )
    return lane_segments.join(cells.distinct(), cells.columns, "left_semi").select(
        "edge"
    )


def _split_into_distinct_segments(edges: DataFrame, max_length_m: float) -> DataFrame:
    """Split edges into segments and deduplicate them per road, counting occurrences in ``times``."""
    segment_key = "idtramo", "edge", "at"
    by_segment = _split_edges(edges, max_length_m, "idtramo", "times").groupBy(
        *segment_key
    )
    distinct_segments = by_segment.agg(
        F.min("metres").alias("metres"), F.sum("times").alias("times")
    )
    return materialise(distinct_segments.withColumn("id", struct(*segment_key)))


def _split_edges(
    edges: DataFrame, max_length_m: float, *passthrough_cols: str
) -> DataFrame:
    """Split each ``edge`` into equal segments with their length (``metres``) and midpoint (``at``)."""
    length_expr = "hypot(edge[2] - edge[0], edge[3] - edge[1])"

    def interpolate_point(offset_expr: str) -> str:
        fraction_expr = f"({offset_expr}) / parts"
        return ", ".join(
            f"edge[{i}] + (edge[{i + 2}] - edge[{i}]) * {fraction_expr}" for i in (0, 1)
        )

    edges_with_counts = edges.selectExpr(
        "*", f"ceil({length_expr} / {max_length_m}D) AS parts"
    ).filter("parts > 0")
    return edges_with_counts.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    ).selectExpr(
        *passthrough_cols,
        f"{length_expr} / parts AS metres",
        f"array({interpolate_point('part + .5D')}) AS at",
        f"array({interpolate_point('part')}, {interpolate_point('part + 1')}) AS edge",
    )
