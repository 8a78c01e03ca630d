"""Spatial intersection join between two sets of lines.

An edge is represented by its midpoint ``x, y`` and the vector ``dx, dy`` from there to its
endpoint. Intersection tests use the separating axis theorem: two shapes are disjoint if their
projections onto a coordinate axis or an edge normal do not overlap.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from streetpulse.operators.edges import explode_edges, with_squares
from streetpulse.operators.unions import union_all
from streetpulse.settings import PAIRS_PER_CELL
from streetpulse.workspace import write_scratch_table

# Projections within this distance count as touching. Positions have millimetre precision, as in
# lane ids.
_TOUCH_TOLERANCE_M = 0.0005

_SQUARE_SIZES_M = (256, 64, 16, 4, 1)
_SQUARE_KEY = ["size", "square_x", "square_y"]
_BLOCK_KEY = [*_SQUARE_KEY, "left_lot", "right_lot"]

_EDGE_GEOMETRY_EXPRS = {
    "x": "(edge[2] + edge[0]) / 2",
    "y": "(edge[3] + edge[1]) / 2",
    "dx": "(edge[2] - edge[0]) / 2",
    "dy": "(edge[3] - edge[1]) / 2",
}
_INTERSECTS_EDGE = f"""
    abs(x2 - x) <= abs(dx) + abs(dx2) + {_TOUCH_TOLERANCE_M}D
    AND abs(y2 - y) <= abs(dy) + abs(dy2) + {_TOUCH_TOLERANCE_M}D
    AND greatest(abs(dx * (y2 - y) - dy * (x2 - x)) - {_TOUCH_TOLERANCE_M}D * hypot(dx, dy),
                 abs(dx2 * (y2 - y) - dy2 * (x2 - x)) - {_TOUCH_TOLERANCE_M}D * hypot(dx2, dy2))
        <= abs(dx * dy2 - dy * dx2)
"""
_INTERSECTS_SQUARE = """
    abs(x2 - x) <= abs(dx) + reach AND abs(y2 - y) <= abs(dy) + reach
    AND abs(dx * (y2 - y) - dy * (x2 - x)) <= (abs(dx) + abs(dy)) * reach
"""


def find_intersecting_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct ``left_id``, ``right_id`` pairs of lines that cross, touch or overlap.

    Both inputs have ``id`` and ``line``. Edges are deduplicated, and only edges that share a grid
    square are compared. Squares with too many candidate pairs are subdivided. If a square still
    exceeds the limit at the smallest size, its edges are salted into join blocks of bounded size.
    """
    lines = left.selectExpr("true AS is_left", "id", "line").union(
        right.selectExpr("false AS is_left", "id", "line")
    )
    canonical_edge = expr("least(edge, array(edge[2], edge[3], edge[0], edge[1]))")
    edges = write_scratch_table(explode_edges(lines).withColumn("edge", canonical_edge))
    assigned = assign_edges_to_blocks(edges.select("is_left", "edge").distinct())
    left_edges = assigned.filter("is_left").selectExpr(
        *_BLOCK_KEY, "edge", *_EDGE_GEOMETRY_EXPRS
    )
    right_edges = assigned.filter("NOT is_left").selectExpr(
        *_BLOCK_KEY, *(f"{name} AS {name}2" for name in ("edge", *_EDGE_GEOMETRY_EXPRS))
    )
    edge_pairs = (
        left_edges.join(right_edges, _BLOCK_KEY)
        .filter(_INTERSECTS_EDGE)
        .select("edge", "edge2")
        .distinct()
    )
    left_ids = edges.filter("is_left").selectExpr("edge", "id AS left_id")
    right_ids = edges.filter("NOT is_left").selectExpr(
        "edge AS edge2", "id AS right_id"
    )
    right_matches = (
        edge_pairs.join(right_ids, "edge2").select("edge", "right_id").distinct()
    )
    return right_matches.join(left_ids, "edge").select("left_id", "right_id").distinct()


def assign_edges_to_blocks(edges: DataFrame) -> DataFrame:
    """Replicate each ``edge`` to the join blocks where it is compared with the other side."""
    max_pairs = PAIRS_PER_CELL.of(edges.sparkSession)
    coarsest_size, *finer_sizes = _SQUARE_SIZES_M
    squares = with_squares(edges, "edge", coarsest_size, _TOUCH_TOLERANCE_M).selectExpr(
        "*",
        f"{coarsest_size} AS size",
        *(f"{sql} AS {name}" for name, sql in _EDGE_GEOMETRY_EXPRS.items()),
        "0L AS left_lot",
        "0L AS right_lot",
    )
    side_counts = expr("count_if(is_left) AS lefts"), expr(
        "count_if(NOT is_left) AS rights"
    )
    assigned = write_scratch_table(squares)
    completed = []
    for size in (*finer_sizes, None):
        hot_squares = (
            assigned.groupBy(*_SQUARE_KEY)
            .agg(*side_counts)
            .filter(f"double(lefts) * rights > {max_pairs}")
        )
        if hot_squares.isEmpty():
            break
        hot_squares = write_scratch_table(hot_squares)
        completed.append(assigned.join(hot_squares, _SQUARE_KEY, "left_anti"))
        hot_edges = assigned.join(hot_squares, _SQUARE_KEY)
        reassigned = (
            _subdivide_squares(hot_edges, size)
            if size
            else _salt_edges(hot_edges, isqrt(max_pairs))
        )
        assigned = write_scratch_table(
            reassigned.select(assigned.columns).hint("rebalance")
        )
    return union_all([*completed, assigned])


def _salt_edges(edges: DataFrame, edges_per_bucket: int) -> DataFrame:
    """Hash each edge to a salt bucket on its side and replicate it to all of the other side's."""
    for side, is_side in (("left", "is_left"), ("right", "NOT is_left")):
        num_buckets = f"ceil({side}s / {edges_per_bucket})"
        salts = f"if({is_side}, array(pmod(xxhash64(edge), {num_buckets})), sequence(0L, {num_buckets} - 1))"
        edges = edges.withColumn(f"{side}_lot", explode(expr(salts)))
    return edges


def _subdivide_squares(edges: DataFrame, size: int) -> DataFrame:
    """Subdivide each square and reassign its edges to the smaller squares they intersect."""
    subdivided = edges
    for axis in ("square_x", "square_y"):
        indices = f"sequence({axis} * (size DIV {size}), ({axis} + 1) * (size DIV {size}) - 1)"
        subdivided = subdivided.withColumn(axis, explode(expr(indices)))
    candidates = subdivided.selectExpr(
        "* EXCEPT (size)",
        f"{size} AS size",
        f"(square_x + .5D) * {size} AS x2",
        f"(square_y + .5D) * {size} AS y2",
        f"{size / 2 + _TOUCH_TOLERANCE_M}D AS reach",
    )
    return candidates.filter(_INTERSECTS_SQUARE)
