"""Test line and polygon operators on boundary cases and degenerate geometries."""

import math

from pytest import approx

from streetpulse.operators.crossings import (
    find_intersecting_pairs,
    assign_edges_to_blocks,
)
from streetpulse.operators.edges import explode_edges, length_in_square, with_squares
from streetpulse.operators.polygons import OutlineGrid, filter_valid_areas
from streetpulse.settings import PAIRS_PER_CELL
from streetpulse.sources.tables import AREA_SCHEMA
from tests.support.results import collect_sorted_tuples


def create_lines_df(spark, lines_by_name):
    rows = [
        (name, [[7e5 + x, 4e6 + y] for x, y in line])
        for name, line in lines_by_name.items()
    ]
    return spark.createDataFrame(rows, "id string, line array<array<double>>")


def test_crossing_touching_and_overlapping_lines_intersect(spark):
    intersecting = {
        "crosses twice": [(0, 100), (300, 0), (300, 900)],
        "ends on it": [(100.1, 100.1), (500, 0)],
        "shares an end": [(1000, 1000), (2000, 1000)],
        "overlaps": [(900, 900), (1100, 1100)],
        "is a point on it": [(512, 512), (512, 512)],
    }
    disjoint = {
        "runs beside it": [(0, 0.002), (1000, 1000.002)],
        "continues it": [(1000.001, 1000.001), (1100, 1100)],
        "stops short": [(200.002, 200), (500, 0)],
        "has one vertex": [(5, 5)],
        "is empty": [],
    }
    road_df = create_lines_df(spark, {"road": [(0, 0), (1000, 1000)]})
    result_df = find_intersecting_pairs(
        create_lines_df(spark, intersecting | disjoint), road_df
    )
    assert collect_sorted_tuples(result_df) == [
        (name, "road") for name in sorted(intersecting)
    ]


def test_dense_minimum_size_cell_is_compared_in_bounded_blocks(spark, configure):
    configure(PAIRS_PER_CELL, 400)
    lanes_df = create_lines_df(
        spark,
        {f"{n:03}": [(0.1, 0.1 + n / 500), (0.9, 0.1 + n / 500)] for n in range(200)},
    )
    short_roads = {
        f"{n:03}": [(0.2 + n / 500, 0.05), (0.2 + n / 500, 0.101 + n % 3 / 500)]
        for n in range(200)
    }
    roads_df = create_lines_df(
        spark, short_roads | {"reversed": short_roads["000"][::-1]}
    )
    expected = [
        (f"{lane:03}", f"{n:03}")
        for lane in range(3)
        for n in range(200)
        if lane <= n % 3
    ]
    assert collect_sorted_tuples(find_intersecting_pairs(lanes_df, roads_df)) == sorted(
        [*expected, ("000", "reversed")]
    )

    combined_df = lanes_df.selectExpr("true AS is_left", "line").union(
        roads_df.selectExpr("false", "line")
    )
    blocks = assign_edges_to_blocks(explode_edges(combined_df)).groupBy(
        "square_x", "square_y", "left_lot", "right_lot"
    )
    assert max(row["count"] for row in blocks.count().collect()) < 80


def test_edge_length_is_split_by_cell_with_boundaries_assigned_north_and_east(spark):
    edges = {
        "diagonal": [25.0, 25.0, -5.0, -5.0],
        "on a vertical border": [10.0, 2.0, 10.0, 14.0],
        "on a horizontal border": [4.0, 0.0, 1.0, 0.0],
        "point": [3.0, 3.0, 3.0, 3.0],
    }
    cells_df = with_squares(
        spark.createDataFrame(edges.items(), ["name", "edge"]), "edge", 10
    )
    lengths_df = cells_df.selectExpr(
        "* EXCEPT (edge)", f"{length_in_square('edge', 10)} AS m"
    )
    assert collect_sorted_tuples(lengths_df.filter("m > 1e-9")) == [
        *(
            ("diagonal", n, n, approx(m * math.sqrt(2)))
            for n, m in enumerate([5, 10, 10, 5], -1)
        ),
        ("on a horizontal border", 0, 0, 3),
        ("on a vertical border", 1, 0, approx(8)),
        ("on a vertical border", 1, 1, approx(4)),
    ]


def test_even_odd_rule_with_duplicate_and_non_finite_polygons(spark):
    star = [
        (math.sin(0.8 * math.pi * n), math.cos(0.8 * math.pi * n)) for n in range(5)
    ]
    polygons = [
        star,
        star,
        star[::-1],
        [*star, (math.nan, 0.0)],
        [*star, (0.0, math.inf)],
    ]
    rows = [(area_id, None, polygon) for area_id, polygon in enumerate(polygons)]
    areas_df = filter_valid_areas(spark.createDataFrame(rows, AREA_SCHEMA))
    points = [
        ("tip", 0.8, 0.0),
        ("hole", 0.0, 0.0),
        ("far", 1e300, 0.0),
        ("none", None, None),
    ]
    matched_df = OutlineGrid.of(areas_df).locate(
        spark.createDataFrame(points, ["name", "lat", "lon"])
    )
    assert matched_df.count() == 2
    result_df = matched_df.join(areas_df, "outline_id").select("name", "area_id")
    assert collect_sorted_tuples(result_df) == [("tip", 0), ("tip", 1), ("tip", 2)]
