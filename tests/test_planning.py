"""Tests for lane coverage, detours, site selection and map tiles against Python reference code."""

import json
import math
import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
from pytest import approx

from streetpulse import plans
from streetpulse.operators.covering import select_covering_points
from streetpulse.settings import ROWS_PER_KEY
from streetpulse.sinks.versioned_table import read_table
from tests.support.geometry import haversine_distance, shortest_path_lengths
from tests.support.messages import (
    messages,
    station_payload,
    traffic_payload,
    write_tables,
)
from tests.support.results import (
    SqlTables,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)


def get_lines_by_entity(tables, feed):
    return tables.mapping(
        "current_records", "entity_id, [(v.x, v.y) FOR v IN line]", f"feed = '{feed}'"
    )


def greedy_count(points: np.ndarray, radius_m: float) -> int:
    coverage = np.linalg.norm(points[:, None] - points, axis=2) <= radius_m
    site_count = 0
    while coverage.size:
        coverage = coverage[:, ~coverage[coverage.sum(axis=1).argmax()]]
        site_count = site_count + 1
    return site_count


def expected_detours(tables) -> list[dict]:
    lines = get_lines_by_entity(tables, "traffic")
    closures_by_hour = defaultdict(set)
    columns = "date_trunc('hour', event_time) AS hour, entity_id"
    for row in tables.rows(
        "observed_records", columns, "feed = 'traffic' AND estado = 3"
    ):
        closures_by_hour[row["hour"]].add(row["entity_id"])
    edges = tables.mapping(
        "current_records",
        "entity_id, (vertex_keys[1], vertex_keys[-1], length_m)",
        "feed = 'traffic'",
    )
    expected = []
    for hour, closed_ids in closures_by_hour.items():
        closed_lines = [lines[segment_id] for segment_id in closed_ids]
        open_edges = [
            edge
            for segment_id, edge in edges.items()
            if lines[segment_id] not in closed_lines
        ]
        for segment_id in closed_ids:
            start, end, length = edges[segment_id]
            detour = shortest_path_lengths(open_edges, [start]).get(end)
            expected.append(
                {
                    "hour_start": hour,
                    "idtramo": segment_id,
                    "length_m": length,
                    "detour_m": detour,
                }
            )
    return expected


def test_lane_coverage_matches_point_sampling_reference(spark, tables):
    edges = np.array(
        [
            edge
            for line in get_lines_by_entity(tables, "lanes").values()
            for edge in pairwise(line)
        ]
    )
    expected = {}
    for segment_id, line in get_lines_by_entity(tables, "traffic").items():
        length = covered = 0
        for start, end in pairwise(np.array(line)):
            points = start + (np.arange(4000)[:, None] + 0.5) / 4000 * (end - start)
            bbox_min = np.minimum(start, end) - 21
            bbox_max = np.maximum(start, end) + 21
            in_buffer = np.zeros(len(points), dtype=bool)
            overlaps_bbox = (edges.max(axis=1) >= bbox_min) & (
                edges.min(axis=1) <= bbox_max
            )
            for a, b in edges[overlaps_bbox.all(axis=1)]:
                projection = (
                    (points - a) @ (b - a) / max((b - a) @ (b - a), 1e-12)
                ).clip(0, 1)
                in_buffer |= (
                    np.linalg.norm(points - a - projection[:, None] * (b - a), axis=1)
                    <= 20
                )
            length += math.dist(start, end)
            covered += math.dist(start, end) * in_buffer.mean()
        expected[segment_id] = approx(length), approx(
            covered, abs=0.5 if covered else 0
        )
    actual = collect_sorted_tuples(plans.road_lane_coverage(spark, tables.data_dir))
    assert {segment_id: tuple(metrics) for segment_id, *metrics in actual} == expected
    assert any(0 < covered < length for _, length, covered in actual)


def test_detours_match_full_graph_shortest_paths(spark, tables):
    assert_same_rows(
        collect_dicts(plans.closure_detours(spark, tables.data_dir)),
        expected_detours(tables),
    )


def test_detours_across_partition_boundaries(spark, tmp_path, configure):
    ring = [
        [7e5 + round(200 * math.cos(n / 5)), 4e6 + round(200 * math.sin(n / 5))]
        for n in range(31)
    ]
    spur = [[ring[0][0] + 30 * n, 4e6] for n in range(25)]
    lines = [
        *pairwise([*ring, ring[0]]),
        *pairwise(spur),
        [ring[3], ring[4]],
        [ring[9]],
    ]
    payloads = [
        traffic_payload(
            idtramo=str(n),
            coordinates=json.dumps(line),
            estado="3" if n in (3, 33, 56) else "0",
        )
        for n, line in enumerate(lines)
    ]
    tables = SqlTables(write_tables(tmp_path, traffic_messages=messages(payloads)))
    configure(ROWS_PER_KEY, 50)
    expected = expected_detours(tables)
    assert_same_rows(
        collect_dicts(plans.closure_detours(spark, tables.data_dir)), expected
    )
    assert {row["idtramo"]: row["detour_m"] for row in expected} == {
        "3": approx(1215, abs=5),
        "33": None,
        "56": 0,
    }


def test_site_plan_assigns_unserved_racks_to_nearest_site_and_limits_site_count(
    spark, tables
):
    racks = tables.mapping(
        "current_records",
        "entity_id, (lat, lon, line[1].x, line[1].y)",
        "feed = 'parking'",
    )
    stations = tables.mapping(
        "current_records",
        "entity_id, (lat, lon)",
        "feed = 'stations' AND lat IS NOT NULL",
    )
    unserved = {
        rack_id: rack[2:]
        for rack_id, rack in sorted(racks.items())
        if all(
            haversine_distance(rack[:2], location) > 300
            for location in stations.values()
        )
    }
    assignments = collect_sorted_tuples(plans.station_site_plan(spark, tables.data_dir))
    site_ids = {site_id for _, site_id, _ in assignments}
    assert [rack_id for rack_id, _, _ in assignments] == list(unserved)
    for rack_id, site_id, distance_m in assignments:
        assert distance_m <= 300 and (rack_id not in site_ids or site_id == rack_id)
        assert distance_m == approx(math.dist(unserved[rack_id], unserved[site_id]))
        assert distance_m == approx(
            min(math.dist(unserved[rack_id], unserved[other]) for other in site_ids)
        )
    assert len(site_ids) <= math.ceil(
        1.1 * greedy_count(np.reshape([*unserved.values()], (-1, 2)), 300)
    )


def test_tiled_set_cover_of_skewed_points_is_close_to_greedy_size(spark):
    rng = random.Random(0)
    points = [
        [rng.uniform(-half_width, half_width), rng.uniform(-half_width, half_width)]
        for half_width in [250] * 2000 + [2] * 1000
    ]
    points_df = spark.createDataFrame(
        [(f"{n:04}", point) for n, point in enumerate(points)], ["id", "at"]
    )
    sites, points = (
        np.array(
            [
                point
                for _, point in collect_sorted_tuples(
                    select_covering_points(points_df, 10)
                )
            ]
        ),
        np.array(points),
    )
    assert np.linalg.norm(points[:, None] - sites, axis=2).min(axis=1).max() <= 10
    assert len(sites) <= 1.02 * greedy_count(points, 10)


def test_features_are_assigned_to_exactly_the_tiles_they_intersect(spark, sample):
    def intersects_tile(a, b, tile, tolerance):
        t_min, t_max = 0, 1
        for start, end, tile_min in zip(a, b, tile):
            crossings = [
                (boundary - start) / (end - start or 1e-300)
                for boundary in (tile_min - tolerance, tile_min + 1 + tolerance)
            ]
            t_min = max(t_min, min(crossings))
            t_max = min(t_max, max(crossings))
        return t_min <= t_max

    required, allowed = set(), set()
    vertices_expr = (
        "if(feed IN ('traffic', 'lanes'), [(v.lon, v.lat) FOR v IN line], [(lon, lat)])"
    )
    bounds_filter = "abs(lat) < 85 AND abs(lon) < 180"
    for row, zoom in product(
        sample.rows(
            "current_records",
            f"feed, message_id, value, {vertices_expr}",
            bounds_filter,
        ),
        range(12, 17),
    ):
        *properties, line = row.values()
        tile_coords = [
            (
                2**zoom * (lon / 360 + 0.5),
                2**zoom * (0.5 - math.atanh(math.sin(math.radians(lat))) / math.tau),
            )
            for lon, lat in line
        ]
        for a, b in pairwise([tile_coords[0], *tile_coords]):
            for tile in product(
                *(
                    range(int(min(endpoints)), int(max(endpoints)) + 1)
                    for endpoints in zip(a, b)
                )
            ):
                for matches, tolerance in ((required, -1e-6), (allowed, 1e-6)):
                    if intersects_tile(a, b, tile, tolerance):
                        matches.add((zoom, *tile, *properties, len(line)))
    actual = collect_sorted_tuples(plans.map_tile_export(spark, sample.data_dir))
    assert (
        required
        and required <= set(actual) <= allowed
        and len(set(actual)) == len(actual)
    )


def test_tile_export_removes_stale_tiles_and_writes_geojson(spark, tmp_path):
    for overrides in ({}, {"latitude": 0, "longitude": 0, "free_bikes": None}):
        data_dir = write_tables(
            tmp_path / "in", station_messages=messages([station_payload(**overrides)])
        )
        plans.map_tile_export(spark, data_dir, str(tmp_path), zooms=[1])
    ((*tile, geojson),) = collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/map_tiles").drop("shard")
    )
    properties = {
        "feed": "stations",
        "entity_id": "s5",
        "message_id": 1,
        "metric": "free_bikes",
        "value": None,
    }
    feature = {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [0, 0]},
        "properties": properties,
    }
    assert (tile, json.loads(geojson)) == (
        [1, 1, 1],
        {"type": "FeatureCollection", "features": [feature]},
    )
