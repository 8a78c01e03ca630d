"""Tests that batch jobs with exact results match their reference SQL or Python implementation."""

import json

import pytest
from pytest import approx

from streetpulse import plans
from streetpulse.settings import PAIRS_PER_CELL, ROWS_PER_KEY, SLICE_SECONDS
from streetpulse.statements import SqlRegistry
from tests.support.geometry import haversine_distance, shortest_path_lengths
from tests.support.jobs import run_selected_jobs
from tests.support.messages import messages, write_tables
from tests.support.results import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    drop_columns,
)

PLANS_WITH_SQL = [name for name in plans.__all__ if name in SqlRegistry()]

# Thresholds low enough to trigger skew handling on the edge-case tables, and the jobs they affect.
LOW_LIMITS = [
    *(
        (ROWS_PER_KEY, 12, name)
        for name in ("delivery_health", "station_occupancy_profile")
    ),
    *(
        (ROWS_PER_KEY, 40, name)
        for name in ("counter_outliers", "station_traffic_asof")
    ),
    *((ROWS_PER_KEY, 30, name) for name in ("congestion_clusters", "rack_hotspots")),
    *(
        (PAIRS_PER_CELL, 144, name)
        for name in ("nearest_stations_with_bikes", "rack_hotspots")
    ),
    *((ROWS_PER_KEY, 7, name) for name in ("counter_passages", "area_supply")),
    (PAIRS_PER_CELL, 4, "lane_road_crossings"),
    *(
        (SLICE_SECONDS, 20_000, name)
        for name in ("station_attribute_history", "station_stockouts")
    ),
]


@pytest.fixture(scope="module")
def results(request, tables):
    return run_selected_jobs(request, tables.data_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_job_matches_reference_sql(results, tables, name):
    expected = tables.rows(name)
    assert expected, "these tables do not exercise the job"
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(("setting", "limit", "name"), LOW_LIMITS)
def test_splitting_skewed_groups_preserves_results(
    spark, awkward, configure, setting, limit, name
):
    configure(setting, limit)
    assert_same_rows(
        collect_dicts(getattr(plans, name)(spark, awkward.data_dir)), awkward.rows(name)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (plans.bike_parking, "rack_documents"),
        (plans.vehicle_intensity, "counter_documents"),
    ],
)
def test_point_documents_match_reference_sql_and_format_location(
    spark, tables, job, statement
):
    documents = collect_dicts(job(spark, tables.data_dir))
    assert_same_rows(drop_columns(documents, "location"), tables.rows(statement))
    for row in documents:
        assert [float(coord) for coord in row["location"].split(",")] == [
            row["lat"],
            row["lon"],
        ]


def test_schema_drift_handles_wide_payloads_and_ambiguous_keys(spark, tmp_path):
    wide_payload = {f"key{n:03}": n for n in range(200)}
    payloads = [
        wide_payload | {"z": 1},
        wide_payload | {"z": "1"},
        {"a.b": None, "a": {"b": None, "B": [{"c": 1}]}},
    ]
    data_dir = write_tables(tmp_path, lane_messages=messages(map(json.dumps, payloads)))
    result_df = plans.schema_drift(spark, data_dir).filter("path NOT LIKE 'key%'")
    assert collect_sorted_tuples(result_df.select("path", "json_type", "messages")) == [
        ("a", "object", 1),
        ("a.B", "array", 1),
        ("a.b", "null", 1),
        ("z", "number", 1),
        ("z", "string", 1),
    ]


def test_lane_components_match_graph_search_from_each_lane(spark, tables):
    lanes = tables.rows("lane_links")
    edges = [(lane["src"], lane["dst"], 1) for lane in lanes]
    expected = []
    for lane in lanes:
        reachable = shortest_path_lengths(edges, [lane["src"]])
        component = [other for other in lanes if other["src"] in reachable]
        expected.append(
            {
                "lane_id": lane["lane_id"],
                "network_id": min(other["lane_id"] for other in component),
                "lanes": len(component),
                "length_m": sum(other["length_m"] for other in component),
            }
        )
    assert_same_rows(
        collect_dicts(plans.lane_network_components(spark, tables.data_dir)), expected
    )


def test_distances_to_stations_match_full_graph_shortest_paths(spark, tables):
    lanes = tables.rows("lane_links")
    stations = tables.rows(
        "current_records", "lat, lon", "feed = 'stations' AND lat IS NOT NULL"
    )
    junctions = {lane["src"]: lane["first_vertex"] for lane in lanes}
    junctions |= {lane["dst"]: lane["last_vertex"] for lane in lanes}
    sources = [
        node
        for node, location in junctions.items()
        if any(
            haversine_distance((location["lat"], location["lon"]), [*s.values()]) <= 100
            for s in stations
        )
    ]
    edges = [(lane["src"], lane["dst"], lane["length_m"]) for lane in lanes]
    expected_distances = shortest_path_lengths(edges, sources)
    assert len(sources) < len(expected_distances) < len(junctions)

    actual = plans.lane_distance_to_station(spark, tables.data_dir).collect()
    assert len(actual) == len(junctions)
    assert {
        f"{easting},{northing}": distance_m for easting, northing, distance_m in actual
    } == approx({node: expected_distances.get(node) for node in junctions})
