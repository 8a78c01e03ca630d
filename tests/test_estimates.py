"""Tests for error bounds and invariants of approximate, sampling and heuristic jobs."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean

import pytest
from pytest import approx

from streetpulse import plans
from streetpulse.functions.times import HOUR
from tests.support.geometry import min_vertex_count, haversine_distance, is_shortcut
from tests.support.messages import (
    NOON,
    counter,
    iso,
    messages,
    copy_with_modified_payloads,
    station_payload,
    write_tables,
)
from tests.support.results import collect_sorted_tuples


def test_approx_entity_counts_are_within_five_percent(spark, tables):
    estimates = collect_sorted_tuples(
        plans.approx_reporting_entities(spark, tables.data_dir)
    )
    exact = sorted(
        tuple(row.values()) for row in tables.rows("reporting_entity_counts")
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[2:] == approx(expected[2:], rel=0.05, abs=2)


def test_rolling_entity_count_spans_seven_calendar_days(spark, tmp_path):
    rows = []
    for day in (0, 6, 7):
        payloads = [station_payload(id=f"{day}-{n}") for n in range(3000)] + [
            station_payload(id="")
        ]
        rows += messages(payloads, NOON + timedelta(day), first_id=10_000 * day)
    result_df = plans.approx_reporting_entities(
        spark, write_tables(tmp_path, station_messages=rows)
    )
    assert [row[3] for row in collect_sorted_tuples(result_df)] == approx(
        [3001, 6001, 6001], rel=0.03
    )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, tables):
    readings = defaultdict(list)
    for row in tables.rows(
        "observed_records", "hour(local_time) h, value", "feed = 'intensity'"
    ):
        readings[row["h"]].append(row["value"])
    actual = collect_sorted_tuples(
        plans.approx_intensity_percentiles(spark, tables.data_dir)
    )
    assert [row[:2] for row in actual] == sorted(
        (h, len(values)) for h, values in readings.items()
    )
    for hour, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in readings[hour]
            assert (
                sum(v < estimate for v in readings[hour])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(v <= estimate for v in readings[hour])
                >= (quantile - 0.005) * count - 1
            )


def test_point_sample_fills_cell_quotas_and_is_deterministic(spark, tables, tmp_path):
    ids_by_cell = defaultdict(set)
    columns = "feed, floor(lat / 0.005) y, floor(lon / 0.005) x, message_id"
    for row in tables.rows("valid_messages", columns, "lat IS NOT NULL"):
        ids_by_cell[row["feed"], row["y"], row["x"]].add(row["message_id"])
    sampled = collect_sorted_tuples(plans.map_point_sample(spark, tables.data_dir))

    assert len({row[:2] for row in sampled}) == len(sampled)
    sample_sizes = Counter((feed, y, x) for feed, _, y, x, *_ in sampled)
    assert sample_sizes == {
        cell: min(len(ids), 20) for cell, ids in ids_by_cell.items()
    }
    for feed, message_id, y, x, cell_records, _, _ in sampled:
        assert message_id in ids_by_cell[feed, y, x] and cell_records == len(
            ids_by_cell[feed, y, x]
        )
    reordered_dir = copy_with_modified_payloads(
        tables.data_dir, tmp_path, "station_messages"
    )
    assert (
        collect_sorted_tuples(plans.map_point_sample(spark, reordered_dir)) == sampled
    )


def test_point_sample_is_not_biased_towards_early_or_redelivered_messages(
    spark, tmp_path
):
    rows = messages(station_payload(latitude=n % 30) for n in range(6000))
    data_dir = write_tables(tmp_path, station_messages=rows + rows[:3000] * 3)
    sampled = collect_sorted_tuples(plans.map_point_sample(spark, data_dir))
    assert (
        len(sampled) == 600 and 0.4 <= fmean(row[1] <= 3000 for row in sampled) <= 0.6
    )


def test_simplified_lines_are_within_tolerance_with_fewest_vertices(spark, tables):
    records = tables.rows(
        "current_records", "feed, entity_id, line", "metric = 'estado'"
    )
    lines = {
        (r["feed"], r["entity_id"]): [(v["x"], v["y"]) for v in r["line"]]
        for r in records
    }
    actual = collect_sorted_tuples(plans.simplify_lines(spark, tables.data_dir))
    assert [row[:2] for row in actual] == sorted(lines)
    for feed, entity_id, vertex_count, kept_indices in actual:
        line = lines[feed, entity_id]
        assert vertex_count == len(line)
        assert kept_indices[:1] + kept_indices[-1:] == (
            [0, len(line) - 1] if line else []
        )
        assert all(
            a < b and is_shortcut(line, a, b, 5) for a, b in pairwise(kept_indices)
        )
        assert len(kept_indices) == min_vertex_count(line, 5)


def test_rebalancing_plan_is_feasible_and_maximal(spark, tables):
    usable_filter = (
        "status = 'OPEN' AND lat IS NOT NULL AND free_bikes >= 0 AND empty_slots >= 0"
    )
    columns = (
        "entity_id, lat, lon, free_bikes - (free_bikes + empty_slots) // 2 AS surplus"
    )
    stations = tables.rows("current_records", columns, usable_filter)
    locations = {row["entity_id"]: (row["lat"], row["lon"]) for row in stations}
    surplus = {row["entity_id"]: row["surplus"] for row in stations}
    moves = collect_sorted_tuples(
        plans.station_rebalancing_plan(spark, tables.data_dir)
    )

    assert 0 < len(moves) == len({move[:2] for move in moves})
    for source, target, bikes, distance_m in moves:
        assert (
            distance_m
            == approx(
                haversine_distance(locations[source], locations[target]), abs=1e-6
            )
            and distance_m <= 1000
        )
        assert 1 <= bikes <= min(surplus[source], -surplus[target])
        surplus[source] -= bikes
        surplus[target] += bikes
    unmatched = [
        (a, b) for a in surplus for b in surplus if surplus[a] > 0 > surplus[b]
    ]
    assert all(
        haversine_distance(locations[a], locations[b]) > 1000 for a, b in unmatched
    )


def test_trip_flows_are_bounded_by_hourly_deltas(spark, tables):
    columns = (
        "entity_id, date_trunc('hour', event_time), arg_max(free_bikes, event_time)"
    )
    clauses = "status = 'OPEN' AND free_bikes >= 0 GROUP BY ALL"
    closing_counts = tables.mapping("observed_records", columns, clauses)
    deltas = {
        (station_id, hour): bikes - closing_counts[station_id, hour - HOUR]
        for (station_id, hour), bikes in closing_counts.items()
        if (station_id, hour - HOUR) in closing_counts
    }
    location_filter = "feed = 'stations' AND lat IS NOT NULL"
    locations = tables.mapping(
        "current_records", "entity_id, [lat, lon]", location_filter
    )

    flows = collect_sorted_tuples(plans.station_trip_flows(spark, tables.data_dir))
    assert flows
    for hour, origin, destination, bikes, distance_m in flows:
        assert (
            1 <= bikes <= min(-deltas[origin, hour], deltas[destination, hour])
            and distance_m <= 3000
        )
        deltas[origin, hour] += bikes
        deltas[destination, hour] -= bikes
    for (origin, hour), delta in deltas.items():
        if delta < 0 and origin in locations:
            unmatched_destinations = [
                station_id
                for station_id in locations
                if deltas.get((station_id, hour), 0) > 0
            ]
            assert all(
                haversine_distance(locations[origin], locations[station_id]) > 3000
                for station_id in unmatched_destinations
            )


@pytest.mark.parametrize(("reading", "destination"), [("10", "south"), ("40", "north")])
def test_trip_flows_prefer_station_near_busy_counter(
    spark, tmp_path, reading, destination
):
    station_specs = {
        "middle": (39.4710, -2),
        "north": (39.4803, 2),
        "south": (39.4630, 2),
    }
    stations = [
        station_payload(
            id=station_id,
            latitude=lat,
            longitude=-0.3738,
            free_bikes=bikes,
            timestamp=iso(event_time),
        )
        for station_id, (lat, delta) in station_specs.items()
        for event_time, bikes in [(NOON - HOUR, 5), (NOON, 5 + delta)]
    ]
    counters = [
        counter(modified=iso(NOON - hours_ago * HOUR), intensidad=value)
        for hours_ago, value in enumerate([reading, "10", "10"])
    ]
    data_dir = write_tables(
        tmp_path,
        station_messages=messages(stations),
        intensity_messages=messages(counters),
    )
    flows_df = plans.station_trip_flows(spark, data_dir).drop("distance_m")
    assert collect_sorted_tuples(flows_df) == [(NOON, "middle", destination, 2)]
