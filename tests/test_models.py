"""Tests for the ML jobs: holdout accuracy, absence of data leakage and determinism."""

from collections import defaultdict
from datetime import UTC, datetime
from itertools import pairwise
from statistics import fmean, median

import numpy as np
import pytest
from pytest import approx

from streetpulse import plans
from streetpulse.functions.times import HOUR
from tests.support.messages import (
    iso,
    messages,
    copy_with_modified_payloads,
    station_payload,
    traffic_payload,
    write_tables,
)
from tests.support.results import (
    SqlTables,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    drop_columns,
)
from tests.support.rhythms import write_periodic_tables

LAST_DAY = datetime(2024, 10, 28)


@pytest.fixture(scope="module", params=["sample", "rhythmic"])
def tables(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample")
    return SqlTables(write_periodic_tables(tmp_path_factory.mktemp("rhythmic")))


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)


def is_holdout(timestamp):
    return (timestamp - datetime(1970, 1, 1)) // HOUR % 31 < 5


def absolute_errors(rows, prediction_col, label_col):
    return [abs(row[prediction_col] - row[label_col]) for row in rows]


def test_bike_forecast_beats_persistence_baseline_without_leakage(
    spark, tables, tmp_path
):
    columns = "entity_id, date_trunc('hour', event_time), avg(free_bikes)"
    clauses = "status = 'OPEN' AND free_bikes >= 0 GROUP BY ALL"
    hourly_means = tables.mapping("observed_records", columns, clauses)
    expected = [
        {
            "id": station_id,
            "hour_start": hour,
            "actual": mean_bikes,
            "baseline": hourly_means[station_id, hour - 4 * HOUR],
        }
        for (station_id, hour), mean_bikes in hourly_means.items()
        if hour.date() == LAST_DAY.date()
        and (station_id, hour - 4 * HOUR) in hourly_means
    ]
    rows = collect_dicts(plans.station_bikes_forecast(spark, tables.data_dir))
    assert_same_rows(drop_columns(rows, "predicted"), expected)
    assert all(0 <= row["predicted"] < 1000 for row in rows)
    model_errors, baseline_errors = (
        absolute_errors(rows, column, "actual") for column in ("predicted", "baseline")
    )
    assert len(rows) >= 500 and fmean(model_errors) <= 0.7 * fmean(baseline_errors)

    def add_bikes_from_noon(payload):
        if parse_utc_timestamp(payload["timestamp"]) >= LAST_DAY + 12 * HOUR:
            payload["free_bikes"] += 30

    def select_before_4pm(forecasts):
        return drop_columns(
            (row for row in forecasts if row["hour_start"].hour < 16), "actual"
        )

    modified_dir = copy_with_modified_payloads(
        tables.data_dir, tmp_path, "station_messages", add_bikes_from_noon
    )
    rerun_rows = collect_dicts(plans.station_bikes_forecast(spark, modified_dir))
    original_keys = {(row["id"], row["hour_start"]) for row in rows}
    matched_rows = [
        row for row in rerun_rows if (row["id"], row["hour_start"]) in original_keys
    ]
    assert_same_rows(select_before_4pm(matched_rows), select_before_4pm(rows))


def test_bike_forecast_is_accurate_for_very_large_station(spark, tmp_path):
    def get_bike_count(size, hour):
        return 10**9 if (size, hour) == (20, -30) else size + abs(hour % 24 - 12)

    payloads = [
        station_payload(
            id=str(size),
            timestamp=iso(LAST_DAY + hour * HOUR),
            free_bikes=get_bike_count(size, hour),
        )
        for size in (*range(10, 30), 1_200)
        for hour in range(-72, 24)
    ]
    data_dir = write_tables(tmp_path, station_messages=messages(payloads, LAST_DAY))
    rows = collect_dicts(
        plans.station_bikes_forecast(spark, data_dir).filter("id = '1200'")
    )
    assert len(rows) == 24 and max(absolute_errors(rows, "predicted", "actual")) < 7


def test_congestion_forecast_beats_base_rate_without_leakage(spark, tables, tmp_path):
    labels = tables.mapping("segment_hours", "idtramo, hour_start, congestion > 0")
    base_rate = fmean(
        congested for (_, hour), congested in labels.items() if hour < LAST_DAY
    )
    expected = [
        {
            "idtramo": segment_id,
            "hour_start": hour,
            "congested": congested,
            "baseline": base_rate,
        }
        for (segment_id, hour), congested in labels.items()
        if hour.date() == LAST_DAY.date() and (segment_id, hour - HOUR) in labels
    ]
    rows = collect_dicts(plans.congestion_forecast(spark, tables.data_dir))
    assert_same_rows(drop_columns(rows, "probability"), expected)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    model_errors, baseline_errors = (
        absolute_errors(rows, column, "congested")
        for column in ("probability", "baseline")
    )
    assert len(rows) >= 500 and fmean(np.square(model_errors)) <= 0.75 * fmean(
        np.square(baseline_errors)
    )

    def set_congested_from_noon(payload):
        if (
            parse_utc_timestamp(payload["modified"]) >= LAST_DAY + 12 * HOUR
            and payload["estado"] == "0"
        ):
            payload["estado"] = "2"

    def select_through_noon(forecasts):
        return drop_columns(
            (row for row in forecasts if row["hour_start"].hour <= 12), "congested"
        )

    modified_dir = copy_with_modified_payloads(
        tables.data_dir, tmp_path, "traffic_messages", set_congested_from_noon
    )
    rerun_rows = collect_dicts(plans.congestion_forecast(spark, modified_dir))
    assert_same_rows(select_through_noon(rerun_rows), select_through_noon(rows))


def test_forecasts_fall_back_to_baseline_on_first_day(spark, tmp_path):
    timestamps = [iso(LAST_DAY + n * HOUR) for n in range(5)]
    data_dir = write_tables(
        tmp_path,
        station_messages=messages(
            (station_payload(timestamp=ts) for ts in timestamps), LAST_DAY
        ),
        traffic_messages=messages(
            (traffic_payload(modified=ts) for ts in timestamps[:2]), LAST_DAY
        ),
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(plans.station_bikes_forecast(spark, data_dir))
    ] == [(6, 6, 6)]
    assert [
        row[2:]
        for row in collect_sorted_tuples(plans.congestion_forecast(spark, data_dir))
    ] == [(True, 0, 0)]


def test_gap_fill_beats_forward_fill_without_holdout_leakage(spark, tables, tmp_path):
    readings_by_counter = defaultdict(dict)
    date_filter = "hour_start >= '2024-10-25' AND hour_start < '2024-10-29'"
    for (counter_id, hour), value in tables.mapping(
        "counter_hours", "*", date_filter
    ).items():
        readings_by_counter[counter_id][hour] = value
    expected = [
        {
            "punto_medida": counter_id,
            "hour_start": hour,
            "actual": readings.get(hour),
            "baseline": readings[start],
        }
        for counter_id, readings in readings_by_counter.items()
        for start, end in pairwise(
            sorted(hour for hour in readings if not is_holdout(hour))
        )
        for hour in (start + n * HOUR for n in range(1, (end - start) // HOUR))
    ]
    rows = collect_dicts(plans.counter_gap_fill(spark, tables.data_dir))
    assert_same_rows(drop_columns(rows, "estimate"), expected)
    assert all(row["estimate"] >= 0 for row in rows)
    holdout_rows = [row for row in rows if row["actual"] is not None]
    model_errors, baseline_errors = (
        absolute_errors(holdout_rows, column, "actual")
        for column in ("estimate", "baseline")
    )
    assert len(holdout_rows) >= 200 and median(model_errors) <= 0.65 * median(
        baseline_errors
    )

    def inflate_holdout_reading(payload):
        if (
            is_holdout(parse_utc_timestamp(payload["modified"]))
            and str(payload["intensidad"]).isdigit()
        ):
            payload["intensidad"] = "5000"

    modified_dir = copy_with_modified_payloads(
        tables.data_dir, tmp_path, "intensity_messages", inflate_holdout_reading
    )
    rerun_rows = collect_dicts(plans.counter_gap_fill(spark, modified_dir))
    assert_same_rows(drop_columns(rerun_rows, "actual"), drop_columns(rows, "actual"))


def test_usage_clusters_are_compact_and_deterministic(spark, tables, tmp_path):
    hourly_profiles = defaultdict(list)
    means = tables.mapping(
        "station_fills", "id, local_hour, avg(fill)", "true GROUP BY ALL"
    )
    for (station_id, _), fill_ratio in sorted(means.items()):
        hourly_profiles[station_id].append(fill_ratio)
    actual = collect_sorted_tuples(plans.station_usage_clusters(spark, tables.data_dir))
    assert {station_id: profile for station_id, profile, _ in actual} == {
        station_id: approx(profile)
        for station_id, profile in hourly_profiles.items()
        if len(profile) == 24
    }

    profiles = np.array([row[1] for row in actual])
    labels = np.array([row[2] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = np.square(profiles - profiles.mean(axis=0)).sum()
    assert np.square(profiles - centroids[labels]).sum() <= 0.35 * total_sum_of_squares

    reordered_dir = copy_with_modified_payloads(
        tables.data_dir, tmp_path, "station_messages"
    )
    rerun_rows = collect_sorted_tuples(
        plans.station_usage_clusters(spark, reordered_dir)
    )
    assert [row[2] for row in rerun_rows] == list(labels)


@pytest.mark.parametrize("bikes", [[3], [3] * 5, [1] * 40 + [2, 3, 4]])
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, bikes):
    payloads = [
        station_payload(
            id=str(station_id), timestamp=iso(LAST_DAY + hour * HOUR), free_bikes=count
        )
        for station_id, count in enumerate(bikes)
        for hour in range(24)
    ]
    data_dir = write_tables(tmp_path, station_messages=messages(payloads))
    labels = {
        row.cluster_no
        for row in plans.station_usage_clusters(spark, data_dir).collect()
    }
    assert len(labels) == len(set(bikes))
