"""Test time-sliced operators against plain Python loops over each entity's full history."""

import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from streetpulse.operators.asof import asof_join
from streetpulse.operators.sequences import (
    compute_daily_durations,
    runs,
    with_lags,
    with_next,
    with_row_number,
    with_previous,
)
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.settings import ROWS_PER_KEY, SLICE_SECONDS
from tests.support.results import collect_sorted_tuples

EPOCH = datetime(1970, 1, 1)
MINUTE = timedelta(minutes=1)


def generate_history(seed):
    """Generate sorted rows around the epoch for a dense, a sparse and a single-row entity."""
    rng, rows, value = random.Random(seed), [], None
    for entity, size in (("dense", 500), ("once", 1), ("sparse", 25)):
        for minute in sorted(rng.sample(range(-900, 900), size)):
            value = rng.choice([None, 0, 1]) if rng.random() < 0.15 else value
            rows.append((entity, EPOCH + minute * MINUTE, value))
    return rows


def create_events_df(spark, rows):
    utc_rows = [
        (entity, time.replace(tzinfo=UTC), value) for entity, time, value in rows
    ]
    return spark.createDataFrame(
        utc_rows[::-1], "entity_id string, event_time timestamp, value int"
    )


@pytest.fixture(params=[60, 3_600, 10**9], ids=["minute", "hour", "decades"])
def rows(request, configure):
    configure(SLICE_SECONDS, request.param)
    return generate_history(seed=request.param)


def test_previous_next_and_row_number_span_time_slices(spark, rows):
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        padded = [(None, None, None), *group, (None, None, None)]
        for n in range(1, len(padded) - 1):
            expected.append((*padded[n], n, *padded[n - 1][1:], *padded[n + 1][1:]))
    result_df = with_next(
        with_previous(with_row_number(create_events_df(spark, rows), "n"), "value"),
        "value",
    )
    flat_df = result_df.selectExpr(
        "* EXCEPT (previous, next)", "previous.*", "next.*"
    ).toDF(*"abcdefgh")
    assert collect_sorted_tuples(flat_df) == expected


@pytest.mark.parametrize("max_gap", [None, 6 * MINUTE])
def test_runs_span_time_slices(spark, rows, max_gap):
    expected = []
    for entity, time, value in rows:
        run = expected[-1] if expected and expected[-1][0] == entity else None
        if run and run[3] == value and time - run[2] <= (max_gap or timedelta.max):
            run[2], run[4] = time, run[4] + 1
            continue
        if run:
            run[5] = time
        expected.append([entity, time, time, value, 1, None])
    result_df = runs(create_events_df(spark, rows), ["value"], max_gap).select(
        "entity_id", "first_time", "last_time", "value", "observations", "next_time"
    )
    assert collect_sorted_tuples(result_df) == [tuple(run) for run in expected]


def test_daily_durations_split_at_midnight(spark):
    reports = [("a", -60, 1), ("b", -10, 2), ("b", 5, 3)]
    rows = [
        (entity, EPOCH + minutes * MINUTE, value) for entity, minutes, value in reports
    ]
    durations_df = compute_daily_durations(create_events_df(spark, rows), 60 * MINUTE)
    assert collect_sorted_tuples(
        durations_df.selectExpr("value", "string(event_day)", "held_micros / 6e7")
    ) == [
        (1, "1969-12-31", 60),
        (2, "1969-12-31", 10),
        (2, "1970-01-01", 5),
        (3, "1970-01-01", 60),
    ]


def test_lag_operators_distribute_hot_key_across_partitions(spark, configure):
    configure(ROWS_PER_KEY, 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(30_000).selectExpr(
        "'hot' AS entity_id", "timestamp_seconds(id) AS event_time", "id"
    )
    lagged_df = with_lags(
        df, SkewAwareGroups(df, ["entity_id"]), "id", {"earlier": 2, "later": -1}
    )
    results_by_expected_count = {
        29_999: with_previous(df, "id").filter("previous.id = id - 1"),
        29_997: lagged_df.filter("earlier = id - 2 AND later = id + 1"),
    }
    for expected_count, result_df in results_by_expected_count.items():
        sizes = [
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == expected_count and max(sizes) < 10_000


def test_asof_join_distributes_hot_key_and_hour_across_partitions(spark, configure):
    configure(ROWS_PER_KEY, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    events_df = spark.range(3600).selectExpr(
        "'hot' AS key", "timestamp_seconds(id) AS event_time", "id"
    )
    joined_df = asof_join(
        events_df, events_df.filter("id % 1000 = 0"), "key", 60 * MINUTE
    )
    counts_df = (
        joined_df.filter("state.id = id - id % 1000")
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in counts_df.collect()]
    assert sum(sizes) == 3600 and max(sizes) < 1200


@pytest.mark.parametrize("rows_per_key", [3, 1000])
def test_asof_join_matches_latest_state_within_tolerance(
    spark, configure, rows_per_key
):
    configure(ROWS_PER_KEY, rows_per_key)
    events = [(None, EPOCH, 0), *generate_history(1)]
    states = [(None, EPOCH, 1), *generate_history(2)]
    expected = []
    for entity, time, _ in events:
        state_times = [
            t for state_entity, t, _ in states if entity and state_entity == entity
        ]
        candidate_times = [t for t in state_times if time - 20 * MINUTE <= t <= time]
        expected.append((entity, time, max(candidate_times, default=None)))
    joined_df = asof_join(
        create_events_df(spark, events),
        create_events_df(spark, states),
        "entity_id",
        20 * MINUTE,
    )
    result_df = joined_df.selectExpr(
        "entity_id", "event_time", "state.event_time AS state_time"
    )
    assert collect_sorted_tuples(result_df) == expected
