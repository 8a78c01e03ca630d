"""Tests for the reprojection, geohash and time functions."""

import math
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, posexplode

from streetpulse.functions import times
from streetpulse.functions.points import geohash_cell, encode_geohash
from streetpulse.functions.utm import UtmZone, line_to_lon_lat, with_lat_lon_from_utm
from tests.support.geometry import to_utm
from tests.support.results import collect_dicts, collect_sorted_tuples


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    number=st.sampled_from([1, 18, 30, 33, 60]),
    northern=st.booleans(),
    offsets=st.lists(
        st.tuples(st.floats(0, 80), st.floats(-3.5, 3.5)), min_size=20, max_size=40
    ),
)
def test_points_and_lines_round_trip_through_reference_projection(
    spark, number, northern, offsets
):
    zone = UtmZone(number, northern)
    line = [
        to_utm(
            lat if northern else -lat,
            zone.central_meridian + lon_offset,
            number,
            northern,
        )
        for lat, lon_offset in offsets
    ]
    vertices_df = spark.createDataFrame([(line,)], "line array<array<double>>").select(
        line_to_lon_lat("line", zone).alias("converted"), posexplode("line")
    )
    for row in with_lat_lon_from_utm(vertices_df, col("col"), zone).collect():
        assert -180 <= row.lon <= 180
        assert math.dist(to_utm(row.lat, row.lon, number, northern), row.col) < 0.002
        assert row.converted[row.pos] == pytest.approx([row.lon, row.lat], abs=1e-12)


def test_reprojection_handles_zone_origin_and_null_point(spark):
    points_df = spark.createDataFrame(
        [([500_000.0, 0.0],), (None,)], "point array<double>"
    )
    result_df = with_lat_lon_from_utm(points_df, col("point")).drop("point")
    assert collect_sorted_tuples(result_df) == [(None, None), (0.0, -3.0)]


def test_utm_zone_rejects_invalid_number():
    with pytest.raises(ValueError, match="1 to 60"):
        UtmZone(61)


def test_geohash_assigns_boundary_points_to_north_east_cell(spark):
    expected = {
        (57.64911, 10.40744): "u4pruyd",
        (0.0, 0.0): "s000000",
        (-1e-20, -1e-20): "7zzzzzz",
        (-90.0, -180.0): "0000000",
        (90.0, 180.0): "zzzzzzz",
    }
    cell_row, cell_column = geohash_cell(col("lat"), col("lon"), 7)
    cells_df = spark.createDataFrame(
        list(expected), "lat double, lon double"
    ).withColumns({"r": cell_row, "c": cell_column})
    result_df = cells_df.select(
        "lat", "lon", encode_geohash("r", "c", 7).alias("geohash")
    )
    assert {
        (lat, lon): geohash for lat, lon, geohash in result_df.collect()
    } == expected


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    expected = {
        "2024-10-27T02:30:00+02:00": datetime(2024, 10, 27, 0, 30),
        "2024-10-27T02:30:00.000001-00:30": datetime(2024, 10, 27, 3, 0, 0, 1),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    }
    incomplete = ["", "2024-10-27", "2024-10-27T02:30:00", "2024-10-27T02:30Z"]
    incomplete += ["2024-10-27 02:30:00Z"]
    extra_chars = [
        "2024-10-27T02:30:00.1234567Z",
        "2024-10-27T02:30:00Z\n",
        " 2024-10-27T02:30:00Z",
    ]
    out_of_range = [
        "2023-02-29T00:00:00Z",
        "2024-10-27T24:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    expected |= dict.fromkeys(incomplete + extra_chars + out_of_range)
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            collect_sorted_tuples(
                input_df.select("text", times.parse_timestamp(col("text")))
            )
        )
        == expected
    )


def test_time_functions_ignore_session_time_zone(spark):
    starts = [
        datetime(2024, 3, 30, 22),
        datetime(2024, 10, 26, 21),
        datetime(1969, 12, 31, 21),
    ]
    offsets = [timedelta(minutes=25 * n) for n in range(14)]
    timestamps = [
        start.replace(tzinfo=UTC) + offset for start in starts for offset in offsets
    ]
    result_df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "at timestamp"
    ).select(
        "at",
        times.truncate_timestamp("at", times.HOUR).alias("hour"),
        times.utc_day("at").alias("day"),
        times.local_day("at").alias("local_day"),
        times.local_hour("at").alias("local_hour"),
        times.local_weekday("at").alias("weekday"),
    )
    for row in collect_dicts(result_df):
        utc_time = row["at"]
        local_time = utc_time.replace(tzinfo=UTC).astimezone(ZoneInfo("Europe/Madrid"))
        utc_values = (
            utc_time,
            utc_time.replace(minute=0),
            date(utc_time.year, utc_time.month, utc_time.day),
        )
        assert tuple(row.values()) == (
            *utc_values,
            local_time.date(),
            local_time.hour,
            local_time.isoweekday(),
        )


@pytest.mark.parametrize(
    "width", [timedelta(0), timedelta(seconds=-1), timedelta(seconds=1.5)]
)
def test_period_index_rejects_invalid_width(spark, width):
    with pytest.raises(ValueError, match="whole number of seconds"):
        times.period_index("at", width)
