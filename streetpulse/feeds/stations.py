"""Bike-share stations: one station's availability per message, with coordinates in degrees."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from streetpulse.feeds.base import MapFeed
from streetpulse.functions.points import geo_point
from streetpulse.functions.times import parse_timestamp

# SQL predicates for station records: open, open with a valid bike count, and open with no bikes.
IS_OPEN = "status = 'OPEN'"
HAS_VALID_COUNT = f"{IS_OPEN} AND free_bikes >= 0"
IS_EMPTY = f"{IS_OPEN} AND free_bikes = 0"

_TOP_LEVEL_FIELDS = ("empty_slots", "free_bikes", "name", "latitude", "longitude")
_EXTRA_FIELDS = ("address", "banking", "bonus", "status")


def _documents(valid: DataFrame, keep: Sequence[str]) -> DataFrame:
    return valid.select(
        *keep,
        "body.empty_slots",
        "body.free_bikes",
        "body.id",
        "body.name",
        "body.timestamp",
        "body.latitude",
        "body.longitude",
        "body.extra.*",
        geo_point(col("body.latitude"), col("body.longitude")).alias("location"),
    )


def _fields() -> dict[str, Column]:
    return {
        "entity_id": col("body.id"),
        "event_time": parse_timestamp(col("body.timestamp")),
        **{name: col(f"body.{name}") for name in _TOP_LEVEL_FIELDS},
        **{name: col(f"body.extra.{name}") for name in _EXTRA_FIELDS},
    }


def _with_lat_lon(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "*",
        "nvl2(longitude, latitude, NULL) AS lat",
        "nvl2(latitude, longitude, NULL) AS lon",
    )


STATIONS = MapFeed(
    name="stations",
    index="stations",
    table="station_messages",
    schema="""
        empty_slots bigint, free_bikes bigint, id string, name string, timestamp string,
        latitude double, longitude double,
        extra struct<address: string, banking: boolean, bonus: boolean, status: string, uid: bigint>
    """,
    transform=_documents,
    response_path=("network", "stations"),
    id_path=("id",),
    timed=True,
    metric="free_bikes",
    fields=_fields,
    locate=_with_lat_lon,
)
