"""Bike and scooter counters: one reading per message.

Readings have no documented unit and a few counters send running totals, so reports compare
and average readings but never present their sum as a traffic flow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get

from streetpulse.feeds.base import BAD_GEOMETRY, BAD_NUMBER, Conversion, MapFeed
from streetpulse.functions.numbers import parse_decimal, is_finite
from streetpulse.functions.points import geo_point
from streetpulse.functions.times import parse_timestamp
from streetpulse.functions.utm import is_grid_point, with_lat_lon_from_utm


def _build_conversions() -> list[Conversion]:
    # The source swaps the axes: ycoord is the easting.
    point = array(parse_decimal(col("body.ycoord")), parse_decimal(col("body.xcoord")))
    return [
        Conversion("point", point, BAD_GEOMETRY, is_grid_point),
        Conversion(
            "intensidad", parse_decimal(col("body.intensidad")), BAD_NUMBER, is_finite
        ),
    ]


def _with_lat_lon(records: DataFrame) -> DataFrame:
    return with_lat_lon_from_utm(records, col("point"))


def _documents(valid: DataFrame, keep: Sequence[str]) -> DataFrame:
    return _with_lat_lon(valid).select(
        *keep,
        col("body.modified").alias("timestamp"),
        "intensidad",
        "body.punto_medida",
        "body.angulo",
        get("point", 0).alias("ycoord"),
        get("point", 1).alias("xcoord"),
        "body.uri",
        geo_point(col("lat"), col("lon")).alias("location"),
        "lat",
        "lon",
    )


def _fields() -> dict[str, Column]:
    return {
        "entity_id": col("body.punto_medida"),
        "event_time": parse_timestamp(col("body.modified")),
    }


INTENSITY = MapFeed(
    name="intensity",
    index="medidatrafico",
    table="intensity_messages",
    schema="""
        modified string, intensidad string, punto_medida string, angulo string,
        ycoord string, xcoord string, uri string
    """,
    conversions=_build_conversions,
    transform=_documents,
    response_path=(),
    id_path=("punto_medida",),
    timed=True,
    metric="intensidad",
    fields=_fields,
    locate=_with_lat_lon,
)
