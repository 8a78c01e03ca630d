"""Public bike parking: one rack per message, as a GeoJSON point feature, published daily."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from streetpulse.feeds.base import BAD_GEOMETRY, BAD_NUMBER, Conversion, MapFeed
from streetpulse.functions.numbers import parse_decimal, is_finite
from streetpulse.functions.points import geo_point
from streetpulse.functions.utm import is_grid_point, with_lat_lon_from_utm


def _build_conversions() -> list[Conversion]:
    return [
        Conversion(
            "point", col("body.geometry.coordinates"), BAD_GEOMETRY, is_grid_point
        ),
        Conversion(
            "plazas",
            parse_decimal(col("body.properties.plazas")),
            BAD_NUMBER,
            is_finite,
        ),
    ]


def _with_lat_lon(records: DataFrame) -> DataFrame:
    return with_lat_lon_from_utm(records, col("point"))


def _documents(valid: DataFrame, keep: Sequence[str]) -> DataFrame:
    return _with_lat_lon(valid).select(
        *keep,
        "body.type",
        "plazas",
        "body.properties.tipo",
        "body.properties.id",
        col("body.geometry.type").alias("geotype"),
        col("point").alias("coordinates"),
        geo_point(col("lat"), col("lon")).alias("location"),
        "lat",
        "lon",
    )


def _fields() -> dict[str, Column]:
    return {
        "entity_id": col("body.properties.id"),
        "event_time": lit(None).cast("timestamp"),
        "tipo": col("body.properties.tipo"),
    }


PARKING = MapFeed(
    name="parking",
    index="estacionbici",
    table="parking_messages",
    schema="""
        type string,
        properties struct<plazas: string, tipo: string, id: string>,
        geometry struct<type: string, coordinates: array<double>>
    """,
    conversions=_build_conversions,
    transform=_documents,
    response_path=("features",),
    id_path=("properties", "id"),
    timed=False,
    metric="plazas",
    fields=_fields,
    locate=_with_lat_lon,
)
