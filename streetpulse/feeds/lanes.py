"""Bike lanes: one segment per message, as a GeoJSON line feature, published daily.

Lanes have no id or timestamp. Each is identified by its geometry, and its document uses the
ingestion time as its timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get

from streetpulse.feeds.base import BAD_GEOMETRY, BAD_STATUS, Conversion, MapFeed
from streetpulse.functions.lines import is_grid_line, line_fingerprint, to_linestring
from streetpulse.functions.numbers import parse_status_code
from streetpulse.functions.times import format_utc
from streetpulse.functions.utm import line_to_lon_lat, with_lat_lon_from_utm


def _build_conversions() -> list[Conversion]:
    return [
        Conversion(
            "line", col("body.geometry.coordinates"), BAD_GEOMETRY, is_grid_line
        ),
        Conversion(
            "estado", parse_status_code(col("body.properties.estado")), BAD_STATUS
        ),
    ]


def _documents(valid: DataFrame, keep: Sequence[str]) -> DataFrame:
    vertices = col("vertices")
    return valid.withColumn("vertices", line_to_lon_lat("line")).select(
        *keep,
        format_utc("ingested_at").alias("timestamp"),
        "estado",
        col("body.geometry").withField("coordinates", vertices).alias("geometry"),
        "body.geometry.type",
        to_linestring(vertices).alias("coordinates"),
    )


def _fields() -> dict[str, Column]:
    return {
        "entity_id": line_fingerprint(col("line")),
        "event_time": col("publish_time"),
        "raw_estado": col("body.properties.estado"),
    }


LANES = MapFeed(
    name="lanes",
    index="carrilbici",
    table="lane_messages",
    schema="""
        properties struct<estado: string>,
        geometry struct<type: string, coordinates: array<array<double>>>
    """,
    conversions=_build_conversions,
    transform=_documents,
    response_path=("features",),
    id_path=None,
    timed=False,
    metric="estado",
    fields=_fields,
    locate=lambda records: with_lat_lon_from_utm(records, get("line", 0)),
)
