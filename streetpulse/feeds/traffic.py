"""Road congestion: the status of one road segment per message."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, get, lit, try_element_at

from streetpulse.feeds.base import BAD_GEOMETRY, BAD_STATUS, Conversion, MapFeed
from streetpulse.functions.lines import is_polyline, to_linestring, parse_polyline
from streetpulse.functions.numbers import parse_status_code
from streetpulse.functions.times import parse_timestamp
from streetpulse.functions.utm import line_to_lon_lat, with_lat_lon_from_utm

# Segment status codes and their labels in the map legend.
FREE, DENSE, CONGESTED, CLOSED = 0, 1, 2, 3
STATUS_LABELS = {
    FREE: "fluido",
    DENSE: "denso",
    CONGESTED: "congestionado",
    CLOSED: "cortado",
}

IS_CONGESTED = f"estado = {CONGESTED}"


def status_label(code: Column) -> Column:
    """Return the label for a status code, or null if the code is unknown."""
    entries = (lit(part) for entry in STATUS_LABELS.items() for part in entry)
    return try_element_at(create_map(*entries).cast("map<bigint,string>"), code)


def with_line(records: DataFrame) -> DataFrame:
    """Replace ``coordinates`` with parsed ``line`` vertices. Best called after reducing rows."""
    return records.withColumn("line", _parse_line()).drop("coordinates")


@cache
def _parse_line() -> Column:
    return parse_polyline(col("coordinates"))


def _build_conversions() -> list[Conversion]:
    return [
        Conversion("coordinates", col("body.coordinates"), BAD_GEOMETRY, is_polyline),
        Conversion("estado", parse_status_code(col("body.estado")), BAD_STATUS),
    ]


def _documents(valid: DataFrame, keep: Sequence[str]) -> DataFrame:
    return with_line(valid).select(
        *keep,
        "body.idtramo",
        "body.denominacion",
        "body.modified",
        "estado",
        to_linestring(line_to_lon_lat("line")).alias("location"),
        "body.uri",
    )


def _fields() -> dict[str, Column]:
    return {
        "entity_id": col("body.idtramo"),
        "event_time": parse_timestamp(col("body.modified")),
        "denominacion": col("body.denominacion"),
        "raw_estado": col("body.estado"),
    }


TRAFFIC = MapFeed(
    name="traffic",
    index="estadotrafico",
    table="traffic_messages",
    schema="""
        idtramo string, denominacion string, modified string, estado string,
        coordinates string, uri string
    """,
    conversions=_build_conversions,
    transform=_documents,
    response_path=(),
    id_path=("idtramo",),
    timed=True,
    metric="estado",
    fields=_fields,
    locate=lambda records: with_lat_lon_from_utm(with_line(records), get("line", 0)),
)
