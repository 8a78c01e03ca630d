"""Column expressions for polylines: arrays of ``[easting, northing]`` vertices in UTM metres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    element_at,
    expr,
    forall,
    from_json,
    lit,
    md5,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, DoubleType

from streetpulse.functions.evaluation import let
from streetpulse.functions.numbers import to_millimetres
from streetpulse.functions.strict_json import parse_number_array
from streetpulse.functions.utm import is_grid_point

LINE_TYPE = ArrayType(ArrayType(DoubleType()))

# The common polyline format. The digit counts alone keep each coordinate within grid bounds.
_PLAIN_VERTEX = r"\[[1-9]\d{5}(?:\.\d++)?+,[1-9]\d{6}(?:\.\d++)?+\]"
_PLAIN_POLYLINE = rf"\A\[{_PLAIN_VERTEX}(?:,{_PLAIN_VERTEX})*+\]\z"


def is_grid_line(vertices: Column) -> Column:
    """Check whether all ``vertices`` are valid grid points. True for an empty array."""
    return forall(vertices, is_grid_point)


def is_polyline(text: Column) -> Column:
    """Check whether ``text`` encodes a non-empty array of grid points, such as ``[[e,n],[e,n]]``.

    Most reports never use the geometry, so the common format is matched by regex without parsing.
    """
    vertices = parse_number_array(text, LINE_TYPE)
    is_valid_line = let(
        vertices, lambda line: (array_size(line) > 0) & is_grid_line(line)
    )
    return text.rlike(_PLAIN_POLYLINE) | is_valid_line


def parse_polyline(text: Column) -> Column:
    """Parse the vertices from a string that satisfies ``is_polyline``."""
    return coalesce(from_json(text, LINE_TYPE), parse_number_array(text, LINE_TYPE))


def to_linestring(vertices: Column) -> Column:
    """Wrap ``vertices`` in the linestring struct expected by a geospatial index."""
    return struct(lit("linestring").alias("type"), vertices.alias("coordinates"))


def vertex_key(vertex: Column) -> Column:
    """Format a vertex as ``e,n`` in whole millimetres, so coincident vertices share a key."""
    return concat_ws(",", to_millimetres(vertex[0]), to_millimetres(vertex[1]))


def endpoint_keys(line_col: str) -> tuple[Column, Column]:
    """Return the first and last vertex keys of the non-empty polyline in ``line_col``."""
    return vertex_key(element_at(line_col, 1)), vertex_key(element_at(line_col, -1))


def line_fingerprint(line: Column) -> Column:
    """Return the MD5 of the ``;``-joined vertex keys. Sensitive to direction, not formatting."""
    return md5(concat_ws(";", transform(line, vertex_key)))


def line_length(line_col: str) -> Column:
    """Return the polyline's length in metres, or 0 if it has fewer than two vertices."""
    segment_length = f"if(i = 0, 0D, hypot(v[0] - {line_col}[i - 1][0], v[1] - {line_col}[i - 1][1]))"
    return expr(
        f"aggregate(transform({line_col}, (v, i) -> {segment_length}), 0D, (total, m) -> total + m)"
    )
