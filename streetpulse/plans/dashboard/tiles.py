"""GeoJSON tile export of the current map state, keyed by zoom and tile coordinates for web maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, from_json, inline, lit

from streetpulse.feeds import FEEDS, LANES, TRAFFIC, MapFeed
from streetpulse.feeds.traffic import with_line
from streetpulse.functions.utm import line_to_lon_lat
from streetpulse.operators.edges import explode_edges, with_squares
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.operators.unions import parallel_union
from streetpulse.sinks.versioned_table import refresh_table
from streetpulse.sources.history import current
from streetpulse.workspace import materialise

_TILE_KEY = ["zoom", "tile_x", "tile_y"]
_RECORD_KEY = ["feed", "message_id"]

_IS_DRAWABLE = (
    "size(vertices) > 0 AND forall(vertices, v -> abs(v[0]) < 180 AND abs(v[1]) < 85)"
)

# Project to Web Mercator, normalised to the unit square. A single vertex becomes a zero-length edge.
_NORMALISED_VERTICES_EXPR = """
    transform(if(size(vertices) = 1, vertices || vertices, vertices),
              v -> array((v[0] + 180) / 360, (1 - asinh(tan(radians(v[1]))) / pi()) / 2))
"""
_GEOJSON_FEATURE_EXPR = """
    concat(
        '{"type":"Feature","geometry":',
        if(size(vertices) = 1, to_json(struct('Point' AS type, vertices[0] AS coordinates)),
                               to_json(struct('LineString' AS type, vertices AS coordinates))),
        ',"properties":',
        to_json(struct(feed, entity_id, message_id, metric, value),
                map('ignoreNullFields', 'false')),
        '}')
"""
_FEATURE_COLLECTION_EXPR = """
    concat('{"type":"FeatureCollection","features":[',
           array_join(sort_array(collect_list(feature)), ','), ']}')
"""
_FEATURE_COLLECTION_SCHEMA = """
    features array<struct<
        geometry: struct<type: string, coordinates: array<string>>,
        properties: struct<feed: string, message_id: bigint, value: double>>>
"""


def map_tile_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zooms: Sequence[int] = range(12, 17),
) -> DataFrame:
    """Write current points and lines as Web Mercator tiles and return each tile's features.

    The ``map_tiles`` table is overwritten atomically. It holds one FeatureCollection per ``zoom``,
    ``tile_x`` and ``tile_y``, and lines appear unclipped in every tile they intersect. Tiles that
    exceed the per-key row limit are split into multiple collections, numbered by ``shard``.
    """
    geometries = materialise(
        parallel_union(
            spark, FEEDS, lambda feed: _read_geometries(spark, data_dir, feed)
        )
    )
    valid_geometries = geometries.filter(_IS_DRAWABLE)
    record_tiles = materialise(_find_intersecting_tiles(valid_geometries, zooms))
    features = valid_geometries.selectExpr(
        *_RECORD_KEY, f"{_GEOJSON_FEATURE_EXPR} AS feature"
    )
    sharded_features = (
        SkewAwareGroups(record_tiles, _TILE_KEY)
        .with_shard(record_tiles)
        .join(features, _RECORD_KEY)
    )
    tiles = sharded_features.groupBy(*_TILE_KEY, "shard").agg(
        expr(f"{_FEATURE_COLLECTION_EXPR} AS geojson")
    )
    stored_tiles = refresh_table(
        tiles, output_dir, "map_tiles", divided_by="zoom"
    ).read()
    parsed_features = stored_tiles.select(
        *_TILE_KEY, inline(from_json("geojson", _FEATURE_COLLECTION_SCHEMA)["features"])
    )
    vertex_count_expr = (
        "if(geometry.type = 'Point', 1, size(geometry.coordinates)) AS vertices"
    )
    return parsed_features.selectExpr(*_TILE_KEY, "properties.*", vertex_count_expr)


def _read_geometries(spark: SparkSession, data_dir: str, feed: MapFeed) -> DataFrame:
    """Read a feed's current records with ``vertices`` as longitude/latitude pairs."""
    records = current(spark, data_dir, feed)
    if feed in (TRAFFIC, LANES):
        lines = with_line(records) if feed is TRAFFIC else records
        geometries = lines.withColumn("vertices", line_to_lon_lat("line"))
    else:
        geometries = feed.locate(records).selectExpr(
            "*", "array(array(lon, lat)) AS vertices"
        )
    return geometries.select(*_RECORD_KEY, "entity_id", "metric", "value", "vertices")


def _find_intersecting_tiles(geometries: DataFrame, zooms: Sequence[int]) -> DataFrame:
    edges = explode_edges(
        geometries.selectExpr(*_RECORD_KEY, f"{_NORMALISED_VERTICES_EXPR} AS line")
    )
    edges_with_zoom = edges.withColumn("zoom", explode(lit(list(zooms))))
    scaled_edge = array(*(col("edge")[i] * F.pow(2, "zoom") for i in range(4)))
    edge_tiles = with_squares(
        edges_with_zoom.withColumn("edge", scaled_edge), "edge", 1
    )
    return edge_tiles.selectExpr(
        *_RECORD_KEY, "zoom", "square_x AS tile_x", "square_y AS tile_y"
    ).distinct()
