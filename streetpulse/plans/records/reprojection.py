"""Reprojection of feed geometry from UTM to latitude and longitude."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from streetpulse.feeds import INTENSITY, LANES, PARKING, TRAFFIC
from streetpulse.feeds.traffic import with_line
from streetpulse.functions.utm import FEED_ZONE, UtmZone, with_lat_lon_from_utm
from streetpulse.operators.unions import union_all
from streetpulse.sources.history import records


def reproject_points(
    spark: SparkSession,
    data_dir: str,
    *,
    zones: Sequence[UtmZone] = (FEED_ZONE, UtmZone(33, northern=False)),
) -> DataFrame:
    """Reproject every rack and counter message's point to lat/lon, once for each of ``zones``."""
    points = union_all(
        records(spark, data_dir, feed).selectExpr(
            "feed", "message_id", "point[0] AS easting", "point[1] AS northing"
        )
        for feed in (PARKING, INTENSITY)
    ).distinct()
    zone_columns = [f"in_zone_{index}" for index in range(len(zones))]
    for name, zone in zip(zone_columns, zones):
        points = with_lat_lon_from_utm(
            points, array("easting", "northing"), zone
        ).selectExpr(
            "* EXCEPT (lat, lon)",
            f"""struct({zone.number} AS zone, {zone.northern} AS northern,
                       easting, northing, lat, lon) AS {name}""",
        )
    return points.select("feed", "message_id", inline(array(*zone_columns)))


def reproject_lines(
    spark: SparkSession, data_dir: str, *, zone: UtmZone = FEED_ZONE
) -> DataFrame:
    """Reproject every road and lane message's vertices to lat/lon, indexed from 0 per line."""
    feed_dfs = (
        with_line(records(spark, data_dir, TRAFFIC)),
        records(spark, data_dir, LANES),
    )
    deliveries = union_all(df.select("feed", "message_id", "line") for df in feed_dfs)
    lines = deliveries.dropDuplicates(["message_id", "feed"])
    vertices = lines.selectExpr(
        "feed", "message_id", "posexplode(line) AS (vertex_no, vertex)"
    )
    return with_lat_lon_from_utm(vertices, col("vertex"), zone).select(
        "feed", "message_id", "vertex_no", "lon", "lat"
    )
