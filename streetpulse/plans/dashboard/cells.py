"""Spatial aggregates by cell and area, so that dashboard panels avoid scanning every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnull,
    lit,
    try_sum,
    when,
    xxhash64,
)

from streetpulse.feeds import PARKING, STATIONS
from streetpulse.functions.points import (
    MAP_CELL_DEGREES,
    geohash_cell,
    encode_geohash,
    map_cell,
)
from streetpulse.operators.polygons import OutlineGrid, filter_valid_areas
from streetpulse.operators.ranking import top_n_per_group
from streetpulse.sinks.versioned_table import refresh_table
from streetpulse.sources.history import current, read_map_records
from streetpulse.sources.tables import read_map_areas
from streetpulse.workspace import materialise


def grid_rollup(
    spark: SparkSession, data_dir: str, *, cell_degrees: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Aggregate the current state of each feed by map cell.

    Status is categorical, so it is part of the grouping key. Parking spaces and bikes are summed.
    Counter readings have no known unit and are only averaged.
    """
    geolocated = read_map_records(spark, data_dir, current).filter("lat IS NOT NULL")
    by_cell = geolocated.withColumns(map_cell(cell_degrees)).groupBy(
        "feed", "cell_y", "cell_x", "estado"
    )
    is_additive = col("feed").isin(PARKING.name, STATIONS.name)
    return by_cell.agg(
        count("*").alias("entities"),
        F.sum(when(is_additive, col("value"))).alias("total_value"),
        avg(when(isnull("estado"), col("value"))).alias("mean_value"),
    )


def geohash_pyramid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    coarsest: int = 3,
    finest: int = 7,
) -> DataFrame:
    """Write a geohash heat map of all messages, partitioned by zoom (the geohash length).

    Messages are aggregated once at the finest precision, then rolled up to the coarser levels.
    """
    positions = _read_message_positions(spark, data_dir).filter(
        "abs(lat) <= 90 AND abs(lon) <= 180"
    )
    row_index, column_index = geohash_cell(col("lat"), col("lon"), finest)
    finest_cells = positions.groupBy(
        "feed", row_index.alias("row_no"), column_index.alias("column_no")
    ).agg(
        count("*").alias("records"),
        F.sum("lat").alias("lat"),
        F.sum("lon").alias("lon"),
    )
    cells_with_zoom = finest_cells.withColumn(
        "finest", encode_geohash("row_no", "column_no", finest)
    ).selectExpr("*", f"explode(sequence({coarsest}, {finest}, 1)) AS zoom")
    cells = cells_with_zoom.groupBy(
        "feed", expr("left(finest, zoom) AS geohash"), "zoom"
    ).agg(
        F.sum("records").alias("records"),
        (F.sum("lat") / F.sum("records")).alias("centroid_lat"),
        (F.sum("lon") / F.sum("records")).alias("centroid_lon"),
    )
    return refresh_table(cells, output_dir, "geohash_pyramid", divided_by="zoom").read()


def map_point_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    per_cell: int = 20,
    cell_degrees: float = MAP_CELL_DEGREES,
    seed: int = 0,
) -> DataFrame:
    """Sample messages, stratified by feed and map cell so that dense cells do not dominate.

    Messages are ranked by a seeded hash of their ID and feed, so the sample is deterministic.
    """
    cell_key = ["feed", "cell_y", "cell_x"]
    positions = materialise(
        _read_message_positions(spark, data_dir).withColumns(map_cell(cell_degrees))
    )
    sample_order = [xxhash64("message_id", "feed", lit(seed)), "message_id"]
    cell_counts = positions.groupBy(*cell_key).agg(count("*").alias("cell_records"))
    sample = top_n_per_group(positions, cell_key, sample_order, per_cell).join(
        cell_counts, cell_key
    )
    return sample.select(
        "feed", "message_id", "cell_y", "cell_x", "cell_records", "lat", "lon"
    )


def area_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total racks, parking spaces, stations and free bikes within each map area."""
    areas = filter_valid_areas(read_map_areas(spark, data_dir))
    racks = PARKING.locate(current(spark, data_dir, PARKING)).selectExpr(
        "lat", "lon", "1L AS racks", "plazas", "0L AS stations", "0L AS free_bikes"
    )
    stations = STATIONS.locate(current(spark, data_dir, STATIONS)).selectExpr(
        "lat", "lon", "0L AS racks", "0D AS plazas", "1L AS stations", "free_bikes"
    )
    measures = ["racks", "plazas", "stations", "free_bikes"]
    sum_exprs = [try_sum(name).alias(name) for name in measures]
    point_totals = materialise(
        racks.union(stations).groupBy("lat", "lon").agg(*sum_exprs)
    )
    area_totals = materialise(
        OutlineGrid.of(areas).locate(point_totals).groupBy("outline_id").agg(*sum_exprs)
    )
    areas_with_totals = areas.join(area_totals, "outline_id", "left").fillna(
        0, measures
    )
    return areas_with_totals.select("area_id", "area_name", *measures)


def _read_message_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coordinates of each valid message, deduplicating redeliveries."""
    geolocated = read_map_records(spark, data_dir).filter("lat IS NOT NULL")
    return geolocated.select("feed", "message_id", "lat", "lon").dropDuplicates(
        ["feed", "message_id"]
    )
