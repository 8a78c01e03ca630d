"""Map layers: measurement history, current state, status labels and simplified lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from streetpulse.feeds import INTENSITY, LANES, STATIONS, TRAFFIC
from streetpulse.feeds.traffic import status_label, with_line
from streetpulse.functions.times import HOUR
from streetpulse.operators.rollups import aggregate_by_window
from streetpulse.operators.simplify import simplified_vertex_indices
from streetpulse.operators.unions import union_all
from streetpulse.sinks.versioned_table import refresh_table
from streetpulse.sources.history import (
    current,
    read_map_records,
    read_observations,
    records,
)


def map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid deliveries of all five feeds as one table of geolocated measurements."""
    layer = read_map_records(spark, data_dir).drop("estado")
    return refresh_table(layer, output_dir, "map_layer", divided_by="feed").read()


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measurement for each segment, rack, counter, lane and station."""
    return read_map_records(spark, data_dir, current).select(
        "feed", "entity_id", "message_id", "event_time", "lat", "lon", "metric", "value"
    )


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid traffic deliveries with their legend label, or null for an unmapped status."""
    return records(spark, data_dir, TRAFFIC).select(
        "message_id",
        "body.idtramo",
        "body.modified",
        "estado",
        status_label(col("estado")).alias("label"),
    )


def time_rollup(
    spark: SparkSession, data_dir: str, *, width: timedelta = HOUR
) -> DataFrame:
    """Aggregate counter readings and free bikes by entity and time window, after corrections."""
    observations = union_all(
        read_observations(spark, data_dir, feed).select(
            "feed", "entity_id", "event_time", "value"
        )
        for feed in (INTENSITY, STATIONS)
    )
    return aggregate_by_window(observations, ["feed", "entity_id"], width)


def simplify_lines(
    spark: SparkSession, data_dir: str, *, tolerance_m: float = 5.0
) -> DataFrame:
    """Simplify current roads and lanes within ``tolerance_m``, returning retained vertex indices."""
    feed_dfs = (
        with_line(current(spark, data_dir, TRAFFIC)),
        current(spark, data_dir, LANES),
    )
    lines = union_all(df.select("feed", "entity_id", "line") for df in feed_dfs)
    return lines.select(
        "feed",
        "entity_id",
        array_size("line").alias("vertices"),
        simplified_vertex_indices(col("line"), tolerance_m).alias("kept"),
    )
