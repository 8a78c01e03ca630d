"""Detour distances for closed road segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from streetpulse.feeds import TRAFFIC
from streetpulse.feeds.traffic import CLOSED, with_line
from streetpulse.functions.lines import endpoint_keys, line_length
from streetpulse.functions.points import z_order
from streetpulse.functions.times import HOUR, period_index, start_of_period
from streetpulse.operators.detours import find_detours
from streetpulse.sources.history import get_latest_per_entity, read_observations
from streetpulse.workspace import materialise, materialise_all


def closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest detour length per hour and closed segment, or null if none exists.

    The road graph consists of the current segments, connected at their endpoints. A segment counts
    as closed for an hour if any observation in that hour reports it closed. The closure also
    applies to every segment with identical vertices.
    """
    observations = materialise(
        read_observations(spark, data_dir, TRAFFIC).select(
            "entity_id", "event_time", "estado", "coordinates"
        )
    )
    src_key, dst_key = endpoint_keys("line")
    segments = materialise(
        with_line(get_latest_per_entity(observations)).select(
            "entity_id",
            expr("md5(to_json(transform(line, v -> slice(v, 1, 2)))) AS link"),
            src_key.alias("src"),
            dst_key.alias("dst"),
            expr("slice(line[0], 1, 2) AS src_at"),
            expr("slice(element_at(line, -1), 1, 2) AS dst_at"),
            line_length("line").alias("length"),
            z_order("floor(line[0][0])", "floor(line[0][1])", bits=24).alias(
                "locality"
            ),
        )
    )
    hour = period_index("event_time", HOUR).alias("period")
    closures = (
        observations.filter(col("estado") == CLOSED)
        .select(hour, "entity_id")
        .distinct()
    )
    closures, links = materialise_all(
        closures.join(segments.select("entity_id", "link", "length"), "entity_id"),
        segments.drop("entity_id").distinct(),
    )
    detours = find_detours(links, closures.select("period", "link").distinct())
    return closures.join(detours, ["period", "link"]).select(
        start_of_period(col("period"), HOUR).alias("hour_start"),
        col("entity_id").alias("idtramo"),
        col("length").alias("length_m"),
        col("detour").alias("detour_m"),
    )
