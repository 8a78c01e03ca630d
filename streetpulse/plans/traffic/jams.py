"""Traffic jams as connected components of congested road segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from streetpulse.feeds import TRAFFIC
from streetpulse.feeds.traffic import IS_CONGESTED, with_line
from streetpulse.functions.lines import endpoint_keys, line_length
from streetpulse.functions.times import HOUR, period_index, truncate_timestamp
from streetpulse.operators.components import with_networks
from streetpulse.operators.ranking import latest
from streetpulse.sources.history import read_observations


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hour's congested segments into jams by their shared endpoints.

    Node keys include the hour, so a single graph covers all hours without connecting them.
    """
    congested = read_observations(spark, data_dir, TRAFFIC).filter(IS_CONGESTED)
    hourly = congested.withColumn("hour_start", truncate_timestamp("event_time", HOUR))
    src_key, dst_key = (
        concat_ws(",", period_index("hour_start", HOUR), key)
        for key in endpoint_keys("line")
    )
    edges = with_line(
        latest(hourly, ["entity_id", "hour_start"], ["event_time"])
    ).select(
        "hour_start",
        col("entity_id").alias("id"),
        src_key.alias("src"),
        dst_key.alias("dst"),
        line_length("line").alias("length_m"),
    )
    return with_networks(edges).selectExpr(
        "hour_start",
        "id AS idtramo",
        "network_id AS jam_id",
        "network_lines AS segments",
        "network_length_m AS length_m",
    )
