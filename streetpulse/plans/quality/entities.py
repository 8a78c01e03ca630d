"""Distinct entity counts and heavy hitters per feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from streetpulse.feeds import FEEDS, TIMED_FEEDS, MapFeed
from streetpulse.functions.times import utc_day
from streetpulse.operators.ranking import top_n_per_group
from streetpulse.operators.unions import parallel_union
from streetpulse.sources.history import records

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def approx_reporting_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct entities per day and over a trailing seven-day window.

    Only one small sketch per feed and day is shuffled. Weekly estimates merge the daily sketches.
    """
    deliveries = _read_deliveries_with_entity_id(spark, data_dir, FEEDS)
    # Hash the id because the sketch ignores empty strings.
    daily_sketches = deliveries.groupBy(
        "feed", utc_day("publish_time").alias("publish_day")
    ).agg(hll_sketch_agg(xxhash64("entity_id"), _SKETCH_BITS).alias("sketch"))
    window_7d = (
        Window.partitionBy("feed").orderBy(unix_date("publish_day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "feed",
        "publish_day",
        hll_sketch_estimate("sketch").alias("entities"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_7d)).alias(
            "entities_7d"
        ),
    )


def approx_chatty_entities(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.05
) -> DataFrame:
    """Find segments, counters and stations with at least ``min_share`` of their feed's deliveries.

    Counts are exact, since partial aggregation before the shuffle costs no more than a sketch.
    At most ``1 / min_share`` entities can qualify, so only each feed's top entities are compared
    with its total.
    """
    deliveries = _read_deliveries_with_entity_id(spark, data_dir, TIMED_FEEDS)
    counts = deliveries.groupingSets(
        [["feed", "entity_id"], ["feed"]], "feed", "entity_id"
    ).agg(count("*").alias("deliveries"))
    top_counts = top_n_per_group(
        counts, ["feed"], [desc("deliveries")], int(1 / min_share) + 2
    )
    return (
        top_counts.withColumn(
            "feed_rows", F.max("deliveries").over(Window.partitionBy("feed"))
        )
        .filter(f"entity_id IS NOT NULL AND deliveries / feed_rows >= {min_share!r}D")
        .drop("place")
    )


def _read_deliveries_with_entity_id(
    spark: SparkSession, data_dir: str, feeds: Sequence[MapFeed]
) -> DataFrame:
    columns = ["feed", "entity_id", "publish_time"]
    valid = parallel_union(
        spark, feeds, lambda feed: records(spark, data_dir, feed).select(columns)
    )
    return valid.filter("entity_id IS NOT NULL")
