"""Daily station occupancy profiles and usage clusters."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, median

from streetpulse.feeds import STATIONS
from streetpulse.feeds.stations import HAS_VALID_COUNT
from streetpulse.functions.times import LOCAL_ZONE, is_weekend, local_hour
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.parallel import parallel_map
from streetpulse.sources.history import read_observations
from streetpulse.workspace import materialise

_PROFILES_PER_TASK = 50_000

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3, 4)


def station_occupancy_profile(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute mean and median fill ratio per station and local hour, for weekdays and weekends."""
    group_keys = ["id", "weekend", "local_hour"]
    fill_ratios = materialise(_compute_fill_ratios(spark, data_dir, zone))
    return (
        SkewAwareGroups(fill_ratios, group_keys)
        .with_median_input(fill_ratios, "fill")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("observations"),
            avg("fill").alias("mean_fill"),
            median("median_input").alias("median_fill"),
        )
    )


def station_usage_clusters(
    spark: SparkSession, data_dir: str, *, kinds: int = 4, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Group stations with data for all 24 hours into ``kinds`` clusters by mean hourly fill."""
    fill_ratios = _compute_fill_ratios(spark, data_dir, zone)
    hourly_means = fill_ratios.groupBy("id", "local_hour").agg(
        avg("fill").alias("fill")
    )
    profiles = materialise(
        hourly_means.groupBy("id")
        .agg(expr("sort_array(collect_list(struct(local_hour, fill))).fill AS profile"))
        .filter("size(profile) = 24")
    )
    station_count, profiles_differ = profiles.selectExpr(
        "count(*)", "min(profile) < max(profile)"
    ).first()
    if not profiles_differ:
        return profiles.withColumn("cluster_no", lit(0))

    # k-means initialisation depends on partitioning and row order, so fix both for reproducibility.
    training_data = materialise(
        profiles.repartition(
            station_count // _PROFILES_PER_TASK + 2, "id"
        ).sortWithinPartitions("id")
    ).withColumn("features", array_to_vector(col("profile")))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=kinds, seed=seed, initSteps=4, maxIter=100, predictionCol="cluster_no"
        )
        return kmeans.fit(training_data)

    models = parallel_map(spark, fit_kmeans, _SEEDS)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(training_data).drop("features")


def _compute_fill_ratios(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    """Compute the occupied share of working docks for each observation with a valid capacity."""
    has_valid_capacity = f"{HAS_VALID_COUNT} AND empty_slots >= 0 AND (free_bikes > 0 OR empty_slots > 0)"
    return (
        read_observations(spark, data_dir, STATIONS)
        .filter(has_valid_capacity)
        .select(
            col("entity_id").alias("id"),
            is_weekend("event_time", zone).alias("weekend"),
            local_hour("event_time", zone).alias("local_hour"),
            expr("free_bikes / (double(free_bikes) + empty_slots) AS fill"),
        )
    )
