"""Bike movements between stations: rebalancing plans and estimated trip flows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, median

from streetpulse.feeds import INTENSITY, STATIONS
from streetpulse.feeds.stations import HAS_VALID_COUNT
from streetpulse.functions.times import HOUR, period_index, start_of_period
from streetpulse.operators.greedy_moves import compute_greedy_moves
from streetpulse.operators.matching import match_balances
from streetpulse.operators.proximity import Within
from streetpulse.operators.spaces import GLOBE, on_globe
from streetpulse.plans.counters.levels import compute_hourly_levels
from streetpulse.plans.stations.surroundings import read_geolocated_stations
from streetpulse.sources.history import get_latest_per_entity, read_observations
from streetpulse.workspace import materialise_all

# Maximum distance for matching a station to its nearest counter.
_COUNTER_RADIUS_M = 500.0

# Maximum factor by which a counter can raise or lower a station's weight as a trip endpoint.
_MAX_RELATIVE_LEVEL = 4


def station_rebalancing_plan(
    spark: SparkSession, data_dir: str, *, max_distance_m: float = 1000.0
) -> DataFrame:
    """Plan short moves that bring open stations towards half full, until no more are possible.

    The solution is not unique. In dense areas, the result depends on the spatial block size.
    """
    stations = read_geolocated_stations(spark, data_dir).filter(
        f"{HAS_VALID_COUNT} AND empty_slots >= 0"
    )
    # Equivalent to free_bikes - floor(total docks / 2), written to avoid overflow.
    surplus = "-shiftright(empty_slots - free_bikes, 1)"
    sites = stations.selectExpr("id", "at", f"{surplus} AS balance", "1D AS appeal")
    return match_balances(sites, max_distance_m).withColumnRenamed("amount", "bikes")


def station_trip_flows(
    spark: SparkSession, data_dir: str, *, max_distance_m: float = 3000.0
) -> DataFrame:
    """Estimate hourly origin-destination bike flows between stations.

    The feeds do not track individual bikes, so flows are inferred by greedily matching each hour's
    net outflows to net inflows, short trips first. A station is preferred as an endpoint when its
    nearest counter was busier than usual. Trips that cancel out within the hour are not observable,
    so the flows are a lower bound on ridership.
    """
    readings, counter_levels = materialise_all(
        STATIONS.locate(read_observations(spark, data_dir, STATIONS)).select(
            "entity_id", "event_time", "status", "free_bikes", "lat", "lon"
        ),
        compute_hourly_levels(spark, data_dir),
    )
    stations, counters = materialise_all(
        on_globe(get_latest_per_entity(readings), "at").selectExpr(
            "entity_id AS id", "at"
        ),
        on_globe(
            INTENSITY.locate(get_latest_per_entity(counter_levels, "hour_no")), "to"
        ).selectExpr("entity_id AS target_id", "to"),
    )
    nearest_counters = (
        Within(_COUNTER_RADIUS_M, GLOBE)
        .nearest(stations, counters)
        .select("id", "target_id")
    )
    sites = (
        _compute_hourly_net_outflow(readings)
        .join(stations.join(nearest_counters, "id", "left"), "id")
        .join(
            _normalise_counter_levels(counter_levels), ["target_id", "hour_no"], "left"
        )
        .fillna({"appeal": 1.0})
    )
    return compute_greedy_moves(sites, max_distance_m, same=["hour_no"]).select(
        start_of_period(col("hour_no"), HOUR).alias("hour_start"),
        "from_id",
        "to_id",
        col("amount").alias("bikes"),
        "distance_m",
    )


def _compute_hourly_net_outflow(readings: DataFrame) -> DataFrame:
    """Compute ``balance``: the previous hour's closing bike count minus the current hour's."""
    hour = period_index("event_time", HOUR).alias("hour_no")
    closing_counts = (
        readings.filter(HAS_VALID_COUNT)
        .groupBy(col("entity_id").alias("id"), hour)
        .agg(max_by("free_bikes", "event_time").alias("bikes"))
    )
    previous_hour = Window.partitionBy("id").orderBy("hour_no").rangeBetween(-1, -1)
    return closing_counts.withColumn(
        "balance", F.max("bikes").over(previous_hour) - col("bikes")
    )


def _normalise_counter_levels(levels: DataFrame) -> DataFrame:
    """Divide hourly levels by the counter's median to cancel the unknown unit, then clamp them."""
    median_level = median("level").over(Window.partitionBy("entity_id"))
    with_median = levels.withColumn("usual", median_level).filter("usual > 0")
    weight = f"round(least(greatest(level / usual, 1 / {_MAX_RELATIVE_LEVEL}), {_MAX_RELATIVE_LEVEL}), 3)"
    return with_median.selectExpr(
        "entity_id AS target_id", "hour_no", f"{weight} AS appeal"
    )
