"""Hourly bike availability forecasts per station."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    percentile,
    sinh,
    try_divide,
    when,
)

from streetpulse.feeds import STATIONS
from streetpulse.feeds.stations import HAS_VALID_COUNT
from streetpulse.functions.numbers import is_finite
from streetpulse.functions.times import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    local_hour,
    period_index,
    truncate_timestamp,
)
from streetpulse.operators.regression import fit_linear
from streetpulse.sources.history import read_observations
from streetpulse.sources.tables import get_publish_time_range
from streetpulse.workspace import materialise

_FEATURES = ("level_then", "usual_then", "usual", "usual_around")

# Bike counts are centred on the station's median and scaled by twice its interquartile range.
# The asinh transform leaves typical values nearly unchanged and dampens outliers.
_SCALE_EXPR = "2 * (quartiles[2] - quartiles[0] + 1)"
_SCALED_TARGET_EXPR = f"asinh((actual - quartiles[1]) / ({_SCALE_EXPR}))"


def station_bikes_forecast(
    spark: SparkSession, data_dir: str, *, hours_ahead: int = 4, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Forecast each station-hour of the latest day, with a model fitted on the days before it.

    The linear regression uses the bike count lagged by ``hours_ahead`` (``baseline``) and the
    station's historical means at the lagged hour, at the target hour and around the target hour.
    The observed value (``actual``) is included to evaluate the model against the baseline. Values
    are scaled per station, so stations of any size are comparable. Stations with no history fall
    back to ``baseline``.
    """
    _, latest_publish_time = get_publish_time_range(spark, data_dir, STATIONS)
    test_day = truncate_timestamp(latest_publish_time, DAY)
    hourly_levels = (
        read_observations(spark, data_dir, STATIONS)
        .filter(HAS_VALID_COUNT)
        .groupBy(
            col("entity_id").alias("id"),
            truncate_timestamp("event_time", HOUR).alias("hour_start"),
        )
        .agg(avg("free_bikes").alias("actual"))
        .filter(truncate_timestamp("hour_start", DAY) <= test_day)
    )
    is_training = col("hour_start") < test_day
    features = materialise(
        _with_features(hourly_levels, is_training, hours_ahead, zone)
    )

    training_data = features.dropna(subset=["known", *_FEATURES])
    scaled_prediction = fit_linear(
        training_data, col("known"), [col(name) for name in _FEATURES]
    )
    bikes = col("quartiles")[1] + expr(_SCALE_EXPR) * sinh(
        coalesce(scaled_prediction, "usual")
    )
    predicted = when(is_finite(bikes), greatest(bikes, lit(0.0))).otherwise(
        col("baseline")
    )
    return features.filter(~is_training).select(
        "id", "hour_start", "actual", "baseline", predicted.alias("predicted")
    )


def _with_features(
    hourly_levels: DataFrame, is_training: Column, hours_ahead: int, zone: str
) -> DataFrame:
    """Add lag features and each station's leave-one-day-out means over the training days.

    Excluding a row's own day avoids target leakage and matches the forecast rows, whose day is
    also excluded. Each station has one row per hour here, so these windows stay small.
    """
    quartiles = percentile(when(is_training, col("actual")), [0.25, 0.5, 0.75])
    with_quartiles = hourly_levels.withColumn(
        "quartiles", quartiles.over(Window.partitionBy("id"))
    )
    station_hours = with_quartiles.withColumns(
        {
            "known": when(is_training, expr(_SCALED_TARGET_EXPR)),
            "hour_no": period_index("hour_start", HOUR),
            "day_no": period_index("hour_start", DAY),
            "clock": local_hour("hour_start", zone),
        }
    )

    def compute_seasonal_mean(radius_hours: int) -> Column:
        all_days = (
            Window.partitionBy("id")
            .orderBy("clock")
            .rangeBetween(-radius_hours, radius_hours)
        )
        same_day = all_days.partitionBy("id", "day_no")
        total = F.sum(coalesce("known", lit(0.0)))
        count = F.count("known")
        return try_divide(
            total.over(all_days) - total.over(same_day),
            count.over(all_days) - count.over(same_day),
        )

    lag_window = (
        Window.partitionBy("id")
        .orderBy("hour_no")
        .rangeBetween(-hours_ahead, -hours_ahead)
    )
    return (
        station_hours.withColumns(
            {
                "usual": compute_seasonal_mean(0),
                "usual_around": compute_seasonal_mean(2),
            }
        )
        .withColumn("baseline", F.max("actual").over(lag_window))
        .withColumn("level_then", F.max(expr(_SCALED_TARGET_EXPR)).over(lag_window))
        .withColumn("usual_then", F.max("usual").over(lag_window))
        .filter("baseline IS NOT NULL")
        .drop("hour_no", "day_no", "clock")
    )
