"""Next-hour congestion probability per road segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count_if,
    expr,
    isnotnull,
    lit,
    radians,
    sin,
)

from streetpulse.feeds import TRAFFIC
from streetpulse.feeds.traffic import CLOSED, CONGESTED, DENSE, IS_CONGESTED
from streetpulse.functions.times import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    is_weekend,
    local_hour,
    period_index,
    start_of_period,
    truncate_timestamp,
)
from streetpulse.operators.regression import fit_logistic
from streetpulse.sources.history import read_observations
from streetpulse.sources.tables import get_publish_time_range
from streetpulse.workspace import materialise

# Frequencies, in cycles per day, of the Fourier terms that model daily seasonality.
_DAILY_HARMONICS = (1, 2, 3, 4)


def congestion_forecast(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Predict each segment-hour of the latest day, with a model fitted on the days before it.

    The logistic regression uses the segment's status at the end of the previous hour, its
    congestion history and the time of day. The observed label (``congested``) and the overall rate
    in the training days (``baseline``) are included to evaluate the model.
    """
    _, latest_publish_time = get_publish_time_range(spark, data_dir, TRAFFIC)
    test_day = truncate_timestamp(latest_publish_time, DAY)
    history = materialise(
        _build_hourly_history(read_observations(spark, data_dir, TRAFFIC))
    )
    training_data = history.filter(col("hour_start") < test_day)
    baseline = training_data.agg(avg(col("congested").cast("double"))).first()[0] or 0.0

    has_previous_hour = isnotnull("last_estado")
    probability = fit_logistic(
        training_data.filter(has_previous_hour), col("congested"), _build_features(zone)
    )
    return history.filter(
        has_previous_hour & (truncate_timestamp("hour_start", DAY) == test_day)
    ).select(
        col("entity_id").alias("idtramo"),
        "hour_start",
        "congested",
        lit(baseline).alias("baseline"),
        coalesce(probability, lit(baseline)).alias("probability"),
    )


def _build_hourly_history(observations: DataFrame) -> DataFrame:
    """Build one row per segment-hour. All columns but ``congested`` are known before it starts."""
    hourly = observations.groupBy(
        "entity_id", period_index("event_time", HOUR).alias("hour_no")
    ).agg(
        expr(f"bool_or({IS_CONGESTED}) AS congested"),
        expr("max_by(estado, event_time) AS final_estado"),
    )
    segment_window = Window.partitionBy("entity_id").orderBy("hour_no")
    previous_hour = segment_window.rangeBetween(-1, -1)
    all_prior_hours = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    return hourly.select(
        "entity_id",
        start_of_period(col("hour_no"), HOUR).alias("hour_start"),
        "congested",
        F.max("final_estado").over(previous_hour).alias("last_estado"),
        F.max("congested").over(previous_hour).alias("was_congested"),
        count_if("congested").over(all_prior_hours).alias("congested_hours"),
        count_if(~col("congested")).over(all_prior_hours).alias("other_hours"),
    )


def _build_features(zone: str) -> list[Column]:
    hour_angle = radians(local_hour("hour_start", zone) * 15)
    return [
        *(col("last_estado") == code for code in (DENSE, CONGESTED, CLOSED)),
        col("was_congested"),
        expr("ln((congested_hours + 1) / (other_hours + 5))"),
        is_weekend("hour_start", zone),
        *(
            trig_fn(hour_angle * harmonic)
            for harmonic in _DAILY_HARMONICS
            for trig_fn in (sin, cos)
        ),
    ]
