"""Imputation of missing hourly counter levels."""

import sys

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    median,
    struct,
    when,
)

from streetpulse.feeds import INTENSITY
from streetpulse.functions.times import (
    HOUR,
    LOCAL_ZONE,
    is_weekend,
    local_hour,
    period_index,
    start_of_period,
)
from streetpulse.plans.counters.levels import compute_hourly_levels
from streetpulse.sources.tables import get_publish_time_range
from streetpulse.workspace import materialise

# Hold out 5 of every 31 hours for validation. The 31-hour cycle rotates through the hours of day.
_IS_HOLDOUT = "pmod(hour_no, 31) < 5"

# A counter is treated as cumulative if its level decreases in less than this fraction of steps.
_MAX_DECREASE_RATIO = 0.1

# Log ratio of a level to its counter's median, clipped to limit the effect of spikes and dropouts.
_LOG_RATIO = (
    "least(greatest(log1p(greatest(level, 0)) - log1p(greatest(usual, 0)), -3), 2)"
)


def counter_gap_fill(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Impute missing hourly levels between each counter's first and last observed hour.

    A level is modelled as a network-wide seasonal factor times a per-counter scale. For robustness
    to a single spike, the scale within a gap is the median of three values: the counter's median
    scale and the scales just before and after the gap. Cumulative counters are linearly
    interpolated instead.

    Holdout hours are also imputed. Their ``actual`` value allows ``estimate`` to be evaluated
    against ``baseline``, the forward-filled level.
    """
    first_hour, last_hour = (
        period_index(bound, HOUR)
        for bound in get_publish_time_range(spark, data_dir, INTENSITY)
    )
    levels = materialise(
        compute_hourly_levels(spark, data_dir)
        .filter(col("hour_no").between(first_hour, last_hour))
        .drop("point")
    )
    counter_window = Window.partitionBy("entity_id")
    ordered_window = counter_window.orderBy("hour_no")
    training_levels = (
        levels.filter(f"NOT {_IS_HOLDOUT}")
        .withColumn(
            "falls", (lead("level").over(ordered_window) < col("level")).cast("double")
        )
        .withColumn("is_total", avg("falls").over(counter_window) < _MAX_DECREASE_RATIO)
        .withColumn("usual", median("level").over(counter_window))
    )
    seasonal_factor = _seasonal_factor(training_levels.filter("NOT is_total"), zone)
    gaps = (
        training_levels.withColumn("scale", col("level") / seasonal_factor)
        .withColumn("usual_scale", median("scale").over(counter_window))
        .withColumn("before", struct("hour_no", "level", "scale"))
        .withColumn("after", lead("before").over(ordered_window))
        .filter("after.hour_no > before.hour_no + 1")
        .withColumn(
            "hour_no", expr("explode(sequence(before.hour_no + 1, after.hour_no - 1))")
        )
    )

    weight_expr = "(hour_no - before.hour_no) / (after.hour_no - before.hour_no)"
    interpolated = expr(
        f"before.level * (1 - {weight_expr}) + after.level * ({weight_expr})"
    )
    seasonal_estimate = seasonal_factor * expr(
        "sort_array(array(before.scale, usual_scale, after.scale))[1]"
    )
    estimate = when(col("is_total"), interpolated).otherwise(seasonal_estimate)
    holdout_levels = levels.filter(_IS_HOLDOUT).withColumnRenamed("level", "actual")
    return gaps.join(holdout_levels, ["entity_id", "hour_no"], "left").select(
        col("entity_id").alias("punto_medida"),
        start_of_period(col("hour_no"), HOUR).alias("hour_start"),
        "actual",
        col("before.level").alias("baseline"),
        least(greatest(estimate, lit(0.0)), lit(sys.float_info.max)).alias("estimate"),
    )


def _seasonal_factor(training_levels: DataFrame, zone: str) -> Column:
    """Return the network-wide seasonal factor for ``hour_no``.

    It is the product of a local-hour factor and a weekday/weekend factor. Fitting the two
    separately lets a few days of history cover all 48 combinations.
    """
    hour_start = start_of_period(col("hour_no"), HOUR)
    slot = is_weekend(hour_start, zone).cast("int") * 24 + local_hour(hour_start, zone)
    slot_stats = training_levels.groupBy(slot).agg(
        F.sum(expr(_LOG_RATIO)), F.count("*")
    )
    sums = np.zeros((2, 24))
    counts = np.zeros((2, 24))
    for slot_index, total, count in slot_stats.collect():
        sums.flat[slot_index], counts.flat[slot_index] = total, count
    hour_effects = sums.sum(axis=0) / counts.sum(axis=0).clip(min=1)
    day_type_effects = (sums - counts * hour_effects).sum(axis=1) / counts.sum(
        axis=1
    ).clip(min=1)
    factors = np.exp(np.add.outer(day_type_effects, hour_effects)).round(6)
    return get(lit(factors.ravel()), slot)
