"""Counter fault detection: stuck readings and outliers."""

from pyspark.sql import DataFrame, SparkSession

from streetpulse.feeds import INTENSITY
from streetpulse.operators.sequences import runs
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.sources.history import read_observations
from streetpulse.workspace import materialise


def stuck_counters(
    spark: SparkSession, data_dir: str, *, min_repeats: int = 6
) -> DataFrame:
    """Find runs of at least ``min_repeats`` consecutive identical readings per counter."""
    reading_runs = runs(read_observations(spark, data_dir, INTENSITY), ["intensidad"])
    return reading_runs.filter(f"observations >= {min_repeats}").selectExpr(
        "entity_id AS punto_medida",
        "first_time",
        "last_time",
        "intensidad",
        "observations",
    )


def counter_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 10.0
) -> DataFrame:
    """Find readings more than ``threshold`` median absolute deviations from their counter's median.

    Uses medians because the outliers themselves would inflate the mean and variance.
    """
    readings = materialise(
        read_observations(spark, data_dir, INTENSITY).select(
            "entity_id", "event_time", "intensidad"
        )
    )
    counter_groups = SkewAwareGroups(readings, ["entity_id"])
    with_median = counter_groups.with_median(readings, "intensidad", "median_value")
    deviations = with_median.selectExpr(
        "*", "abs(intensidad - median_value) AS deviation"
    )
    with_mad = counter_groups.with_median(deviations, "deviation", "mad")
    return with_mad.filter(f"mad > 0 AND deviation > {threshold!r}D * mad").selectExpr(
        "entity_id AS punto_medida",
        "event_time",
        "intensidad",
        "median_value",
        "mad",
        "(intensidad - median_value) / mad AS score",
    )
