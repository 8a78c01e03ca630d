"""Additive passage counts from both interval and cumulative counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from streetpulse.feeds import INTENSITY
from streetpulse.operators.sequences import with_lags
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.sources.history import read_observations
from streetpulse.workspace import materialise

# A counter is cumulative if it has at least 12 changes and at least 80% of them are increases.
_IS_CUMULATIVE = "changes >= 12 AND 5 * rises >= 4 * changes"

# A dip is a decrease that recovers on the next reading. Dips cannot be consecutive, so the latest
# non-dip reading is always one of the previous two.
_BASELINE_EXPR = "if(previous < earlier AND value >= earlier, earlier, previous)"
_READING_KIND_EXPR = f"""
    CASE WHEN NOT ({_IS_CUMULATIVE}) THEN 'plain'
         WHEN previous IS NULL THEN 'first'
         WHEN value < previous AND next >= previous THEN 'dip'
         WHEN value < base THEN 'reset'
         ELSE 'increment' END
"""
_PASSAGE_COUNT_EXPR = """
    CASE WHEN kind IN ('plain', 'reset') THEN value WHEN kind = 'increment' THEN value - base END
"""


def counter_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each non-negative reading to a passage count.

    Non-cumulative (``plain``) readings are used as is. For cumulative counters, an ``increment``
    yields the delta from the last non-dip reading and a ``reset`` yields the reading itself. The
    count is null for the ``first`` reading and for a transient ``dip``, where it is unknown.
    """
    observations = read_observations(spark, data_dir, INTENSITY).filter("value >= 0")
    readings = materialise(observations.select("entity_id", "event_time", "value"))
    counter_groups = SkewAwareGroups(readings, ["entity_id"])
    lagged_readings = with_lags(
        readings, counter_groups, "value", {"earlier": 2, "previous": 1, "next": -1}
    )
    change_count = expr("count_if(value <> previous)")
    increase_count = expr("count_if(value > previous)")
    return (
        counter_groups.with_totals(
            lagged_readings, {"changes": change_count, "rises": increase_count}
        )
        .withColumn("base", expr(_BASELINE_EXPR))
        .withColumn("kind", expr(_READING_KIND_EXPR))
        .selectExpr(
            "entity_id AS punto_medida",
            "event_time",
            "kind",
            f"{_PASSAGE_COUNT_EXPR} AS passages",
        )
    )
