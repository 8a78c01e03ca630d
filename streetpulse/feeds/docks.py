"""Dock states: a second feed derived from station messages, and a template for custom feeds.

A feed needs a name, an index, a schema and a transform. ``FeedJob`` handles parsing, quarantine,
storage and restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_subtract

from streetpulse.feeds.base import Feed


def _explode_dock_states(valid: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot each station message into one row per dock state with a positive count."""
    counts = valid.select(
        *keep,
        "body.id",
        "body.timestamp",
        col("body.free_bikes").alias("occupied"),
        col("body.empty_slots").alias("free"),
        try_subtract(
            try_subtract("body.extra.slots", "body.free_bikes"), "body.empty_slots"
        ).alias("unusable"),
    )
    states = counts.unpivot(
        [*keep, "id", "timestamp"],
        ["occupied", "free", "unusable"],
        "dock_state",
        "docks",
    )
    return states.filter("docks > 0")


DOCKS = Feed(
    name="docks",
    index="docks",
    schema="""
        id string, timestamp string, free_bikes bigint, empty_slots bigint,
        extra struct<slots: bigint>
    """,
    transform=_explode_dock_states,
)
