"""Allowed lateness for streamed messages."""

from datetime import timedelta

from pyspark.sql import Column

from streetpulse.functions.times import HOUR, to_micros, micros_between

MAX_DELAY = 2 * HOUR


def is_on_time(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether a record was published at its event time or at most ``max_delay`` after it.

    Unlike a watermark, this depends only on the message, so it is deterministic on replay.
    """
    return micros_between("event_time", "publish_time").between(0, to_micros(max_delay))
