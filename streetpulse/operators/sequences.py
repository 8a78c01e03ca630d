"""Skew-resistant window operations over each entity's time-ordered observations.

Rows have an ``entity_id`` and an ``event_time`` that is unique per entity. A window partitioned by
entity alone would sort a high-volume entity's whole history in one task. Instead, a first window
runs within time slices. A second one combines only the boundary rows of an entity's slices, at
most two per slice, while all other rows stay partitioned by slice. The result is exact, the input
is read once, and no join is needed.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from streetpulse.functions.times import DAY, to_micros, micros_between, period_index
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.settings import ROWS_PER_KEY, SLICE_SECONDS


def with_previous(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``event_time`` and ``columns``, or null."""
    return _with_neighbour(df, "previous", asc("event_time"), columns)


def with_next(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``next``, a struct of the following row's ``event_time`` and ``columns``, or null."""
    return _with_neighbour(df, "next", desc("event_time"), columns)


def with_row_number(
    df: DataFrame, output_col: str, time_col: str = "event_time"
) -> DataFrame:
    """Number each entity's rows from 1, ordered by ``time_col``."""
    slice_window = Window.partitionBy("entity_id", "_slice")
    numbered_df = _with_time_slice(df, time_col).withColumns(
        {
            "_place": row_number().over(slice_window.orderBy(time_col)),
            "_size": count("*").over(slice_window),
        }
    )
    is_slice_start = col("_place") == 1
    slice_offset = F.sum("_size").over(
        _slice_boundary_window(is_slice_start).orderBy(time_col)
    ) - col("_size")
    return (
        numbered_df.withColumn("_earlier", when(is_slice_start, slice_offset))
        .withColumn(output_col, F.max("_earlier").over(slice_window) + col("_place"))
        .drop("_slice", "_place", "_size", "_earlier")
    )


def with_lags(
    df: DataFrame, entity_groups: SkewAwareGroups, column: str, lags: Mapping[str, int]
) -> DataFrame:
    """Add a lag of ``column`` for each name and offset in ``lags``. Negative offsets are leads.

    Needs a single shuffle unless ``entity_groups`` has hot keys. In that case, rows are numbered
    and partitioned into blocks that overlap by the largest absolute offset.
    """

    def build_lag_columns(*block_keys: str) -> dict[str, Column]:
        window = Window.partitionBy("entity_id", *block_keys).orderBy("event_time")
        return {name: F.lag(column, lag).over(window) for name, lag in lags.items()}

    if not entity_groups.hot_count:
        return df.withColumns(build_lag_columns())
    block_size = ROWS_PER_KEY.of(df.sparkSession)
    max_lag = max(map(abs, lags.values()))
    first_block, primary_block, last_block = (
        floor((col("_no") + offset) / block_size) for offset in (-max_lag, 0, max_lag)
    )
    replicated_df = with_row_number(df, "_no").withColumn(
        "_block", explode(sequence(first_block, last_block))
    )
    return (
        replicated_df.withColumns(build_lag_columns("_block"))
        .filter(col("_block") == primary_block)
        .drop("_no", "_block")
    )


def runs(
    df: DataFrame, columns: Sequence[str], max_gap: timedelta | None = None
) -> DataFrame:
    """Collapse consecutive rows with equal ``columns`` into runs, using null-safe comparison.

    If ``max_gap`` is set, a longer gap between rows also ends a run. Returns ``entity_id``,
    ``columns``, ``first_time``, ``last_time``, ``observations`` and ``next_time``, the timestamp
    of the first row after the run.
    """
    partial_runs_df = _with_time_slice(df).select(
        "entity_id",
        col("_slice").alias("_group"),
        struct(*columns).alias("_value"),
        col("event_time").alias("first_time"),
        col("event_time").alias("last_time"),
        lit(1).alias("observations"),
        lit(None).cast("timestamp").alias("next_time"),
        lit(True).alias("_loose"),
    )
    slice_runs_df = _merge_partial_runs(partial_runs_df, max_gap)
    merge_key = expr("if(_loose OR next_time IS NULL, NULL, _group)")
    return _merge_partial_runs(
        slice_runs_df.withColumn("_group", merge_key), max_gap
    ).select(
        "entity_id", "_value.*", "first_time", "last_time", "observations", "next_time"
    )


def compute_daily_durations(df: DataFrame, max_duration: timedelta) -> DataFrame:
    """Split each row's validity interval by UTC day, adding ``event_day`` and ``held_micros``.

    A row is valid until the entity's next row, for at most ``max_duration``.
    """
    start = unix_micros("event_time")
    end = least(unix_micros("next.event_time"), start + to_micros(max_duration))
    days = sequence(
        period_index("event_time", DAY), period_index(timestamp_micros(end - 1), DAY)
    )
    day_start = col("_day") * to_micros(DAY)
    return (
        with_next(df)
        .withColumn("_day", explode(days))
        .withColumns(
            {
                "event_day": date_from_unix_date(col("_day").cast("int")),
                "held_micros": least(end, day_start + to_micros(DAY))
                - greatest(start, day_start),
            }
        )
        .drop("_day", "next")
    )


def _with_time_slice(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    slice_duration = timedelta(seconds=SLICE_SECONDS.of(df.sparkSession))
    return df.withColumn("_slice", period_index(time_col, slice_duration))


def _slice_boundary_window(is_boundary: Column) -> WindowSpec:
    return Window.partitionBy("entity_id", when(~is_boundary, col("_slice")))


def _with_neighbour(
    df: DataFrame, output_col: str, order_by: Column, columns: Sequence[str]
) -> DataFrame:
    neighbour = F.lag(struct("event_time", *columns))
    slice_window = Window.partitionBy("entity_id", "_slice").orderBy(order_by)
    sliced_df = _with_time_slice(df).withColumns(
        {
            output_col: neighbour.over(slice_window),
            "_last": lead("event_time").over(slice_window).isNull(),
        }
    )
    boundary_window = _slice_boundary_window(isnull(output_col) | col("_last")).orderBy(
        order_by
    )
    return sliced_df.withColumn(
        output_col, coalesce(output_col, neighbour.over(boundary_window))
    ).drop("_slice", "_last")


def _merge_partial_runs(
    partial_runs_df: DataFrame, max_gap: timedelta | None
) -> DataFrame:
    """Merge adjacent partial runs within each ``_group``.

    A partial run is flagged ``_loose`` until its preceding row has been seen, and its
    ``next_time`` is null until its following row has been seen.
    """
    window = Window.partitionBy("entity_id", "_group").orderBy("first_time")
    continues_run = col("_loose") & col("_value").eqNullSafe(
        F.lag("_value").over(window)
    )
    if max_gap is not None:
        gap_micros = micros_between(F.lag("last_time").over(window), "first_time")
        continues_run &= gap_micros <= to_micros(max_gap)
    flagged_df = partial_runs_df.withColumns(
        {
            "_starts": when(continues_run, 0).otherwise(1),
            "_loose": row_number().over(window) == 1,
            "next_time": coalesce("next_time", lead("first_time").over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged_df.withColumn("_run", F.sum("_starts").over(cumulative_window))
        .groupBy("entity_id", "_group", "_run", "_value")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("observations").alias("observations"),
            max_by("next_time", "last_time").alias("next_time"),
            bool_or("_loose").alias("_loose"),
        )
    )
