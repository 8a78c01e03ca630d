"""Data skew handling for joins and aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    median,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from streetpulse.settings import ROWS_PER_KEY
from streetpulse.workspace import write_scratch_table

# Hot-key tables are broadcast up to this many rows. Larger ones use a regular join.
MAX_BROADCAST_KEYS = 100_000

# The quantile sketch's relative error is at most 1 / accuracy. The median bounds allow 10x that.
_SKETCH_ACCURACY = 100_000


def ensure_parallelism(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a DataFrame that would leave most cores idle during expensive per-row work.

    A DataFrame with enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


class SkewAwareGroups:
    """Grouped operations that detect hot keys and spread their rows across tasks.

    A key is hot if it has more than ``max_rows_per_key`` rows. With no hot keys, each method falls
    back to the plain Spark operation. The methods take the same ``df``, optionally with extra
    columns, and may read it more than once, so it should be materialised. Keys must not be null.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], max_rows_per_key: int | None = None
    ) -> None:
        self.keys = list(keys)
        self._limit = max_rows_per_key or ROWS_PER_KEY.of(df.sparkSession)
        shard_count = expr(f"ceil(count(*) / {self._limit}) AS _shards")
        hot_keys_df = df.groupBy(*keys).agg(shard_count).filter("_shards > 1")
        self.hot_count = hot_keys_df.count()
        self._hot = (
            self._per_hot_key(write_scratch_table(hot_keys_df))
            if self.hot_count
            else None
        )

    def with_shard(self, df: DataFrame, seed: int = 0) -> DataFrame:
        """Add a ``shard`` salt column: 0 for regular keys, 1 and up by row hash for hot keys."""
        if not self.hot_count:
            return df.selectExpr("*", "0L AS shard")
        shard = coalesce(pmod(xxhash64(*df.columns, lit(seed)), "_shards") + 1, lit(0))
        return (
            df.join(self._hot, self.keys, "left")
            .withColumn("shard", shard)
            .drop("_shards")
        )

    def join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join ``lookup_df``, which should have few rows per key, salting only the hot keys.

        Adaptive execution does not split a skewed join when one side is an aggregate on its keys.
        """
        if not self.hot_count:
            return df.join(lookup_df, self.keys, "left")
        replicated_df = self.for_each_shard(lookup_df)
        return (
            self.with_shard(df)
            .join(replicated_df, [*self.keys, "shard"], "left")
            .drop("shard")
        )

    def for_each_shard(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of ``lookup_df`` once per ``shard`` of its key."""
        if not self.hot_count:
            return lookup_df.selectExpr("*", "0L AS shard")
        return lookup_df.join(self._hot, self.keys, "left").selectExpr(
            "* EXCEPT (_shards)",
            "explode(coalesce(sequence(1L, _shards), array(0L))) AS shard",
        )

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Compute ``aggregates`` per group and add them to each row."""
        if not self.hot_count:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
        return self.join(df, df.groupBy(*self.keys).agg(*agg_exprs))

    def with_median(self, df: DataFrame, value: str, name: str) -> DataFrame:
        """Add the exact per-group median of ``value`` as the column ``name``."""
        prepared_df = self.with_median_input(df, value)
        result_df = self.with_totals(prepared_df, {name: median("median_input")}).drop(
            "median_input"
        )
        return write_scratch_table(result_df) if self.hot_count else result_df

    def with_median_input(self, df: DataFrame, value: str) -> DataFrame:
        """Add ``median_input``, which has exactly the same per-group median as ``value``.

        Spark's ``median`` holds a group's distinct values in one task. For hot keys, a quantile
        sketch gives bounds around the median, and values are clamped to them. This keeps every
        value on the same side of the median while greatly reducing the number of distinct values.
        """
        if not self.hot_count:
            return df.withColumn("median_input", col(value))
        margin = min(10 / _SKETCH_ACCURACY + 2 / self._limit, 0.5)
        bounds = percentile_approx(
            value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        )
        bounds_df = (
            df.join(self._hot, self.keys, "left_semi")
            .groupBy(*self.keys)
            .agg(when(count(value) > self._limit, bounds).alias("_ends"))
        )
        return df.join(self._per_hot_key(bounds_df), self.keys, "left").selectExpr(
            "* EXCEPT (_ends)",
            f"""CASE WHEN {value} < _ends[0] THEN _ends[0]
                     WHEN {value} > _ends[1] THEN _ends[1]
                     ELSE {value} END AS median_input""",
        )

    def _per_hot_key(self, table: DataFrame) -> DataFrame:
        return broadcast(table) if self.hot_count <= MAX_BROADCAST_KEYS else table
