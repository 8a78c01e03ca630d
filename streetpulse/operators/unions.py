"""Helpers for unioning DataFrames."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from streetpulse.parallel import Item, parallel_map


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. With ``fill_missing``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def parallel_union(
    spark: SparkSession, items: Iterable[Item], build_df: Callable[[Item], DataFrame]
) -> DataFrame:
    """Call ``build_df`` concurrently on a small number of items and union the results."""
    return union_all(parallel_map(spark, build_df, items))
