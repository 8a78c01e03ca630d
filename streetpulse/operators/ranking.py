"""Select the top N rows or the latest row of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, max_by, struct


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, ranked from 1 in ``place``.

    Spark applies a row-number limit both before and after the shuffle, so even the largest group
    shuffles only ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {int(n)}")


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group.

    Each input task reduces its part of a group to one row before the shuffle. On a stream, this
    is an update-mode aggregation that keeps one row of state per group.
    """
    if not df.isStreaming:
        return top_n_per_group(df, keys, [desc(name) for name in order_by], 1).drop(
            "place"
        )
    payload = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(*df.columns)
