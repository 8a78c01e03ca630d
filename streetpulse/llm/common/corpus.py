"""DataFrame transformations for document tables that avoid shuffling the text."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    to_json,
    xxhash64,
)

from streetpulse.operators.skew import MAX_BROADCAST_KEYS
from streetpulse.settings import ROWS_PER_KEY, Setting
from streetpulse.workspace import write_scratch_table

# ID sets up to this size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_IDS = Setting("spark.streetpulse.llm.broadcastIds", 2_000_000)

# There is no benefit to splitting rows into partitions smaller than this.
_MIN_ROWS_PER_TASK = 128


def text_or_empty() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a non-null string."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return documents.select(doc_id, text_or_empty().alias("text"))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def rows_per_shuffle_partition(spark: SparkSession, total_rows: int) -> int:
    """Return the average rows per shuffle partition, but at least ``_MIN_ROWS_PER_TASK``."""
    return max(
        total_rows // int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MIN_ROWS_PER_TASK,
    )


class IdSet:
    """A materialized single-column table of IDs, used to filter large tables."""

    def __init__(self, ids: DataFrame) -> None:
        ids_df = write_scratch_table(ids.toDF("id"))
        can_broadcast = ids_df.count() <= MAX_BROADCAST_IDS.of(ids.sparkSession)
        self._ids = broadcast(ids_df) if can_broadcast else ids_df

    def keep(self, df: DataFrame, key: str | Column = "doc_id") -> DataFrame:
        """Return the rows whose ``key`` is in the set."""
        return self._join(df, key, "left_semi")

    def drop(self, df: DataFrame, key: str | Column = "doc_id") -> DataFrame:
        """Return the rows whose ``key`` is null or not in the set."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: str | Column, how: str) -> DataFrame:
        join_key = df[key] if isinstance(key, str) else key
        return df.join(self._ids, join_key == self._ids["id"], how)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per ``key``, choosing the one with the greatest ``content_col``.

    All rows with a null key are kept. Only the key column and rows with duplicate keys are shuffled.
    """
    duplicate_keys_df = (
        df.select(key).dropna().groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_ids = IdSet(duplicate_keys_df)
    row_struct = F.struct("*")
    duplicates_df = duplicate_ids.keep(df, key).select(
        key, content_col, row_struct.alias("row")
    )
    deduplicated_df = duplicates_df.groupBy(key).agg(
        max_by("row", F.struct(content_col, to_json("row"))).alias("row")
    )
    return duplicate_ids.drop(df, key).union(deduplicated_df.select("row.*"))


@dataclass(frozen=True)
class KeySummary:
    """Per-key aggregates of a large table that can be joined back regardless of key skew.

    ``table`` contains the key, its row count as ``key_rows``, and any additional columns. A key is
    hot if its row count exceeds ``rows_per_shuffle_partition`` or the session's per-key limit.
    """

    key: str
    table: DataFrame
    hot_keys: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        aggregates: Mapping[str, Column],
        having: str = "true",
    ) -> "KeySummary":
        """Compute ``aggregates`` per key, keeping the keys that satisfy ``having``."""
        agg_exprs = (column.alias(name) for name, column in aggregates.items())
        summary_df = (
            df.groupBy(key).agg(count("*").alias("key_rows"), *agg_exprs).filter(having)
        )
        return cls.stored(summary_df, key)

    @classmethod
    def stored(cls, summary_df: DataFrame, key: str) -> "KeySummary":
        """Materialize a summary with one row per key and detect hot keys from ``key_rows``."""
        spark = summary_df.sparkSession
        table = write_scratch_table(summary_df)
        total_rows, max_key_rows = table.selectExpr(
            "nvl(sum(key_rows), 0)", "nvl(max(key_rows), 0)"
        ).first()
        skew_threshold = min(
            rows_per_shuffle_partition(spark, total_rows), ROWS_PER_KEY.of(spark)
        )
        if max_key_rows <= skew_threshold:
            return cls(key, table, None)
        table = table.withColumn("salts", ceil(col("key_rows") / skew_threshold))
        hot_keys_df = table.filter("salts > 1").select(key, "salts")
        return cls(
            key,
            table,
            (
                broadcast(hot_keys_df)
                if hot_keys_df.count() <= MAX_BROADCAST_KEYS
                else hot_keys_df
            ),
        )

    def extended(
        self, other_df: DataFrame, on: str, how: str = "inner"
    ) -> "KeySummary":
        """Return the summary joined with ``other_df``, repeating a key for each matching row."""
        return replace(self, table=self.table.join(other_df, on, how))

    def join(self, df: DataFrame, *salt_cols: str) -> DataFrame:
        """Inner-join ``df`` with the summary, salting hot keys by a hash of ``salt_cols``."""
        if self.hot_keys is None:
            return df.join(self.table, self.key)
        salt = pmod(xxhash64(*salt_cols), coalesce("salts", lit(1)))
        salted_df = df.join(self.hot_keys, self.key, "left").withColumn("salt", salt)
        replicated_df = self.table.selectExpr(
            "*", "explode(sequence(0, salts - 1)) AS salt"
        )
        return salted_df.join(replicated_df, [self.key, "salt"]).drop("salt", "salts")
