"""Exactly-once incremental batch loads from a growing message table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streetpulse.operators.ranking import latest
from streetpulse.operators.skew import ensure_parallelism
from streetpulse.sinks.append_table import AppendTable

# Duplicates of one message are distributed across tasks in chunks of this size.
_COPIES_PER_CHUNK = 10_000
_ROWS_PER_TASK = 250_000


class IncrementalLoadPlan:
    """A persisted plan of how many copies of each message belong to each numbered load.

    Rows are tracked by ``message_id`` rather than by file, so the table may be appended to or
    rewritten. A load is recorded before it is yielded, so a retry gets the same rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._listed = AppendTable(spark, path, "message_id bigint, copies bigint")

    def pending(
        self, messages: DataFrame, finished: list[str]
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the id and rows of each load not in ``finished``. New rows go in the last load."""
        planned = self._listed.read().selectExpr("message_id", "-copies AS copies")
        deltas = planned.union(messages.selectExpr("message_id", "1L"))
        new_counts = (
            deltas.groupBy("message_id")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
        )
        if not (load_ids := self._listed.loads()) or not new_counts.isEmpty():
            self._listed.append(new_counts, f"increment-{len(load_ids):06d}")
        for index, load_id in enumerate(self._listed.loads()):
            if load_id not in finished:
                source_df = ensure_parallelism(messages, "_metadata.row_index")
                yield load_id, self._rows_of(load_id, source_df, is_first=index == 0)

    def _rows_of(self, load_id: str, messages: DataFrame, is_first: bool) -> DataFrame:
        """Return a load's rows. A retry never has fewer tasks, so it overwrites earlier output."""
        planned = self._listed.read(with_load=True).filter(col("load") == load_id)
        row_count = planned.agg(F.sum("copies")).first()[0] or 0
        if is_first and row_count == messages.count():
            return messages
        num_tasks = (
            messages.rdd.getNumPartitions()
            if is_first
            else row_count // _ROWS_PER_TASK + 1
        )
        matched = messages.join(planned, "message_id").drop("load")
        return (
            latest(matched, ["message_id"], ["publish_time"])
            .selectExpr(
                "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK})) AS lot"
            )
            .repartition(num_tasks, "message_id", "lot")
            .selectExpr(
                "*", f"explode(sequence(1, least(copies - lot, {_COPIES_PER_CHUNK})))"
            )
            .select(messages.columns)
        )
