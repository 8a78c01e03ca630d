"""An LSM-style table for streaming jobs, where batch cost scales with batch size, not table size.

Each load appends one sorted Parquet *run*, and runs are merged on read with the table's
``combine``. Tiered compaction merges eight runs of one tier into one run of the next, so each row
is rewritten once per tier and the run count stays low. Runs are sorted by a numeric sort key,
``place``, such as the event time. Lookups filter on the key ranges that the batch touches, so
Parquet statistics skip the remaining data, even for late rows or incorrect timestamps.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from streetpulse.sinks.versioned_table import VersionedTable
from streetpulse.workspace import cached

# A single sort key, or the inclusive bounds of a sort key range.
Span = Column | tuple[Column, Column]

_RUNS_PER_TIER = 8
_ROWS_PER_PAGE = 2_000

# A lookup collects at most _MAX_RANGES ranges, then merges the closest ones to fit _MAX_FILTERS.
_MAX_RANGES = 4_096
_MAX_FILTERS = 32


class ChangeTable:
    """An append-only table whose rows are merged by ``combine`` on read and during compaction.

    ``combine`` takes and returns the table's columns plus ``version``, which increases with each
    load. It must be associative: pre-combining consecutive loads must not change its result. Rows
    that it merges must have the same sort key (``place``).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        place: Span,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.columns = StructType.fromDDL(schema).names
        storage_schema = (
            f"{schema}, version bigint, first_place bigint, last_place bigint"
        )
        self._runs = VersionedTable(spark, path, storage_schema, lit(None))
        self._place, self._combine = _ends(place), combine

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later loads do not affect."""
        return self._combined(self._scan(self._runs.partitions)).select(self.columns)

    def near(self, df: DataFrame, key_range: Span | None = None) -> DataFrame:
        """Return stored rows whose sort key overlaps the ``key_range`` of any row in ``df``.

        ``key_range`` defaults to the table's sort key. The result may include additional rows.
        """
        runs = self._runs.partitions
        bounds = _ends(self._place if key_range is None else key_range)
        ranges = _stretches(df, *bounds) if runs else []
        return self._combined(self._scan(runs, ranges)).select(self.columns)

    def holds(self, load: str) -> bool:
        """Return whether ``load`` is the most recently appended load."""
        return self._runs.is_repeat(load)

    def append(self, df: DataFrame, load: str) -> None:
        """Append ``df`` atomically. Retrying the most recent load is a no-op."""
        if self.holds(load):
            return
        self._compact()
        versioned = df.select(
            *self.columns, lit(self._runs.version + 1).alias("version")
        )
        self._write(self._combine(versioned).hint("rebalance"), tier=0, load=load)

    def add_new(self, df: DataFrame, keys: Sequence[str], load: str) -> DataFrame:
        """Insert rows whose keys are not stored yet, and return the rows that the load inserted.

        ``df`` must be unique on ``keys``, which must be non-null and determine the sort key.
        """
        if not self._runs.partitions:
            self.append(df, load)
        elif not self.holds(load):
            with cached(df):
                self.append(df.join(self.near(df), list(keys), "left_anti"), load)
        return self._scan({max(self._runs.partitions)}).select(self.columns)

    def _scan(
        self, runs: set[str], ranges: list[tuple[int, int]] | None = None
    ) -> DataFrame:
        df = self._runs.read(runs)
        if ranges is None:
            return df
        predicates = (
            expr(f"last_place >= {lo}L AND first_place <= {hi}L") for lo, hi in ranges
        )
        return df.filter(reduce(or_, predicates, lit(False)))

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df.select(*self.columns, "version"))

    def _compact(self) -> None:
        while (
            len(latest_runs := sorted(self._runs.partitions)[-_RUNS_PER_TIER:])
            == _RUNS_PER_TIER
        ):
            tier, *other_tiers = {int(name.partition("-")[2]) for name in latest_runs}
            if other_tiers:
                return
            merged = self._combined(self._scan(set(latest_runs))).repartitionByRange(
                self._place[1]
            )
            self._write(merged, tier + 1, replacing=latest_runs)

    def _write(
        self,
        df: DataFrame,
        tier: int,
        replacing: Sequence[str] = (),
        load: str | None = None,
    ) -> None:
        first, last = self._place
        with_bounds = df.withColumns({"first_place": first, "last_place": last})
        run = with_bounds.to(self._runs.schema).sortWithinPartitions("last_place")
        writer = run.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        self._runs.put(f"{self._runs.version + 1:012d}-{tier}", writer, replacing, load)


def key_hash_bucket(*key: str) -> Column:
    """Return a 20-bit hash of the key columns, used as the sort key for rows with no timestamp."""
    return pmod(xxhash64(*key), 1 << 20)


def net_rows(changes: DataFrame) -> DataFrame:
    """Net insertions (``weight`` 1) against retractions (-1). For use as a ``combine``."""
    value_columns = changes.drop("weight", "version").columns
    net = changes.groupBy(*value_columns).agg(
        F.sum("weight").alias("weight"), latest_version()
    )
    return net.filter("weight != 0")


def latest_version() -> Column:
    """Return the maximum ``version`` of a group, for use in a ``combine`` aggregation."""
    return F.max("version").alias("version")


def _ends(span: Span) -> tuple[Column, Column]:
    return span if isinstance(span, tuple) else (span, span)


def _stretches(df: DataFrame, first: Column, last: Column) -> list[tuple[int, int]]:
    """Return at most ``_MAX_FILTERS`` key ranges that cover ``df``, split at the widest gaps."""
    for shift_bits in range(0, 64, 9):
        buckets = df.groupBy(shiftright(first, shift_bits)).agg(
            F.min(first), F.max(last)
        )
        if len(ranges := buckets.limit(_MAX_RANGES + 1).collect()) <= _MAX_RANGES:
            break
    starts, ends = (sorted(row[i] for row in ranges) for i in (1, 2))
    gaps = sorted((ends[i - 1] - starts[i], i) for i in range(1, len(ranges)))
    splits = sorted(i for gap, i in gaps[: _MAX_FILTERS - 1] if gap < -1)
    return [
        (starts[i], ends[j - 1])
        for i, j in zip([0, *splits], [*splits, len(ranges)])
        if ranges
    ]
