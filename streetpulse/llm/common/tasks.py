"""Helpers for running NumPy inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, floor, lit, spark_partition_id

from streetpulse.llm.common.arrays import lengths_to_offsets, run_offsets

# Process text in slices of about this size so that the arrays stay in the CPU cache.
SLICE_BYTES = 1 << 20

# Chunk size for summing arrays, and the number of tasks combined per first-stage reducer.
_VALUES_PER_CHUNK = 1 << 14
_TASKS_PER_REDUCER = 256


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents, it uses on the order of a hundred megabytes
    of off-heap memory per task.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 4 * SLICE_BYTES)


def slice_by_size(column: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_size`` bytes or list elements. Values are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(column).fill_null(0).to_numpy() + 16)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // target_size).tolist())
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_size`` bytes of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["text"], target_size)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF applying ``func`` to about ``target_size`` bytes of text at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_size(texts, target_size)]
        )

    return arrow_udf(apply_in_slices, return_type)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by ``keys``. Group sizes must be bounded.

    For many tiny groups this is far cheaper than ``applyInArrow``, which sends each separately.
    """
    for _, runs in groupby(_iter_key_runs(batches, keys), key=itemgetter(0)):
        yield pa.concat_batches([run for _, run in runs])


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sum_over_texts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum statistics of a fixed ``shape`` over the ``text`` column.

    ``accumulate(totals, texts)`` adds a batch's statistics to the partition's totals in place. These
    partial sums are chunked and aggregated in two shuffles, so only the final array reaches the
    driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in split_batches(batches):
            accumulate(totals, batch["text"])
        for start in range(0, totals.size, _VALUES_PER_CHUNK):
            yield _build_chunk_batch(
                start, totals.ravel()[start : start + _VALUES_PER_CHUNK]
            )

    schema = "start bigint, values binary"
    chunks_df = df.select("text").mapInArrow(sum_partition, schema)
    for reducer_id in (floor(spark_partition_id() / _TASKS_PER_REDUCER), lit(0)):
        shuffled_df = chunks_df.withColumn("team", reducer_id).repartition(
            "start", "team"
        )
        chunks_df = shuffled_df.sortWithinPartitions("start").mapInArrow(
            _sum_chunks, schema
        )
    result = np.zeros(shape)
    for start, values in chunks_df.collect():
        result.ravel()[start : start + _VALUES_PER_CHUNK] = np.frombuffer(values)
    return result


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (start,), runs in groupby(
        _iter_key_runs(batches, ["start"]), key=itemgetter(0)
    ):
        chunks = (
            np.frombuffer(values.as_buffer())
            for _, run in runs
            for values in run["values"]
        )
        yield _build_chunk_batch(start, sum(chunks))


def _build_chunk_batch(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "values": [values.tobytes()]})


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(run_offsets(*key_columns).tolist()):
            yield tuple(column[start] for column in key_columns), batch[start:end]


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
