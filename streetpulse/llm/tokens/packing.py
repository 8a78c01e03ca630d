"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It
spreads partially filled context windows (bins) over many fill levels, so that most documents fit
the remaining space of some window exactly.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from streetpulse.llm.common.corpus import select_id_and_text
from streetpulse.llm.common.tasks import broadcast_model, split_batches
from streetpulse.llm.tokens.encoding import BATCH_BYTES, ID_TYPE, TextEncoder

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, start: int, end: int | None = None) -> "Piece":
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


class OpenWindows:
    """A task's partially filled windows, with a histogram of their fill levels."""

    def __init__(self, capacity: int) -> None:
        self.count = 0
        self._capacity = capacity
        self._at_level = np.zeros(capacity + 1, dtype=np.int32)
        self._windows: defaultdict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimises the sum of squared counts.

        Level 0 opens a new window. Empty and full windows are not counted. Ties are broken by the
        highest fill level.
        """
        src_counts = self._at_level[: self._capacity - size + 1]
        dst_counts = self._at_level[size:]
        cost_deltas = 2 * (dst_counts - src_counts) + 2
        cost_deltas[0] -= 1
        cost_deltas[-1] -= 1
        cost_deltas[1:][src_counts[1:] == 0] = np.iinfo(cost_deltas.dtype).max
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add ``piece`` to a window at the best fill level, and return the window if it is full."""
        level = self.best_level(len(piece.ids))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self._at_level[level] += 1
        self.count += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """Flush all windows, filling the fullest ones with pieces from the emptiest.

        At most one document is split per window, and only the last window can be underfilled.
        """
        pending: list[Piece] = []
        while self.count or pending:
            level = self._levels()[-1] if self.count else 0
            window = self._take(level) if level else []
            free_space = self._capacity - level
            while free_space and (pending or self.count):
                pending = pending or self._take(self._levels()[0])
                piece = pending.pop()
                if len(piece.ids) > free_space:
                    pending.append(piece.cut(free_space))
                    piece = piece.cut(0, free_space)
                window.append(piece)
                free_space -= len(piece.ids)
            yield window

    def _levels(self) -> list[int]:
        return np.flatnonzero(self._at_level).tolist()

    def _take(self, level: int) -> list[Piece]:
        self._at_level[level] -= 1
        self.count -= 1
        return self._windows[level].pop()


def pack(
    documents: Iterable[Piece], capacity: int, max_open_windows: int
) -> Iterator[list[Piece]]:
    """Pack ``documents`` in input order, yielding each window as soon as it is complete."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            if full_window := windows.place(document.cut(start, start + capacity)):
                yield full_window
        if windows.count >= max_open_windows:
            yield from windows.close()
    yield from windows.close()


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 4096,
    max_open_windows: int = 4096,
) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian
    unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Each input partition is packed independently to avoid a shuffle, and in document id order so
    that task retries are deterministic. A document is split only if it exceeds ``capacity``, or to
    fill free space when the windows are flushed: at the end of a partition, or on reaching
    ``max_open_windows``. Each flush produces at most one underfilled sequence.

    Every row is packed, including duplicates and rows with a null id. Null or empty text is encoded
    as just the end token. An empty input produces no rows.
    """
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        windows = pack(
            _encode_documents(chain([first], batches), broadcast_encoder.value),
            capacity,
            max_open_windows,
        )
        sequences = enumerate(windows, start=first["partition"][0].as_py() << 32)
        yield from map(_build_piece_batch, batched(sequences, _SEQUENCES_PER_BATCH))

    return (
        select_id_and_text(documents)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return ``ids``, padded to ``capacity``, and ``piece_lengths`` for each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding)
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("parts.length").alias("piece_lengths"),
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[Piece]:
    for batch in split_batches(batches, BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            yield Piece(doc_id, len(token_ids), 0, token_ids)


def _build_piece_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in sequences:
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
