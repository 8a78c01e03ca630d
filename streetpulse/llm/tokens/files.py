"""Store a tokenized corpus as compressed binary files, ordered by document id.

A corpus folder contains ``*.pfor`` files and a Parquet ``manifest`` that lists them. Tasks write to
unique file names and the manifest is committed last, so orphaned files from failed or retried tasks
are never read. The file format is little-endian:

    header      magic bytes, document count, and a CRC-32 checksum of the rest of the file
    documents   per document: id, id validity flag, and token count
    ids         the token ids of all documents, as patched frame-of-reference blocks
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from streetpulse.llm.common.arrays import binary_array, lengths_to_offsets, run_offsets
from streetpulse.llm.common.corpus import select_id_and_text
from streetpulse.llm.common.tasks import broadcast_model, split_batches
from streetpulse.llm.tokens.encoding import BATCH_BYTES, TextEncoder
from streetpulse.llm.tokens.frame_of_reference import PackedValues, encode
from streetpulse.sinks.folders import Folder
from streetpulse.workspace import write_scratch_table

_MAGIC = b"PFORTOK1"
_HEADER_FORMAT = "<8sII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_TOKENS_PER_BATCH = 1 << 18


class TokenFile:
    """Reader for a token file that can decode any range of documents independently."""

    def __init__(self, content: bytes) -> None:
        magic, num_documents, checksum = struct.unpack_from(_HEADER_FORMAT, content)
        body = memoryview(content)[struct.calcsize(_HEADER_FORMAT) :]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("this is not a token file, or it is damaged")
        self._documents = np.frombuffer(body, _DOCUMENT_DTYPE, num_documents)
        self._ids = PackedValues(body[self._documents.nbytes :])
        self.offsets = lengths_to_offsets(self._documents["n_tokens"])

    def documents(self, start: int, end: int, file_start: int = 0) -> pa.RecordBatch:
        """Decode the documents in the index range ``[start, end)``."""
        metadata = self._documents[start:end]
        offsets = self.offsets[start : end + 1]
        ids = self._ids.read(offsets[0], offsets[-1])
        return pa.record_batch(
            {
                "doc_id": pa.array(metadata["doc_id"].copy(), mask=~metadata["has_id"]),
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(offsets - offsets[0], ids),
            }
        )


def write_token_files(
    documents: DataFrame,
    encoder: TextEncoder,
    folder: str,
    tokens_per_file: int = 1 << 22,
    percentile: float = 95,
) -> None:
    """Tokenize ``documents`` into files of about ``tokens_per_file`` tokens in a new ``folder``.

    ``folder`` is a URI accessible to both Spark and PyArrow, such as ``hdfs://`` or ``s3a://``.
    Raises ``FileExistsError`` if it already has a manifest. The manifest lists each ``file`` with
    its ``n_documents``, ``n_tokens`` and ``start``, the file's token offset within the corpus.

    Every row is written: null ids sort first, and rows with the same id are ordered by text. Null
    or empty text is encoded as just the end token. An empty input produces an empty manifest.
    """
    if Folder(documents.sparkSession, folder).has("manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_contents = _iter_file_contents(
            batches, broadcast_encoder.value, tokens_per_file
        )
        for file_index, (partition_id, metadata, ids) in enumerate(file_contents):
            file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.pfor"
            _write_file(folder, file_name, metadata, encode(ids, percentile))
            entry = {"partition": partition_id, "number": file_index, "file": file_name}
            counts = {"n_documents": len(metadata), "n_tokens": len(ids)}
            yield pa.RecordBatch.from_pylist([entry | counts])

    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", spark_partition_id())
    )
    schema = "partition bigint, number bigint, file string, n_documents bigint, n_tokens bigint"
    files = write_scratch_table(sorted_docs.mapInArrow(write_partition, schema))
    _with_start_offsets(files).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus folder as one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` is the document's token offset within the corpus, and ``ids`` contains little-endian
    unsigned 32-bit integers. A corrupt file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile(stream.read())
            for start, end in pairwise(
                run_offsets(token_file.offsets[:-1] // _TOKENS_PER_BATCH)
            ):
                yield token_file.documents(start, end, entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    num_partitions = min(
        max(manifest.count(), 1), 4 * spark.sparkContext.defaultParallelism
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest.repartitionByRange(num_partitions, "start").mapInArrow(
        read_partition, schema
    )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, tokens_per_file: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the partition id, document metadata and token ids for each output file."""
    metadata_chunks, id_chunks = [], []
    for batch in split_batches(batches, min(BATCH_BYTES, tokens_per_file)):
        partition_id = batch["partition"][0].as_py()
        ids, offsets = encoder.encode(batch["text"])
        metadata = np.zeros(len(batch), _DOCUMENT_DTYPE)
        metadata["doc_id"] = batch["doc_id"].fill_null(0)
        metadata["has_id"], metadata["n_tokens"] = batch["doc_id"].is_valid(), np.diff(
            offsets
        )
        metadata_chunks.append(metadata)
        id_chunks.append(ids)
        if sum(map(len, id_chunks)) >= tokens_per_file:
            yield partition_id, np.concatenate(metadata_chunks), np.concatenate(
                id_chunks
            )
            metadata_chunks, id_chunks = [], []
    if metadata_chunks:
        yield partition_id, np.concatenate(metadata_chunks), np.concatenate(id_chunks)


def _write_file(
    folder: str, file_name: str, metadata: np.ndarray, packed_ids: bytes
) -> None:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    body = metadata.tobytes() + packed_ids
    with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
        stream.write(
            struct.pack(_HEADER_FORMAT, _MAGIC, len(metadata), zlib.crc32(body))
        )
        stream.write(body)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Compute each file's token offset from cumulative sums within and across partitions."""
    preceding_rows = Window.unboundedPreceding, -1
    base_offset = F.sum("total").over(
        Window.orderBy("partition").rowsBetween(*preceding_rows)
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("partition").orderBy("number").rowsBetween(*preceding_rows)
    )
    totals = files.groupBy("partition").agg(F.sum("n_tokens").alias("total"))
    start = zeroifnull("before") + zeroifnull(local_offset)
    joined = files.join(
        totals.select("partition", base_offset.alias("before")), "partition"
    )
    return joined.select("file", "n_documents", "n_tokens", start.alias("start"))


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
