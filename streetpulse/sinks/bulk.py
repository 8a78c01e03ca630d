"""Write rows to a document index in bulk requests, sent from all partitions in parallel."""

import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.transports import (
    RETRYABLE_STATUSES,
    IndexResult,
    SendFn,
    Transport,
)

REJECTION_SCHEMA = "index string, document string, status bigint, error string"

_REJECTION_ARROW_SCHEMA = pa.schema(
    {
        "index": pa.string(),
        "document": pa.string(),
        "status": pa.int64(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class BulkPolicy:
    """Size limits, retry count and exponential backoff settings for bulk requests."""

    max_documents: int = 1_000
    max_bytes: int = 5 * 2**20
    attempts: int = 12
    first_pause_seconds: float = 0.25
    longest_pause_seconds: float = 30.0

    def requests(self, documents: Iterable[bytes]) -> Iterator[list[bytes]]:
        """Batch documents into requests. A document over ``max_bytes`` gets its own request."""
        request, size = [], 0
        for document in documents:
            is_full = (
                len(request) >= self.max_documents
                or size + len(document) > self.max_bytes
            )
            if request and is_full:
                yield request
                request, size = [], 0
            request.append(document)
            size += len(document)
        if request:
            yield request

    def deliver(
        self, send: SendFn, documents: list[bytes]
    ) -> Iterator[tuple[bytes, IndexResult]]:
        """Send a request, retry transient failures, and yield permanent failures.

        If the index stays unreachable or overloaded, the task fails, since the documents are not
        the cause. The load then remains uncommitted and is retried.
        """
        for attempt in range(1, self.attempts + 1):
            is_last_attempt = attempt == self.attempts
            try:
                results = zip(documents, send(documents), strict=True)
            except OSError:
                if is_last_attempt:
                    raise
            else:
                documents = []
                for document, result in results:
                    if result.status in RETRYABLE_STATUSES:
                        documents.append(document)
                    elif result.status >= 300:
                        yield document, result
                if not documents:
                    return
                if is_last_attempt:
                    raise TimeoutError(
                        f"the index stays too busy for {len(documents)} documents"
                    )
            backoff_seconds = self.first_pause_seconds * 2 ** (attempt - 1)
            time.sleep(min(backoff_seconds, self.longest_pause_seconds))


@dataclass(frozen=True)
class BulkSink:
    """Appends rows to an index as JSON documents, including null fields.

    Attributes:
        refusals: Table of permanently rejected documents. It also serves as the commit log: a
            load recorded there is complete and is not sent again.
        omit: Index table metadata columns to exclude from the documents.
    """

    index: str
    transport: Transport
    refusals: AppendTable
    policy: BulkPolicy = BulkPolicy()
    omit: Sequence[str] = ("message_id", "lat", "lon")

    def append(self, df: DataFrame, load: str) -> None:
        document = to_json(struct("*"), {"ignoreNullFields": "false"})
        documents = df.drop(*self.omit).select(
            document.cast("binary").alias("document")
        )
        send_partition = partial(
            _send_partition, self.transport, self.policy, self.index, load
        )
        self.refusals.append(
            documents.mapInArrow(send_partition, REJECTION_SCHEMA), load
        )


def _send_partition(
    transport: Transport,
    policy: BulkPolicy,
    index: str,
    load: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = (
        document for batch in batches for document in batch["document"].to_pylist()
    )
    with transport.connect(index, f"{load}-{TaskContext.get().partitionId()}") as send:
        for request in policy.requests(documents):
            rejections = [
                {"index": index, "document": document.decode(), **result._asdict()}
                for document, result in policy.deliver(send, request)
            ]
            if rejections:
                yield pa.RecordBatch.from_pylist(rejections, _REJECTION_ARROW_SCHEMA)
