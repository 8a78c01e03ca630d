"""Ways for a task to hand bulk requests to a document index."""

import hashlib
import json
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from typing import NamedTuple, Protocol
from urllib.parse import quote

from pyarrow import fs

# HTTP statuses after which the same request may succeed: timeouts, overload and outages.
RETRYABLE_STATUSES = frozenset({408, 429, 500, 502, 503, 504})


class IndexResult(NamedTuple):
    """What the index did with one document, as an HTTP status."""

    status: int
    error: str | None = None


# Sends one request of JSON documents and returns an outcome for each, in order.
SendFn = Callable[[list[bytes]], list[IndexResult]]


class Transport(Protocol):
    """The connection settings of an index. It is pickled and connected inside each task."""

    def connect(self, index: str, sender: str) -> AbstractContextManager[SendFn]:
        """Open ``index`` for one task. Attempts at the same task have the same ``sender``."""


@dataclass(frozen=True)
class FolderTransport:
    """Indexes as folders of JSON lines under ``root``, on storage that all executors share.

    A task's documents appear together when it succeeds, under a name that a repeat of the task
    takes over, so lost executors neither drop nor double documents.
    """

    root: str

    @contextmanager
    def connect(self, index: str, sender: str) -> Iterator[SendFn]:
        files, folder = fs.FileSystem.from_uri(f"{self.root}/{index}")
        files.create_dir(folder)
        draft = f"{folder}/_{sender}-{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as output:

            def send(documents: list[bytes]) -> list[IndexResult]:
                output.write(b"\n".join(documents) + b"\n")
                return [IndexResult(HTTPStatus.CREATED)] * len(documents)

            yield send
        files.move(draft, f"{folder}/{sender}.json")


@dataclass(frozen=True)
class HttpTransport:
    """A search cluster at ``url`` that speaks the newline-delimited ``_bulk`` protocol.

    By default the cluster assigns the document ids, so a repeated task delivers its documents
    again. With ``ids_from_content`` a document's id is its hash, and the index keeps it once.
    A request that the cluster finds too large is sent in halves.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 60.0
    ids_from_content: bool = False

    @contextmanager
    def connect(self, index: str, sender: str) -> Iterator[SendFn]:
        yield partial(self._send, f"{self.url.rstrip('/')}/{quote(index)}/_bulk")

    def _action(self, document: bytes) -> bytes:
        if not self.ids_from_content:
            return b'{"index":{}}'
        return b'{"index":{"_id":"%s"}}' % hashlib.sha256(document).hexdigest().encode()

    def _send(self, address: str, documents: list[bytes]) -> list[IndexResult]:
        try:
            return self._post(address, documents)
        except urllib.error.HTTPError as refusal:
            if refusal.code in RETRYABLE_STATUSES or refusal.code >= 500:
                raise
            if refusal.code != HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
                raise RuntimeError(
                    f"{address} refused the whole request: {refusal}"
                ) from refusal
            if len(documents) == 1:
                return [IndexResult(refusal.code, str(refusal))]
        outcomes, middle = [], len(documents) // 2
        for half in (documents[:middle], documents[middle:]):
            try:
                outcomes += self._send(address, half)
            except OSError as outage:
                # Only this half may be repeated, as the other can have arrived.
                outcomes += [
                    IndexResult(HTTPStatus.SERVICE_UNAVAILABLE, str(outage))
                ] * len(half)
        return outcomes

    def _post(self, address: str, documents: list[bytes]) -> list[IndexResult]:
        body = b"".join(
            b"%s\n%s\n" % (self._action(document), document) for document in documents
        )
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        request = urllib.request.Request(address, body, headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            items = [item["index"] for item in json.load(response)["items"]]
        return [
            IndexResult(
                item["status"], json.dumps(item["error"]) if "error" in item else None
            )
            for item in items
        ]
