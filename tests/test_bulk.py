"""Tests for the bulk writer, using local transports and mocked responses instead of a server."""

import io
import json
import urllib.error
import urllib.request
from contextlib import contextmanager

import pytest

from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.bulk import REJECTION_SCHEMA, BulkPolicy, BulkSink
from streetpulse.sinks.transports import FolderTransport, HttpTransport, IndexResult
from tests.support.results import collect_sorted_tuples

NO_BACKOFF_POLICY = BulkPolicy(
    max_documents=3, max_bytes=40, attempts=3, first_pause_seconds=0
)


def test_requests_are_bounded_by_count_and_bytes():
    sizes = [1, 1, 1, 1, 39, 1, 100, 1]
    requests = NO_BACKOFF_POLICY.requests(b"x" * size for size in sizes)
    sizes_by_request = [list(map(len, request)) for request in requests]
    assert sizes_by_request == [[1, 1, 1], [1, 39], [1], [100], [1]]


def test_retries_only_transient_failures():
    statuses = {b"fine": [201], b"busy once": [429, 201], b"wrong": [400]}
    documents = list(statuses)

    def send(request):
        return [IndexResult(statuses[document].pop(0)) for document in request]

    failed = {
        document: result.status
        for document, result in NO_BACKOFF_POLICY.deliver(send, documents)
    }
    assert failed == {b"wrong": 400}
    assert not any(statuses.values())


def test_overload_retries_or_fails_task_without_data_loss():
    statuses = [429] * 6 + [201]
    policy = BulkPolicy(first_pause_seconds=0)
    assert (
        list(policy.deliver(lambda request: [IndexResult(statuses.pop(0))], [b"{}"]))
        == []
    )
    assert not statuses
    with pytest.raises(TimeoutError):
        list(NO_BACKOFF_POLICY.deliver(lambda request: [IndexResult(503)], [b"{}"]))


def test_splits_oversized_request_without_duplicates(monkeypatch):
    stored, fail_once_on = [], [b"3"]

    def fake_urlopen(request, timeout):
        documents = request.data.splitlines()[1::2]
        if sum(map(len, documents)) > 2:
            raise urllib.error.HTTPError(request.full_url, 413, "too large", {}, None)
        if fail_once_on and fail_once_on[0] in documents:
            raise ConnectionError(fail_once_on.pop())
        stored.extend(documents)
        return io.BytesIO(
            json.dumps(
                {"items": [{"index": {"status": 201}}] * len(documents)}
            ).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with HttpTransport("https://search.example").connect("roads", "task") as send:
        rejected = list(
            NO_BACKOFF_POLICY.deliver(send, [b"1", b"2", b"huge", b"3", b"4"])
        )
    assert [(document, result.status) for document, result in rejected] == [
        (b"huge", 413)
    ]
    assert stored == [b"1", b"2", b"3", b"4"]


@pytest.mark.parametrize("outages", [2, 3])
def test_retries_connection_errors_until_attempts_are_exhausted(outages):
    calls = []

    def send(request):
        calls.append(request)
        if len(calls) <= outages:
            raise ConnectionError
        return [IndexResult(201)]

    if outages < NO_BACKOFF_POLICY.attempts:
        assert list(NO_BACKOFF_POLICY.deliver(send, [b"{}"])) == []
    else:
        with pytest.raises(ConnectionError):
            list(NO_BACKOFF_POLICY.deliver(send, [b"{}"]))
    assert calls == [[b"{}"]] * 3


def test_raises_when_response_omits_documents():
    with pytest.raises(ValueError):
        list(
            NO_BACKOFF_POLICY.deliver(lambda request: [IndexResult(201)], [b"1", b"2"])
        )


def test_retried_task_overwrites_its_own_documents(tmp_path):
    transport = FolderTransport(str(tmp_path))
    with pytest.raises(KeyboardInterrupt), transport.connect("index", "task") as send:
        send([b"lost"])
        raise KeyboardInterrupt
    assert not list(tmp_path.glob("index/*.json"))
    for _ in range(2):
        with transport.connect("index", "task") as send:
            send([b"1", b"2"])
    assert [file.read_text() for file in tmp_path.glob("index/*.json")] == ["1\n2\n"]


def test_http_transport_follows_bulk_protocol(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        items = [
            {"index": {"status": 201}},
            {"index": {"status": 400, "error": {"type": "shape"}}},
        ]
        return io.BytesIO(json.dumps({"items": items}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with HttpTransport("https://search.example/").connect("roads", "task") as send:
        assert send([b'{"a":1}', b'{"a":2}']) == [
            IndexResult(201),
            IndexResult(400, '{"type": "shape"}'),
        ]
    assert requests[0].full_url == "https://search.example/roads/_bulk"
    assert requests[0].data == b'{"index":{}}\n{"a":1}\n{"index":{}}\n{"a":2}\n'

    with HttpTransport("https://search.example", ids_from_content=True).connect(
        "r", "t"
    ) as send:
        send([b'{"a":1}', b'{"a":2}', b'{"a":1}'])
    ids = [
        json.loads(action)["index"]["_id"]
        for action in requests[1].data.splitlines()[::2]
    ]
    assert ids[0] == ids[2] != ids[1]


@pytest.mark.parametrize(
    ("status", "error"),
    [(503, OSError), (429, OSError), (408, OSError), (403, RuntimeError)],
)
def test_only_transient_http_errors_are_retryable(monkeypatch, status, error):
    def fake_urlopen(request, timeout):
        raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with HttpTransport("https://search.example").connect("roads", "task") as send:
        with pytest.raises(error):
            send([b"{}"])


def test_sink_writes_nulls_records_rejections_and_skips_completed_load(spark, tmp_path):
    class RejectingTransport(FolderTransport):
        @contextmanager
        def connect(self, index, sender):
            with super().connect(index, sender) as send:
                yield lambda request: [
                    (
                        IndexResult(400, "no")
                        if b"bad" in document
                        else send([document])[0]
                    )
                    for document in request
                ]

    rejections = AppendTable(spark, str(tmp_path / "refused"), REJECTION_SCHEMA)
    sink = BulkSink(
        "roads", RejectingTransport(str(tmp_path)), rejections, NO_BACKOFF_POLICY
    )
    df = spark.createDataFrame(
        [(1, "é\n"), (2, None), (3, "bad")], ["message_id", "name"]
    )
    sink.append(df, "load")
    sink.append(df.coalesce(1), "load")

    stored = [
        line
        for file in tmp_path.glob("roads/*.json")
        for line in file.read_text().split()
    ]
    assert sorted(stored) == ['{"name":"é\\n"}', '{"name":null}']
    assert collect_sorted_tuples(rejections.read()) == [
        ("roads", '{"name":"bad"}', 400, "no")
    ]
