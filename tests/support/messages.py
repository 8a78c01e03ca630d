"""Builders for payloads and input tables. Names are made up for the tests; positions are real."""

import json
import shutil
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 10, 25, 12)

# Sentinel value that removes a key from the payload.
ABSENT = object()

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_TYPE = pa.string()
_MESSAGE_FIELDS = {
    "message_id": pa.int64(),
    "publish_time": _TIMESTAMP_TYPE,
    "message_key": _STRING_TYPE,
    "payload": _STRING_TYPE,
}
_OUTLINE = pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()}))
TABLE_COLUMNS = {
    "traffic_messages": _MESSAGE_FIELDS,
    "parking_messages": _MESSAGE_FIELDS,
    "intensity_messages": _MESSAGE_FIELDS,
    "lane_messages": _MESSAGE_FIELDS,
    "station_messages": _MESSAGE_FIELDS,
    "api_snapshots": {
        "snapshot_id": pa.int64(),
        "feed": _STRING_TYPE,
        "fetched_at": _TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "body": _STRING_TYPE,
    },
    "dead_letters": {
        "message_id": pa.int64(),
        "feed": _STRING_TYPE,
        "publish_time": _TIMESTAMP_TYPE,
        "payload_bytes": pa.binary(),
    },
    "map_areas": {
        "area_id": pa.int64(),
        "area_name": _STRING_TYPE,
        "outline": _OUTLINE,
    },
}


def iso(time: datetime) -> str:
    return time.isoformat() + "Z"


def traffic_payload(**changes) -> str:
    defaults = {
        "idtramo": "12",
        "denominacion": "CAMÍ DEL MOLÍ",
        "modified": "2024-10-25T13:58:04.634+02:00",
        "estado": "2",
        "coordinates": "[[725736.492,4372638.061],[725656.381,4372486.931]]",
        "uri": "urn:road:12",
    }
    return _build_payload(defaults, changes)


def parking_payload(**changes) -> str:
    defaults = {
        "type": "Feature",
        "properties": {"plazas": "8", "tipo": "Arco", "id": "31"},
        "geometry": {"type": "Point", "coordinates": [728356.435, 4371533.649]},
    }
    return _build_payload(defaults, changes)


def counter(**changes) -> str:
    defaults = {
        "modified": "2024-10-25T13:00:00+02:00",
        "intensidad": "57",
        "punto_medida": "4",
        "angulo": "090",
        "ycoord": "725877.215",
        "xcoord": "4373375.19",
        "uri": "urn:counter:4",
    }
    return _build_payload(defaults, changes)


def lane_payload(**changes) -> str:
    line = [[725988.92, 4374518.932], [725848.226, 4374645.306]]
    defaults = {
        "properties": {"estado": "1"},
        "geometry": {"type": "LineString", "coordinates": line},
    }
    return _build_payload(defaults, changes)


def station_payload(**changes) -> str:
    defaults = {
        "empty_slots": 9,
        "extra": {
            "address": "Plaça Nova, 1",
            "banking": True,
            "bonus": False,
            "slots": 16,
            "status": "OPEN",
            "uid": 5,
        },
        "free_bikes": 6,
        "id": "s5",
        "latitude": 39.47,
        "longitude": -0.38,
        "name": "PLAÇA_NOVA",
        "timestamp": "2024-10-25T11:59:00.250000Z",
    }
    return _build_payload(defaults, changes)


def messages(
    payloads: Iterable, publish_time: datetime = NOON, first_id: int = 1
) -> list[tuple]:
    """Build message table rows with sequential message IDs."""
    return [
        (message_id, publish_time, None, payload)
        for message_id, payload in enumerate(payloads, first_id)
    ]


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    columns = TABLE_COLUMNS[table]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(output_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables to a data directory. Unspecified tables are written empty."""
    for table in TABLE_COLUMNS:
        write_rows(output_dir / f"{table}.parquet", table, rows_by_table.get(table, ()))
    return str(output_dir)


def copy_with_modified_payloads(
    data_dir: str,
    output_dir: Path,
    table: str,
    mutate: Callable[[dict], None] = lambda body: None,
) -> str:
    """Copy a data directory, reversing one table's rows and mutating its payloads in place."""
    for name in TABLE_COLUMNS:
        shutil.copyfile(f"{data_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    rows = pq.read_table(output_dir / f"{table}.parquet").to_pylist()[::-1]
    for row in rows:
        with suppress(ValueError, TypeError, KeyError):
            body = json.loads(row["payload"])
            mutate(body)
            row["payload"] = json.dumps(body)
    write_rows(
        output_dir / f"{table}.parquet", table, [tuple(row.values()) for row in rows]
    )
    return str(output_dir)


def _build_payload(defaults: dict, changes: dict) -> str:
    """Apply each change to the first matching key, top-level or one level deep, and return JSON."""
    for key, value in changes.items():
        candidates = [
            defaults,
            *(child for child in defaults.values() if isinstance(child, dict)),
        ]
        parent = next(
            (candidate for candidate in candidates if key in candidate), defaults
        )
        if value is ABSENT:
            del parent[key]
        else:
            parent[key] = value
    return json.dumps(defaults, ensure_ascii=False)
