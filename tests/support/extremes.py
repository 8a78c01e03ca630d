"""Generate a synthetic dataset of valid messages with extreme boundary values."""

import json
import math
from datetime import timedelta
from itertools import cycle
from pathlib import Path

from tests.support.messages import (
    NOON,
    counter,
    iso,
    lane_payload,
    parking_payload,
    station_payload,
    traffic_payload,
    write_tables,
)

_INT64_MAX = 2**63 - 1
_TIMES = [
    *("0001-01-02T00:00:00Z", "1582-10-10T12:00:00Z", "1969-12-31T23:59:59.999999Z"),
    *(iso(NOON - timedelta(minutes=30 * n)) for n in range(144)),
    "9999-12-30T23:59:59.999999Z",
]
_POINTS = [
    [100_000, 0],
    [999_999.999, 10_000_000],
    [500_000, 10_000_000],
    [500_000, 0],
    [1e5, 1e7],
]
_POSITIONS = [
    (90, 180),
    (-90, -180),
    (0, -3),
    (0.0001, -3),
    (1e300, -1e300),
    (400, 5e-324),
]
_COUNTS = [_INT64_MAX, _INT64_MAX, 0, 0, 0, -_INT64_MAX - 1, 3]
_MEASURES = ["1.7e308", "1.7e308", "-1.7e308", "5e-324", "-0", "0", "12"]


def write_extreme_tables(data_dir: Path) -> str:
    points = cycle(_POINTS)
    counts = cycle(_COUNTS)
    measures = cycle(_MEASURES)
    status_codes = cycle(["2", "2", "2", "2", str(_INT64_MAX), "3", "0"])

    def make_line() -> list:
        return [next(points), next(points)]

    station_payloads = [
        station_payload(
            id=str(n),
            timestamp=time,
            latitude=lat,
            longitude=lon,
            free_bikes=next(counts),
            empty_slots=next(counts),
            slots=next(counts),
        )
        for n, (lat, lon) in enumerate(_POSITIONS)
        for time in _TIMES
    ]
    traffic_payloads = [
        traffic_payload(
            idtramo=segment_id,
            modified=time,
            estado=next(status_codes),
            coordinates=json.dumps(make_line()),
        )
        for segment_id in ("\0", "x" * 40_000)
        for time in _TIMES
    ]
    intensity_payloads = [
        counter(
            punto_medida=str(n),
            modified=time,
            intensidad=next(measures),
            ycoord=x,
            xcoord=y,
        )
        for n, (x, y) in enumerate(_POINTS)
        for time in _TIMES
    ]
    parking_payloads = [
        parking_payload(id=str(n), plazas=next(measures), coordinates=next(points))
        for n in range(30)
    ]
    areas = [
        (
            n,
            None,
            [
                {"lon": x, "lat": y}
                for x, y in ((-size, -size), (size, -size), (0.0, size))
            ],
        )
        for n, size in enumerate(
            [0.0, 1e-300, 500.0, 1e290, 1.7e308, math.inf, math.nan]
        )
    ]
    return write_tables(
        data_dir,
        station_messages=_make_message_rows(
            [*station_payloads, station_payload().replace("39.47", "1e999")]
        ),
        traffic_messages=_make_message_rows(traffic_payloads),
        intensity_messages=_make_message_rows(intensity_payloads),
        parking_messages=_make_message_rows(parking_payloads),
        lane_messages=_make_message_rows(
            [
                lane_payload(coordinates=make_line(), estado=next(status_codes))
                for _ in range(5)
            ]
        ),
        api_snapshots=[
            (
                _INT64_MAX,
                "traffic",
                NOON,
                200,
                f"[{traffic_payloads[0]}, {traffic_payloads[-1]}]",
            )
        ],
        dead_letters=[(0, "stations", NOON, station_payloads[0].encode())],
        map_areas=areas,
    )


def _make_message_rows(payloads: list[str]) -> list[tuple]:
    return [
        (
            _INT64_MAX - n if n % 2 else n - _INT64_MAX - 1,
            NOON - timedelta(days=n % 4),
            None,
            payload,
        )
        for n, payload in enumerate(payloads)
    ]
