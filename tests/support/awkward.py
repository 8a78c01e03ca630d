"""Generate a small synthetic dataset of edge cases, including malformed records.

Timestamps fall on a 15-minute grid or one microsecond off it and span a DST transition.
Coordinates fall on a 10 m grid. As a result, time gaps and distances often land exactly on a
threshold, and ties are common.
"""

import json
import random
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.messages import (
    ABSENT,
    counter,
    lane_payload,
    parking_payload,
    station_payload,
    traffic_payload,
    write_tables,
)

START = datetime(2024, 10, 26, 18)
IDS = ["7", "07", "7 ", "", "a", "A", "Ａ", "\U0001f6b2", 7, None]

_EAST, _NORTH = 725_000, 4_372_000
_LAT, _LON = 39.468, -0.3844
_ONE_MICROSECOND = timedelta(microseconds=1)
_HOUR = timedelta(hours=1)
_DELAYS = (
    [0 * _HOUR] * 3
    + [_HOUR / 60] * 8
    + [2 * _HOUR, 2 * _HOUR + _ONE_MICROSECOND, -_ONE_MICROSECOND, 5 * _HOUR]
)
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"id": "7"',
    "{'id': '7'}",
    "{}",
]

TimedPayload = tuple[datetime, str]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    feeds = {
        "traffic": _simulate_deliveries(
            rng, _generate_histories(rng, _random_traffic_payload)
        ),
        "parking": _simulate_deliveries(
            rng, _listed(rng, _generate_rack_factories(rng))
        ),
        "intensity": _simulate_deliveries(
            rng, _generate_histories(rng, _random_counter_payload)
        ),
        "lanes": _simulate_deliveries(rng, _listed(rng, _generate_lane_factories(rng))),
        "stations": _simulate_deliveries(
            rng,
            [
                *_generate_histories(rng, _random_station_payload),
                *_generate_extra_stations(rng),
            ],
        ),
    }
    return write_tables(
        data_dir,
        traffic_messages=feeds["traffic"],
        parking_messages=feeds["parking"],
        intensity_messages=feeds["intensity"],
        lane_messages=feeds["lanes"],
        station_messages=feeds["stations"],
        api_snapshots=_generate_snapshots(rng, feeds),
        dead_letters=_generate_dead_letters(rng, feeds),
        map_areas=_generate_areas(rng),
    )


def _random_point(chance: random.Random, max_steps: int = 25) -> list[int]:
    return [
        _EAST + 10 * chance.randint(-max_steps, max_steps),
        _NORTH + 10 * chance.randint(-max_steps, max_steps),
    ]


def _random_line(chance: random.Random, spacing: int) -> list[list[int]]:
    """Return a polyline between two grid nodes, sometimes with a bend or a duplicate vertex."""
    max_steps = 500 // spacing
    x, y = (spacing * chance.randint(-max_steps, max_steps) for _ in range(2))
    dx, dy = (spacing * chance.randint(-1, 1) for _ in range(2))
    start = [_EAST + x, _NORTH + y]
    end = [_EAST + x + dx, _NORTH + y + dy]
    return [start, *chance.choice([[], [], [start], [_random_point(chance)]]), end]


def _random_position(chance: random.Random) -> dict:
    jittered = (
        _LAT + chance.uniform(-0.008, 0.008),
        _LON + chance.uniform(-0.01, 0.01),
    )
    lat, lon = chance.choice(
        [jittered] * 6 + [(_LAT, _LON)] * 4 + [(0, 0), (None, _LON)]
    )
    return {"latitude": lat, "longitude": lon}


def _random_traffic_payload(
    chance: random.Random, entity, time: str | None, mood: random.Random
) -> str:
    status_code = mood.choice(["2"] * 6 + ["0", "1", "3", "02", " 2", "", "9", 2])
    line_json = json.dumps(_random_line(mood, 500))
    return traffic_payload(
        idtramo=entity, modified=time, estado=status_code, coordinates=line_json
    )


def _random_counter_payload(
    chance: random.Random, entity, time: str | None, mood: random.Random
) -> str:
    base_intensity = mood.choice([0, 0, 3, 4, 5, 6, -2, 5.5])
    reading = chance.choice(
        [str(base_intensity)] * 20
        + [base_intensity, f" {base_intensity:.2f} ", "900", "1,5"]
    )
    easting, northing = map(str, _random_point(mood))
    return counter(
        punto_medida=entity,
        modified=time,
        intensidad=reading,
        ycoord=easting,
        xcoord=northing,
    )


def _random_station_payload(
    chance: random.Random, entity, time: str | None, mood: random.Random
) -> str:
    return station_payload(
        id=entity,
        timestamp=time,
        free_bikes=chance.choice([0] * 6 + [1, 2, 5, 9, 14, 15, -1, None]),
        empty_slots=chance.choice([0, 0, 1, 4, 7, 12, -3, None]),
        slots=chance.choice([16, 16, 16, None, ABSENT]),
        status=chance.choice(["OPEN"] * 12 + ["open", "CLOSED", None]),
        name=mood.choice(["Nord", "Nord", "nord", None]),
        **_random_position(mood),
    )


def _generate_histories(
    chance: random.Random, build_payload: Callable[..., str]
) -> Iterator[TimedPayload]:
    """Yield an event history for each entity, with runs of unchanged values.

    The data is skewed: the first entity accounts for about a third of the rows.
    """
    for entity in IDS:
        interval_minutes = (
            [5, 10, 15]
            if entity is IDS[0]
            else [0, 15, 30, 30, 30, 30, 45, 60, 60, 120, 135]
        )
        base_time, state_seed = START, 0.0
        while (
            base_time := base_time + timedelta(minutes=chance.choice(interval_minutes))
        ) < START + 40 * _HOUR:
            state_seed = chance.random() if chance.random() < 0.25 else state_seed
            event_time = base_time + chance.choice([0] * 6 + [1, -1]) * _ONE_MICROSECOND
            payload = build_payload(
                chance,
                entity,
                _random_timestamp_string(chance, event_time),
                random.Random(state_seed),
            )
            yield event_time + chance.choice(_DELAYS), payload


def _random_timestamp_string(chance: random.Random, event_time: datetime) -> str | None:
    valid_timestamps = [
        f"{event_time.isoformat()}Z",
        f"{(event_time + 2 * _HOUR).isoformat()}+02:00",
    ]
    wrong_year = f"{event_time.replace(year=1999).isoformat()}Z"
    return chance.choice(
        valid_timestamps * 40 + [wrong_year, event_time.isoformat(), None]
    )


def _generate_extra_stations(chance: random.Random) -> Iterator[TimedPayload]:
    for i in range(60):
        year = chance.choice([2024] * 9 + [2031])
        yield START, _random_station_payload(
            chance, f"s{i}", f"{year}-10-26T18:00:00Z", chance
        )


def _generate_rack_factories(chance: random.Random) -> Iterator[Callable[[], str]]:
    for entity in [*IDS, *map(str, range(100, 220))]:
        base_point = chance.choice(
            [[_EAST, _NORTH], _random_point(chance, 18), _random_point(chance, 18)]
        )
        point_variants = [base_point] * 12 + [
            [*base_point, 3],
            list(map(str, base_point)),
            _random_point(chance),
        ]
        yield lambda entity=entity, point_variants=point_variants: parking_payload(
            id=entity,
            plazas=chance.choice(["4"] * 8 + ["4.0", 6, ""]),
            tipo=chance.choice(["Arco"] * 8 + ["arco", "", None]),
            coordinates=chance.choice(point_variants),
        )


def _generate_lane_factories(chance: random.Random) -> Iterator[Callable[[], str]]:
    lines = [_random_line(chance, 100) for _ in range(110)]
    for line in [*lines, lines[0][::-1], [], [_random_point(chance)]]:
        line_variants = [line] * 6 + [[[x + 0.0002, str(y), 1] for x, y in line]]
        yield lambda line_variants=line_variants: lane_payload(
            coordinates=chance.choice(line_variants),
            estado=chance.choice(["1"] * 6 + ["2", "", None]),
        )


def _listed(
    chance: random.Random, payload_factories: Iterator[Callable[[], str]]
) -> Iterator[TimedPayload]:
    """Yield daily snapshot payloads, skipping one day and randomly omitting entities."""
    for build_payload in payload_factories:
        for day in (23, 24, 24, 26, 27):
            if chance.random() < 0.7:
                yield datetime(
                    2024, 10, day, chance.choice([0, 0, 23])
                ), build_payload()


def _simulate_deliveries(
    chance: random.Random, messages: Iterator[TimedPayload]
) -> list[tuple]:
    messages = [*messages, *((START, payload) for payload in _MALFORMED_PAYLOADS)]
    message_ids = chance.sample(range(len(messages)), len(messages))
    rows = [
        (message_id, time, "hint", payload)
        for message_id, (time, payload) in zip(message_ids, messages)
    ]
    rows += chance.sample(rows, len(rows) // 10) + [rows[0]] * 40
    chance.shuffle(rows)
    return rows


def _generate_snapshots(
    chance: random.Random, feeds: dict[str, list[tuple]]
) -> list[tuple]:
    envelopes = {"parking": '{"features": %s}', "lanes": '{"features": %s}'}
    envelopes["stations"] = '{"network": {"stations": %s}}'
    snapshot_only_payloads = {
        "traffic": traffic_payload(),
        "intensity": counter(),
        "stations": station_payload(),
    }
    responses = [
        ("weather", 200, "[{}]"),
        ("traffic", None, None),
        ("lanes", 200, "[{}]"),
    ]
    for feed, rows in feeds.items():
        well_formed_payloads = [
            row[3] for row in rows if row[3] not in _MALFORMED_PAYLOADS
        ]
        edge_case_payloads = [
            "null",
            "3",
            "[]",
            "{}",
            json.dumps(well_formed_payloads[0]),
            snapshot_only_payloads.get(feed, "true"),
        ]
        for _ in range(6):
            elements = chance.sample(well_formed_payloads, 12) + chance.choices(
                edge_case_payloads, k=4
            )
            body = envelopes.get(feed, "%s") % f"[{', '.join(elements)}]"
            responses.append((feed, 200, body))
        responses += [
            (feed, 500, body),
            (feed, 200, body[:-1]),
            (feed, 200, body + " and more"),
        ]
    chance.shuffle(responses)
    return [
        (snapshot_id, feed, START + chance.randint(0, 2) * _HOUR, status, body)
        for snapshot_id, (feed, status, body) in enumerate(responses)
    ]


def _generate_dead_letters(
    chance: random.Random, feeds: dict[str, list[tuple]]
) -> list[tuple]:
    dead_letters = [(1, "Traffic", START, b"{}")]
    for feed, rows in feeds.items():
        for original_id, time, _, payload in chance.sample(sorted(set(rows)), 20):
            message_id = original_id + chance.choice([0, 10_000])
            dead_letters.append((message_id, feed, time, (payload or "").encode()))
        dead_letters += [
            (-1, feed, START, None),
            (-2, feed, START, station_payload().encode("latin-1")),
        ]
    return dead_letters + dead_letters[::7]


def _generate_areas(chance: random.Random) -> list[tuple]:
    def random_vertex(max_offset: float) -> dict:
        lon_offset = chance.uniform(-max_offset, max_offset)
        lat_offset = chance.uniform(-max_offset, max_offset)
        return {"lon": _LON + lon_offset, "lat": _LAT + lat_offset}

    sizes = [0.001, 0.01, 45] * 6
    rings = [
        [random_vertex(size) for _ in range(chance.randint(3, 9))] for size in sizes
    ]
    rings += [rings[0][::-1], [*rings[1], rings[1][0]], [random_vertex(1)] * 3]
    rings += [None, [], rings[0][:2], [*rings[0], None], [*rings[0], {"lon": 0.0}]]
    return [
        (area_id, chance.choice(["Centre", None]), ring)
        for area_id, ring in enumerate(rings)
    ]
