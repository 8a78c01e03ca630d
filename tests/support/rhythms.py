"""Four days of synthetic data with daily seasonality and anomalies that can mislead a model."""

import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.messages import (
    counter,
    iso,
    station_payload,
    traffic_payload,
    write_tables,
)

FIRST_HOUR = datetime(2024, 10, 25)


def write_periodic_tables(output_dir: Path) -> str:
    rng = random.Random(2)

    def build_station_payload(entity_id: int, hour: int, time: str) -> str:
        baseline = min(
            max(round(10 + 8 * _daily_sine(hour + 6 * entity_id) + rng.gauss(0, 1)), 0),
            20,
        )
        count = rng.choice([baseline] * 200 + [None, -1, 2**62])
        return station_payload(
            id=f"s{entity_id}",
            timestamp=time,
            free_bikes=count,
            empty_slots=20 - baseline,
        )

    def build_traffic_payload(entity_id: int, hour: int, time: str) -> str:
        congestion = _daily_sine(2 * hour) + entity_id / 40 + rng.gauss(0, 0.2)
        status_code = rng.choice(
            [str((congestion > 0.5) + (congestion > 0.9))] * 50 + ["", "3"]
        )
        return traffic_payload(
            idtramo=str(entity_id), modified=time, estado=status_code
        )

    def build_intensity_payload(entity_id: int, hour: int, time: str) -> str:
        baseline = round(
            10 * entity_id * (1.2 + _daily_sine(hour)) * rng.uniform(0.9, 1.1)
        )
        value = (
            50_000 + 40 * hour
            if entity_id == 1
            else rng.choice([baseline] * 60 + [9e9, -4])
        )
        return counter(punto_medida=str(entity_id), modified=time, intensidad=value)

    def generate_messages(build_payload: Callable[[int, int, str], str]) -> list[tuple]:
        events = [
            (FIRST_HOUR, None),
            (FIRST_HOUR, build_payload(0, 0, "2031-01-01T00:00:00Z")),
        ]
        for entity_id in range(30):
            start_hour = 80 if entity_id == 29 else 0
            for hour in range(start_hour, 96):
                time = FIRST_HOUR + timedelta(hours=hour)
                events += [
                    (time, build_payload(entity_id, hour, iso(time)))
                ] * rng.choice([1] * 30 + [0, 2])
        return [
            (message_id, time, None, payload)
            for message_id, (time, payload) in enumerate(events)
        ]

    return write_tables(
        output_dir,
        station_messages=generate_messages(build_station_payload),
        traffic_messages=generate_messages(build_traffic_payload),
        intensity_messages=generate_messages(build_intensity_payload),
    )


def _daily_sine(hour: int) -> float:
    return math.sin(hour * math.pi / 12)
