"""Tests for correction detection and correction delay."""

from datetime import date, timedelta

from streetpulse import plans
from streetpulse.settings import ROWS_PER_KEY
from tests.support.messages import NOON, iso, station_payload, write_tables
from tests.support.results import collect_sorted_tuples

# Each case uses a separate day. It pairs payload changes, keyed by seconds since the first message,
# with the expected (resent count, corrected count, seconds until the last change).
CASES = [
    (
        {0: {"free_bikes": 5}, 60: {"free_bikes": 9}, 36_000: {"free_bikes": 9}},
        (1, 1, 60),
    ),
    ({0: {"free_bikes": 5}, 60: {"free_bikes": 9}, 90: {"free_bikes": 5}}, (1, 1, 90)),
    ({0: {}, 30: {"status": "CLOSED"}}, (1, 1, 30)),
    ({0: {}, 45: {"empty_slots": None}}, (1, 1, 45)),
    ({0: {}, 30: {"name": "RENAMED"}}, (1, 0, None)),
    ({0: {}}, (0, 0, None)),
]


def test_correction_delay_is_measured_to_last_change(spark, tmp_path, configure):
    rows = [
        (
            day * 10**6 - offset_seconds,
            NOON + timedelta(day, offset_seconds),
            None,
            station_payload(timestamp=iso(NOON + timedelta(day)), **changes),
        )
        for day, (changes_by_offset, _) in enumerate(CASES)
        for offset_seconds, changes in changes_by_offset.items()
    ]
    data_dir = write_tables(tmp_path, station_messages=rows * 2)
    expected = [
        ("stations", date(2024, 10, 25 + day), 1, *metrics)
        for day, (_, metrics) in enumerate(CASES)
    ]
    assert collect_sorted_tuples(plans.correction_audit(spark, data_dir)) == expected
    configure(ROWS_PER_KEY, 2)
    assert collect_sorted_tuples(plans.correction_audit(spark, data_dir)) == expected
