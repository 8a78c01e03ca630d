"""Fuzz tests comparing the decoder with a pure-Python reference on randomly corrupted payloads."""

import json
import math
import random
import re

import pytest

from streetpulse.feeds import INTENSITY, LANES, PARKING, STATIONS, TRAFFIC
from streetpulse.sources.snapshots import parse_snapshots
from tests.support.messages import (
    counter,
    lane_payload,
    parking_payload,
    station_payload,
    traffic_payload,
)

VALID_PAYLOADS = {
    TRAFFIC: traffic_payload(),
    PARKING: parking_payload(),
    INTENSITY: counter(),
    LANES: lane_payload(),
    STATIONS: station_payload(),
}
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -7,
    2.5,
    2**63,
    700_000,
    "",
    " 700000 ",
    "4e6",
    "x",
    "9" * 20,
]
EDGE_CASE_VALUES += [
    [],
    {},
    [700_000, 5],
    [[700_000, "5"]],
    "[[700000,5]]",
    {"a": [None]},
]


def corrupt_payload(rng: random.Random, text: str) -> str:
    """Replace or delete up to two values, and sometimes corrupt a character as well."""
    root = [json.loads(text)]
    for _ in range(rng.randint(0, 2)):
        parent, key = root, 0
        while (
            parent[key] and isinstance(parent[key], dict | list) and rng.random() < 0.85
        ):
            parent = parent[key]
            key = rng.choice(
                list(parent) if isinstance(parent, dict) else range(len(parent))
            )
        if parent is not root and rng.random() < 0.15:
            del parent[key]
        else:
            parent[key] = json.loads(json.dumps(rng.choice(EDGE_CASE_VALUES)))
    text = json.dumps(root[0], indent=rng.choice([None, 1]))
    if rng.random() < 0.4:
        index = rng.randrange(len(text))
        text = text[:index] + rng.choice(["", *'{}[]",:0.e-\\ \n']) + text[index + 1 :]
    return text


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def as_decimal(value) -> float:
    is_decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", as_text(value) or ""
    )
    return float(as_text(value)) if is_decimal else math.nan


def is_point(value) -> bool:
    if not isinstance(value, list) or len(value) < 2:
        return False
    return 1e5 <= as_decimal(value[0]) < 1e6 and 0 <= as_decimal(value[1]) <= 1e7


def is_line(value) -> bool:
    return isinstance(value, list) and all(map(is_point, value))


def is_status(value) -> bool:
    return value is not None and not (
        as_text(value).isdigit() and int(as_text(value)) >= 2**63
    )


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def find_schema_errors(body: dict, template: dict):
    """Yield errors for missing keys and type mismatches, using a valid payload as the template."""
    for key in template.keys() - {"slots"}:
        value = body.get(key)
        expected_type = type(template[key])
        allowed_types = {
            float: (int, float),
            int: (int,),
            bool: (bool,),
            dict: (dict,),
        }.get(expected_type)
        if key not in body or (expected_type is dict and value is None):
            yield "missing_field"
        elif value is not None and allowed_types and type(value) not in allowed_types:
            yield "bad_json"
        elif (
            expected_type is int and value is not None and not -(2**63) <= value < 2**63
        ):
            yield "bad_json"
        elif expected_type is dict:
            yield from find_schema_errors(value, template[key])


def expected_rejection_reason(feed, body) -> str | None:
    if not isinstance(body, dict):
        return "bad_json"
    if errors := set(find_schema_errors(body, json.loads(VALID_PAYLOADS[feed]))):
        return min(errors)
    fields = (
        {**body, **body["properties"], **body["geometry"]}
        if feed in (PARKING, LANES)
        else body
    )
    if feed in (TRAFFIC, LANES):
        raw_coordinates = fields["coordinates"]
        line = (
            raw_coordinates
            if feed is LANES
            else try_parse_json(as_text(raw_coordinates)) or None
        )
        checks = {
            "bad_geometry": is_line(line),
            "bad_status": is_status(fields["estado"]),
        }
    elif feed in (PARKING, INTENSITY):
        point = (
            fields["coordinates"]
            if feed is PARKING
            else [fields["ycoord"], fields["xcoord"]]
        )
        metric_value = as_decimal(fields[feed.metric])
        checks = {
            "bad_geometry": is_point(point),
            "bad_number": math.isfinite(metric_value),
        }
    else:
        checks = {}
    return next((reason for reason, passed in checks.items() if not passed), None)


def parse_first_json_value(text: str):
    """Parse the first JSON value, ignoring trailing content. Return None if it is malformed."""
    try:
        return json.JSONDecoder().raw_decode(text.lstrip())[0]
    except ValueError:
        return None


@pytest.mark.parametrize("feed", VALID_PAYLOADS, ids=lambda feed: feed.name)
def test_rejection_reasons_match_reference_implementation(spark, feed):
    rng = random.Random(feed.name)
    payloads = [(corrupt_payload(rng, VALID_PAYLOADS[feed]),) for _ in range(8000)]
    decoded_df = feed.decode(spark.createDataFrame(payloads, "payload string"))
    for payload, reason in decoded_df.select("payload", "reason").collect():
        assert reason == expected_rejection_reason(
            feed, parse_first_json_value(payload)
        ), payload


def test_splits_only_fully_well_formed_responses(spark):
    rng = random.Random(0)
    items = [{"id": 1}, '{"id": 2}', {"n": [2.0]}]
    body = json.dumps({"network": {"stations": items}, "page": [1]})
    rows = [
        ("stations", 200, text, text)
        for text in (corrupt_payload(rng, body) for _ in range(8000))
    ]
    responses_df = spark.createDataFrame(
        rows, ["feed", "http_status", "body", "original"]
    )
    for original, elements in (
        parse_snapshots(responses_df).select("original", "elements").collect()
    ):
        match try_parse_json(original):
            case {"network": {"stations": list(items)}}:
                expected = [item if isinstance(item, dict) else None for item in items]
                assert [
                    try_parse_json(element) for element in elements
                ] == expected, original
            case _:
                assert elements is None, original
