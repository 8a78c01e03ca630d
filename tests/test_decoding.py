"""Tests for payload validation and decoding. All malformed payloads here are synthetic."""

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit
from pytest import approx

from streetpulse.feeds import DOCKS, INTENSITY, LANES, PARKING, STATIONS, TRAFFIC
from streetpulse.sources.tables import MESSAGE_SCHEMA
from tests.support.messages import (
    ABSENT,
    counter,
    lane_payload,
    messages,
    parking_payload,
    station_payload,
    traffic_payload,
)
from tests.support.results import collect_dicts, collect_sorted_tuples

E, N = 725736.492, 4372638.061

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "503",
    '"text"',
    "[]",
    "[{}]",
    "<html>",
    '{"a": 1',
]
NON_STRICT_JSON = [
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": NaN}',
    "{a: 1}",
    '{"\n":1}',
    '{"\\x":1}',
]
INVALID_DECIMALS = [
    None,
    "",
    "1,5",
    "1d",
    "1f",
    "0x1p3",
    "1_000",
    "NaN",
    "inf",
    "1e999",
    "\t1",
]
INVALID_DECIMALS += [True, [1]]

PAYLOADS_BY_REJECTION_REASON = {
    TRAFFIC: {
        None: [
            traffic_payload(idtramo=None, denominacion=None, modified=None, uri=None),
            traffic_payload(
                idtramo=17, modified="yesterday", uri={"a": [1]}, unknown="x" * 40_000
            ),
            traffic_payload(coordinates=[[E, N]]),
            traffic_payload(
                coordinates=f' [ [{E}, {N}, "high"] ,\n["{E}", " {N} "] ] '
            ),
            traffic_payload(coordinates="[[100000,0],[999999.999,10000000]]"),
            traffic_payload().replace('"estado"', '"\\u0065stado"'),
        ],
        "bad_json": [
            *NON_OBJECT_PAYLOADS,
            *NON_STRICT_JSON,
            traffic_payload()[:-1],
            "\N{BYTE ORDER MARK}" + traffic_payload(),
        ],
        "missing_field": [
            "{}",
            traffic_payload(uri=ABSENT),
            traffic_payload(idtramo=ABSENT, IdTramo="12"),
            traffic_payload(estado=ABSENT, coordinates=""),
        ],
        "bad_geometry": [
            *(
                traffic_payload(coordinates=text)
                for text in [None, "", "[]", "[[]]", "[null]", "{}", 5]
            ),
            traffic_payload(coordinates=f"[{E},{N}]"),
            traffic_payload(coordinates=f"[[{N},{E}]]"),
            traffic_payload(coordinates=f"[[{E},{N}],[{E}]]"),
            traffic_payload(coordinates=f"[[{E},null]]"),
            traffic_payload(coordinates=f"[[{E},true]]"),
            traffic_payload(coordinates=f"[[[{E},{N}]]]"),
            traffic_payload(coordinates=f"[[{E},{N}]"),
            traffic_payload(coordinates=f"[[{E},{N}]]]"),
            traffic_payload(coordinates=f"[[{E},{N}]],[[{E},{N}]]"),
            traffic_payload(coordinates="[[099999,4000000]]"),
            traffic_payload(coordinates="[[700000.,4000000]]"),
            traffic_payload(coordinates="[[700000,4000000],]"),
            traffic_payload(coordinates="[[1000000,5]]", estado=None),
        ],
        "bad_status": [
            traffic_payload(estado=None),
            traffic_payload(estado=str(2**63)),
        ],
    },
    PARKING: {
        None: [
            parking_payload(id=None, tipo=None),
            parking_payload(coordinates=[str(E), str(N), "x"]),
            parking_payload(plazas=3),
        ],
        "bad_json": [
            parking_payload(properties=[]),
            parking_payload(geometry="here"),
            parking_payload(geometry="", tipo=ABSENT),
        ],
        "missing_field": [
            parking_payload(geometry=None),
            parking_payload(type=ABSENT),
            parking_payload(coordinates=ABSENT),
        ],
        "bad_geometry": [
            *(
                parking_payload(coordinates=value)
                for value in [None, [], [E], [[E, N]], {"x": E}, [N, E]]
            ),
            parking_payload(coordinates=f"[{E}, {N}]"),
            parking_payload(coordinates=[E, "1d"], plazas=""),
        ],
        "bad_number": [parking_payload(plazas=value) for value in INVALID_DECIMALS],
    },
    INTENSITY: {
        None: [counter(ycoord=E, xcoord=N, angulo=None)],
        "missing_field": [counter(angulo=ABSENT)],
        "bad_geometry": [
            counter(ycoord=str(N), xcoord=str(E)),
            counter(xcoord=None, intensidad=""),
        ],
        "bad_number": [counter(intensidad=value) for value in INVALID_DECIMALS],
    },
    LANES: {
        None: [
            lane_payload(coordinates=[]),
            lane_payload(coordinates=[[str(E), N, 4]]),
            lane_payload(type=None),
        ],
        "missing_field": [
            lane_payload(properties={}),
            lane_payload(type=ABSENT, coordinates=[[E, "x"]]),
        ],
        "bad_geometry": [
            *(
                lane_payload(coordinates=value)
                for value in [None, "[]", [E, N], [[E]], [[[E, N]]], [None]]
            ),
            lane_payload(coordinates=f"[[{E}, {N}]]"),
        ],
        "bad_status": [
            lane_payload(estado=None),
            lane_payload(estado="9" * 30, coordinates=[[str(E), N]]),
        ],
    },
    STATIONS: {
        None: [
            station_payload(
                free_bikes=None, latitude=None, banking=None, uid=None, id=None
            ),
            station_payload(free_bikes=-(2**63), latitude=0, slots=ABSENT, status=3),
        ],
        "bad_json": [
            *(
                station_payload(free_bikes=value)
                for value in ["3", "", 3.0, 2**63, True, [3]]
            ),
            *(station_payload(latitude=value) for value in ["39.5", "NaN", "", False]),
            *(station_payload(banking=value) for value in ["true", 1]),
            station_payload(extra=[]),
            station_payload(uid="5", name=ABSENT),
        ],
        "missing_field": [
            station_payload(extra=None),
            station_payload(extra=ABSENT),
            station_payload(bonus=ABSENT),
        ],
    },
    DOCKS: {
        None: [
            station_payload(slots=None),
            station_payload(name=ABSENT, latitude="north"),
        ],
        "bad_json": [station_payload(slots="16")],
        "missing_field": [station_payload(slots=ABSENT)],
    },
}


def decode(spark, feed, payloads):
    return feed.decode(
        spark.createDataFrame(messages(payloads), MESSAGE_SCHEMA).coalesce(1)
    )


def documents(spark, feed, *payloads):
    ingested_at = lit(datetime(2024, 3, 10, 2, 30, 5, 999_999, tzinfo=UTC))
    decoded_df = decode(spark, feed, payloads).withColumn("ingested_at", ingested_at)
    return collect_dicts(feed.documents(decoded_df, keep=()))


def approx_degrees(*values):
    return approx(list(values), abs=1e-8)


@pytest.mark.parametrize(
    "feed", PAYLOADS_BY_REJECTION_REASON, ids=lambda feed: feed.name
)
def test_assigns_first_applicable_rejection_reason(spark, feed):
    expected = {
        payload: reason
        for reason, payloads in PAYLOADS_BY_REJECTION_REASON[feed].items()
        for payload in payloads
    }
    decoded_df = decode(spark, feed, expected)
    assert (
        dict(collect_sorted_tuples(decoded_df.select("payload", "reason"))) == expected
    )
    expected_rejects = {
        payload: reason for payload, reason in expected.items() if reason
    }
    assert (
        dict(
            collect_sorted_tuples(feed.rejects(decoded_df).select("payload", "reason"))
        )
        == expected_rejects
    )
    assert len(
        {row["message_id"] for row in collect_dicts(feed.documents(decoded_df))}
    ) == len(PAYLOADS_BY_REJECTION_REASON[feed][None])


def test_binary_payloads_must_be_utf8(spark):
    rows = [
        (station_payload().encode(),),
        (station_payload().encode("latin-1"),),
        (None,),
    ]
    decoded_df = STATIONS.decode(spark.createDataFrame(rows, "payload binary"))
    assert [row.reason for row in decoded_df.collect()] == [
        None,
        "bad_json",
        "bad_json",
    ]


def test_status_defaults_to_zero_unless_ascii_digits(spark):
    cases = {"3": 3, "007": 7, "0" * 30 + "9": 9, str(2**63 - 1): 2**63 - 1, 2: 2}
    cases |= dict.fromkeys(
        ["", "-1", "+1", "1.5", " 2", "2\n", "²", "٣", "n/a", 2.5, True], 0
    )
    actual = documents(
        spark, TRAFFIC, *(traffic_payload(estado=text) for text in cases)
    )
    assert [document["estado"] for document in actual] == list(cases.values())


def test_parses_decimals_in_multiple_formats(spark):
    cases = {" 7 ": 7.0, "+007": 7.0, "5.": 5.0, ".5": 0.5, "-1.5E2": -150.0, 12: 12.0}
    actual = documents(spark, INTENSITY, *(counter(intensidad=text) for text in cases))
    assert [document["intensidad"] for document in actual] == list(cases.values())


def test_traffic_document(spark):
    line = [
        approx_degrees(-0.375681541, 39.473741088),
        approx_degrees(-0.376663089, 39.472401751),
    ]
    assert documents(spark, TRAFFIC, traffic_payload(idtramo=17, uri=None)) == [
        {
            "idtramo": "17",
            "denominacion": "CAMÍ DEL MOLÍ",
            "modified": "2024-10-25T13:58:04.634+02:00",
            "estado": 2,
            "location": {"type": "linestring", "coordinates": line},
            "uri": None,
        }
    ]


def test_parking_document_preserves_utm_coordinates(spark):
    (document,) = documents(
        spark, PARKING, parking_payload(coordinates=["728356.435", 4371533.649, 12])
    )
    position = [document.pop("lat"), document.pop("lon")]
    assert position == approx_degrees(39.463109206, -0.345631639)
    assert [float(coord) for coord in document.pop("location").split(",")] == position
    assert document == {
        "type": "Feature",
        "plazas": 8.0,
        "tipo": "Arco",
        "id": "31",
        "geotype": "Point",
        "coordinates": [728356.435, 4371533.649, 12.0],
    }


def test_intensity_document_reads_ycoord_as_easting(spark):
    (document,) = documents(spark, INTENSITY, counter())
    position = [document.pop("lat"), document.pop("lon")]
    assert position == approx_degrees(39.480339163, -0.373797510)
    assert [float(coord) for coord in document.pop("location").split(",")] == position
    assert document == {
        "timestamp": "2024-10-25T13:00:00+02:00",
        "intensidad": 57.0,
        "punto_medida": "4",
        "angulo": "090",
        "ycoord": 725877.215,
        "xcoord": 4373375.19,
        "uri": "urn:counter:4",
    }


def test_lane_document_has_both_geometry_fields_and_utc_timestamp(spark):
    line = [
        approx_degrees(-0.372112307, 39.490604777),
        approx_degrees(-0.373703914, 39.491779236),
    ]
    assert documents(
        spark, LANES, lane_payload().replace('"type"', '"scale": 5, "type"')
    ) == [
        {
            "timestamp": "2024-03-10 02:30:05",
            "estado": 1,
            "geometry": {"type": "LineString", "coordinates": line},
            "type": "LineString",
            "coordinates": {"type": "linestring", "coordinates": line},
        }
    ]


def test_station_document(spark):
    with_location, without_location = documents(
        spark, STATIONS, station_payload(), station_payload(longitude=None)
    )
    assert (without_location["latitude"], without_location["location"]) == (39.47, None)
    assert with_location == {
        "empty_slots": 9,
        "free_bikes": 6,
        "id": "s5",
        "name": "PLAÇA_NOVA",
        "timestamp": "2024-10-25T11:59:00.250000Z",
        "latitude": 39.47,
        "longitude": -0.38,
        "address": "Plaça Nova, 1",
        "banking": True,
        "bonus": False,
        "status": "OPEN",
        "uid": 5,
        "location": "39.47,-0.38",
    }


def test_emits_one_record_per_dock_state_with_positive_count(spark):
    payloads = [
        station_payload(),
        station_payload(free_bikes=None),
        station_payload(free_bikes=-(2**63), empty_slots=0),
    ]
    records_df = DOCKS.documents(decode(spark, DOCKS, payloads))
    assert collect_sorted_tuples(
        records_df.select("message_id", "dock_state", "docks")
    ) == [
        (1, "free", 9),
        (1, "occupied", 6),
        (1, "unusable", 1),
        (2, "free", 9),
    ]


def test_lane_id_is_hash_of_vertices_in_millimetres(spark):
    lines = [
        [[700000.001, 4000000], [700001, 4000002.5]],
        [["700000.0012", 4e6, 9], [700000.9999, "4000002.50"]],
        [[700001, 4000002.5], [700000.001, 4000000]],
        [],
    ]
    forward_key = "700000001,4000000000;700001000,4000002500"
    reverse_key = "700001000,4000002500;700000001,4000000000"
    records_df = LANES.records(
        decode(spark, LANES, [lane_payload(coordinates=line) for line in lines])
    )
    assert [row.entity_id for row in records_df.select("entity_id").collect()] == [
        hashlib.md5(text.encode()).hexdigest()
        for text in (forward_key, forward_key, reverse_key, "")
    ]
