"""Tests for payload parsing and validation. Invalid payloads are synthetic."""

import json
from datetime import datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from routeloom.functions.wire import route_to_json
from routeloom.operators.feed import decode_changes
from routeloom.operators.intake import screen_events
from routeloom.operators.parsing import parse_payloads
from routeloom.operators.payloads import repair_payload
from routeloom.rules import RouteRules
from routeloom.schemas import CAPTURED_FEED, EVENTS, LEG_FIELDS, ROUTE, ROUTE_FIELDS
from tests import plain_python
from tests.support import (
    to_multiset,
    make_event_rows,
    make_df,
    make_payload,
    collect_rows,
)

REJECTED_PAYLOADS = {
    "blank": [None, "", " \t\r\n", "\u2003\u3000", "\x1c"],
    "malformed_json": [
        "not json {{",
        "\u00a0",
        "\x85",
        "null",
        "42",
        '"{}"',
        '[{"airline":"BA"}]',
        "{'airline':'BA'}",
        '{airline:"BA"}',
        '{"airline":"BA",}',
        '{"airline":"B',
        '{"airline":"B\nA"}',
        '{"airline":"B\\q,"stops":1}',
        '{"stops":01}',
        '{"stops":NaN}',
        '{"stops":1/* one */}',
        "\ufeff{}",
        '{"airline":' + "[" * 1100 + "1," + "]" * 1100 + "}",
        '{"' + "n" * 60_000 + '\\q":1}',
    ],
    "unknown_field": [
        '{"gate":"A1"}',
        '{"gate":null}',
        '{"Airline":"BA"}',
        '{"":1}',
        '{"airline":"B\\"","' + "n\\u0041" * 30_000 + '":1}',
        '{"airline":[],"gate":' + '{"a":' * 1100 + '"]"' + "}" * 1101,
        '{"meta":{"a":1,"a":2},"stops":"many"}',
    ],
    "bad_field_type": [
        '{"airline":{}}',
        '{"equipment" :\n ["738"],"stops":true}',
        '{"airline":' + "[" * 1100 + "]" * 1100 + "} [[",
        '{"airline":{"' + "n" * 60_000 + '":1}}',
    ],
    "bad_stops": [
        '{"stops":true}',
        '{"stops":"two"}',
        '{"stops":"1.0"}',
        '{"stops":"1.0","equipment":7.5}',
        '{"stops":"١"}',
        '{"stops":[1]}',
        '{"stops":2147483648}',
        '{"stops":0.2147483648e10}',
        '{"stops":' + "1" * 1200 + "}",
        '{"stops":"-2147483649"}',
        '{"stops":1e400,"departureTime":"soon"}',
    ],
    "bad_departure_time": [
        '{"departureTime":"2024-06-01T14:23"}',
        '{"departureTime":"2024-06-01 14:23:00"}',
        '{"departureTime":"2024-6-1 14:23"}',
        '{"departureTime":"2024-02-30 10:00"}',
        '{"departureTime":"2024-06-01 24:00"}',
        '{"departureTime":"0000-06-01 10:00"}',
        '{"departureTime":[2024,6,1,14,23]}',
        '{"departureTime":1717251780000}',
    ],
}
ACCEPTED_PAYLOADS = {
    "{}": {},
    ' \n{"airline":null,"stops":null,"departureTime":null} trailing }': {},
    '{"airline":" b\\u0041 ","equipment":"\\ud83d\\udee9"}': {
        "airline": " bA ",
        "equipment": "🛩",
    },
    '{"airline":8627,"codeShare":true}': {"airline": "8627", "code_share": "true"},
    '{"equipment":"[\\"738\\"]","airline":":{}"}': {
        "equipment": '["738"]',
        "airline": ":{}",
    },
    '{"\\u0073tops":" +2 "}': {"stops": 2},
    '{"stops":1.9}': {"stops": 1},
    '{"stops":-0.5}': {"stops": 0},
    '{"stops":2e1}': {"stops": 20},
    '{"stops":-1234.5E-2}': {"stops": -12},
    '{"stops":0e999999999999999999999}': {"stops": 0},
    '{"stops":0.99999999999999999999}': {"stops": 0},
    '{"stops":2147483647.9999999999}': {"stops": 2147483647},
    '{"stops":-2147483648.9999999999}': {"stops": -2147483648},
    '{"airline":' + "7" * 1200 + "}": {"airline": "7" * 1200},
    '{"stops":2147483647.5}': {"stops": 2147483647},
    '{"stops":"","departureTime":"  "}': {},
    '{"departureTime":" 2024-03-10 02:37\\t"}': {
        "departure_time": datetime(2024, 3, 10, 2, 37)
    },
}


def collect_parse_results(spark, payloads) -> dict:
    parsed_rows = collect_rows(
        parse_payloads(make_df(spark, make_event_rows(*payloads), EVENTS))
    )
    return {
        row["msg_value"]: row["reason"] or {field: row[field] for field in ROUTE_FIELDS}
        for row in parsed_rows
    }


@pytest.mark.parametrize("reason", REJECTED_PAYLOADS)
def test_invalid_payloads_report_first_rejection_reason(spark, reason):
    assert collect_parse_results(spark, REJECTED_PAYLOADS[reason]) == dict.fromkeys(
        REJECTED_PAYLOADS[reason], reason
    )


def test_parsable_edge_case_payloads_are_accepted(spark):
    defaults = dict.fromkeys(ROUTE_FIELDS) | {"stops": 0}
    assert collect_parse_results(spark, ACCEPTED_PAYLOADS) == {
        payload: defaults | route for payload, route in ACCEPTED_PAYLOADS.items()
    }


def test_parser_matches_strict_reference_on_fuzzed_payloads(spark):
    rng = Random(3)
    tokens = [*'{}[]:,"\\ \n\t01-.eEu', "", "null", "true", '"stops"', "\\u0041", "é"]
    dated_payload = make_payload(departureTime="2024-06-01 14:23")
    valid_payloads = [dated_payload, '{"stops":12,"airline":"A"}', '{"stops":"1"}']
    fuzzed_payloads = set()
    for _ in range(20_000):
        payload = rng.choice(valid_payloads)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(payload))
            payload = (
                payload[:start]
                + rng.choice(tokens)
                + payload[start + rng.randint(0, 2) :]
            )
        if payload.count('"stops"') < 2:
            fuzzed_payloads.add(payload)
    assert collect_parse_results(spark, fuzzed_payloads) == {
        payload: plain_python.parse(payload) for payload in fuzzed_payloads
    }


def test_large_payloads_are_parsed_without_truncation(spark):
    quotes = '"' * 300_000
    payload = make_payload(stops=1.5, equipment=quotes)
    results = collect_parse_results(spark, [payload, payload[:-2]])
    assert (results[payload]["stops"], results[payload]["equipment"]) == (1, quotes)
    assert results[payload[:-2]] == "malformed_json"


def test_length_limit_counts_code_points_after_upper_casing(spark):
    payloads = (
        make_payload(equipment="🛩" * 255),
        make_payload(equipment="x" * 256),
        make_payload(source="ß" * 128),
    )
    validated_rows = collect_rows(
        screen_events(make_df(spark, make_event_rows(*payloads), EVENTS)), "seq"
    )
    assert [row["reason"] for row in validated_rows] == [None, "too_long", "too_long"]


def test_fields_are_required_only_when_configured(spark):
    events_df = make_df(
        spark, make_event_rows(make_payload(), make_payload(airline="\t"), "{}"), EVENTS
    )
    lenient_rows = collect_rows(screen_events(events_df), "seq")
    strict_rows = collect_rows(
        screen_events(events_df, RouteRules(required_fields=LEG_FIELDS)), "seq"
    )
    assert [row["reason"] for row in lenient_rows] == [None, None, None]
    assert [row["reason"] for row in strict_rows] == [
        None,
        "missing_required",
        "missing_required",
    ]


TEXTS = st.none() | st.text(max_size=8)
MINUTES = st.datetimes().map(lambda dt: dt.replace(second=0, microsecond=0))
ROUTES = st.fixed_dictionaries(
    dict.fromkeys(ROUTE_FIELDS, TEXTS)
    | {"stops": st.integers(-(2**31), 2**31 - 1), "departure_time": st.none() | MINUTES}
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(routes=st.lists(ROUTES, min_size=20, max_size=40))
def test_routes_round_trip_through_json(spark, routes):
    routes_df = make_df(spark, routes, ROUTE)
    decoded_df = parse_payloads(
        routes_df.select(route_to_json().alias("msg_value"))
    ).where("reason IS NULL")
    assert to_multiset(decoded_df.select(*ROUTE_FIELDS)) == to_multiset(routes_df)


def test_encoding_is_compact_and_omits_nulls(spark):
    route = {"airline": "", "stops": 0, "equipment": 'é/"\n\x1f'}
    route["departure_time"] = datetime(2024, 3, 10, 2, 37, 59)
    assert make_df(spark, [route], ROUTE).select(route_to_json()).first()[0] == (
        '{"airline":"","stops":0,"equipment":"é/\\"\\n\\u001F","departureTime":"2024-03-10 02:37"}'
    )


def test_strict_decoding_fails_only_on_corrupt_values(spark):
    valid_rows = [
        {"feed_seq": 1, "msg_value": make_payload()},
        {"feed_seq": 2, "msg_value": None},
    ]
    assert (
        decode_changes(make_df(spark, valid_rows, CAPTURED_FEED), strict=True).count()
        == 2
    )
    corrupt_df = make_df(
        spark, [*valid_rows, {"feed_seq": 3, "msg_value": ""}], CAPTURED_FEED
    )
    with pytest.raises(SparkRuntimeException, match="corrupt feed value at feed_seq 3"):
        decode_changes(corrupt_df, strict=True).select("airline").collect()


def test_repair_normalizes_field_names_and_timestamps_but_preserves_types(spark):
    expected = {
        '{"SOURCE_airport":"l\\"hr","gate":1}': {"sourceAirport": 'l"hr'},
        '{"gate":1,"stops":"1.5"}': {"stops": "1.5"},
        '{"departure_time":" 2024-06-01T14:23:59 "}': {
            "departureTime": "2024-06-01 14:23"
        },
        '{"departureTime":"2024-06-01 14:23:60"}': {
            "departureTime": "2024-06-01 14:23:60"
        },
        '{"Equipment":[1],"airline":null,"ſtops":1}': {
            "equipment": [1],
            "airline": None,
        },
        '{"stops":1,"Stops":null}': None,
        "[]": None,
    }
    events_df = make_df(spark, make_event_rows(*expected), EVENTS)
    repairs = events_df.select(
        "msg_value", repair_payload(F.col("msg_value"))
    ).collect()
    assert {
        payload: repaired and json.loads(repaired) for payload, repaired in repairs
    } == expected
