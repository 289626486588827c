"""Tests for departure time enrichment and route ID generation."""

from datetime import datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from routeloom.operators.enrichment import enrich_departure_time, to_route_rows
from routeloom.operators.intake import build_route_records
from routeloom.rules import RouteRules
from routeloom.schemas import EVENTS, IMPORTS
from tests import plain_python
from tests.support import (
    NOON,
    to_multiset,
    make_event_rows,
    make_df,
    make_payload,
    collect_rows,
    read_table_rows,
)

# Persisted tables depend on these IDs, so they must never change.
KNOWN_IDS = {
    ("BA", "LHR", "JFK", None): "0ef0efb1643b1a4e50cd786939e59c26",
    ("BA", "LHR", "JFK", "2025-06-01 14:37"): "d589662f882d94b981f53005c2362117",
    ("EK", "DXB", "SYD", "2024-06-01 14:23"): "abd40feb9de056d9ca38a373f416949f",
    ("EK", "dxb", "syd", "2024-06-01 14:29"): "abd40feb9de056d9ca38a373f416949f",
    ("EK", "DXB", "SYD", "2024-06-01 14:30"): "d395c5ef00349fa971420830a29b5237",
    ("ek", "DXB", "SYD", "2024-06-01 14:23"): "9c54fe8c1f6f00513c1b467b5d760bf5",
    ("", "", "", None): "1fb962b93b7f30813a18114c78bf27b7",
    (None, None, None, None): "1fb962b93b7f30813a18114c78bf27b7",
}


def test_route_ids_are_stable(spark):
    payloads = (
        make_payload(*leg, departureTime=departure) for *leg, departure in KNOWN_IDS
    )
    records_df = build_route_records(make_df(spark, make_event_rows(*payloads), EVENTS))
    assert [row["id"] for row in collect_rows(records_df, "seq")] == list(
        KNOWN_IDS.values()
    )


def test_typed_route_ids_include_seconds_and_fractional_seconds(spark, odd_dir):
    rows = read_table_rows(odd_dir, "route_imports")
    ids_df = to_route_rows(make_df(spark, rows, IMPORTS)).select("line_id", "id")
    assert dict(ids_df.collect()) == {
        row["line_id"]: plain_python.route_id(row) for row in rows
    }


def test_departure_times_are_floored_or_defaulted_idempotently(spark):
    expected = {
        None: datetime(2024, 6, 1, 6, 0),
        datetime(2024, 6, 1, 9, 0): datetime(2024, 6, 1, 9, 0),
        datetime(2024, 6, 1, 14, 23): datetime(2024, 6, 1, 14, 15),
        datetime(2024, 6, 1, 14, 29, 59, 999_999): datetime(2024, 6, 1, 14, 15),
        datetime(2024, 3, 10, 2, 37): datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 45),
        datetime(9999, 12, 31, 23, 59, 59, 999_999): datetime(9999, 12, 31, 23, 45),
    }
    rows = [
        {"line_id": line_id, "submitted_at": NOON, "departure_time": departure}
        for line_id, departure in enumerate(expected)
    ]
    enriched_df = enrich_departure_time(
        make_df(spark, rows, IMPORTS), F.col("submitted_at")
    )
    assert [
        row["departure_time"] for row in collect_rows(enriched_df, "line_id")
    ] == list(expected.values())
    assert to_multiset(
        enrich_departure_time(enriched_df, F.col("submitted_at"))
    ) == to_multiset(enriched_df)


def test_rules_override_slot_width_default_departure_and_id_length(spark):
    rules = RouteRules(
        slot=timedelta(hours=2), default_departure=time(7, 5), id_length=8
    )
    events_df = make_df(
        spark,
        make_event_rows(make_payload(departureTime="2024-06-01 15:59"), make_payload()),
        EVENTS,
    )
    records = collect_rows(build_route_records(events_df, rules), "seq")
    assert [row["departure_time"].time() for row in records] == [
        time(14, 0),
        time(7, 5),
    ]
    assert [row["id"] for row in records] == [
        plain_python.route_id(row)[:8] for row in records
    ]


@pytest.mark.parametrize(
    "faulty",
    [
        {"slot": timedelta(minutes=7)},
        {"slot": timedelta(seconds=90)},
        {"id_length": 33},
        {"required_fields": ("stops",)},
        {"audit_user": "u" * 65},
    ],
)
def test_invalid_rules_are_rejected(faulty):
    with pytest.raises(ValueError, match=next(iter(faulty))):
        RouteRules(**faulty)
