"""Row-by-row Python reference implementation of the service's rules, used to verify Spark output."""

import hashlib
import json
import re
from collections.abc import Iterable
from datetime import datetime

from routeloom.schemas import MUTABLE_FIELDS, TEXT_FIELDS, WIRE_NAMES

_PADDING = "".join(map(chr, range(0x21)))


def route_id(route: dict) -> str:
    """Hash a route's identity fields into its ID, using the departure time as given."""
    departure = route["departure_time"]
    departure_str = departure.isoformat(timespec="microseconds") if departure else ""
    departure_str = re.sub(r"(:00\.000000|\.000000|000)$", "", departure_str)
    airports = (
        (route[name] or "").upper()
        for name in ("source_airport", "destination_airport")
    )
    identity = "|".join([route["airline"] or "", *airports, departure_str])
    return hashlib.sha256(identity.encode()).hexdigest()[:32]


def parse(payload: str | None) -> dict | str:
    """Parse a JSON payload into a route, or return the rejection reason."""
    if all(
        char.isspace() and char not in "\x85\xa0\u2007\u202f" for char in payload or ""
    ):
        return "blank"
    try:
        # ``int`` raises for NaN and Infinity, which the decoder would otherwise accept.
        members, _ = json.JSONDecoder(parse_constant=int).raw_decode(
            payload.lstrip(" \t\r\n")
        )
    except ValueError:
        return "malformed_json"
    if not isinstance(members, dict):
        return "malformed_json"
    if set(members) - set(WIRE_NAMES.values()):
        return "unknown_field"
    route = {field: members.get(name) for field, name in WIRE_NAMES.items()}
    for field in TEXT_FIELDS:
        if isinstance(route[field], dict | list):
            return "bad_field_type"
        if not isinstance(route[field], str | None):
            route[field] = json.dumps(route[field])
    for field, convert in (
        ("stops", _parse_stops),
        ("departure_time", _parse_departure_time),
    ):
        value = route[field]
        if isinstance(value, str):
            value = value.strip(_PADDING) or None
        try:
            route[field] = convert(value)
        except (ValueError, OverflowError):
            return f"bad_{field}"
    return route


def upsert(
    existing_rows: Iterable[dict], incoming_rows: Iterable[dict]
) -> tuple[list[dict], list[dict]]:
    """Upsert incoming rows in order and return the table, sorted by ID, and the new history rows."""
    table = {row["id"]: row for row in existing_rows}
    history = []
    for incoming in incoming_rows:
        row = {name: value for name, value in incoming.items() if name != "cause"}
        existing = table.get(row["id"])
        if existing:
            if all(existing[field] == row[field] for field in MUTABLE_FIELDS):
                continue
            updates = {
                name: row[name]
                for name in (*MUTABLE_FIELDS, "updated_at", "updated_by")
            }
            row = existing | updates | {"version": existing["version"] + 1}
        table[row["id"]] = row
        history.append(
            row | {"cause": incoming["cause"], "revtype": int(bool(existing))}
        )
    return [table[key] for key in sorted(table)], history


def _parse_stops(value: object) -> int:
    if value is None:
        return 0
    is_integer_string = isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value)
    if (
        not (is_integer_string or type(value) in (int, float))
        or not -(2**31) <= int(value) < 2**31
    ):
        raise ValueError(value)
    return int(value)


def _parse_departure_time(value: object) -> datetime | None:
    if value is None:
        return None
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", str(value), re.ASCII):
        raise ValueError(value)
    return datetime.strptime(value, "%Y-%m-%d %H:%M")
