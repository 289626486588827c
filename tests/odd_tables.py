"""Generate small edge-case tables. All values are synthetic test data.

Values come from low-cardinality sets, so ties, collisions and boundary values are common. Every
nullable column contains some nulls, and every table has a hot key with about a third of the rows.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from routeloom.schemas import IDENTITY_FIELDS, WIRE_NAMES
from tests.plain_python import route_id
from tests.support import add_rows

AIRLINES = ["Z8PN", "Z8PN", "B7HC", "B7HC", "C2FB", "z8pn", " Z8PN", "", None]
AIRPORTS = [
    "XBPJF",
    "XBPJF",
    "QPBSS",
    "QPBSS",
    "JJQGS",
    "ÖLVE",
    "🛩",
    "\uff21",
    "QPBSS ",
    "",
    None,
]
RAW_AIRPORTS = ["XBPJF", "xbpjf", "QPBSS", "qpbß", "XBPJF|", "|QPBSS", "\t", "", None]
HOT_IDENTITY = dict(
    zip(IDENTITY_FIELDS, ("B7HC", "XBPJF", "QPBSS", datetime(2025, 3, 9, 2, 30)))
)
# In New York time, the first value falls in a DST gap and the second in a DST overlap.
RAW_DEPARTURES = [
    datetime(2025, 3, 9, 2, 37),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 59),
    None,
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\n",
    "\u2003",
    "\u00a0",
    "null",
    "[{}]",
    '{"a":"B',
    "{'a':1}",
    "{}",
]
EDGE_CASE_MEMBERS = [
    {"gate": None},
    {"Stops": 1},
    {"code_share": "Y"},
    {"meta": {"stops": [1, "}"]}},
    {"stops": "1.5"},
    {"stops": -1.5},
    {"stops": " +2 "},
    {"stops": 2**31},
    {"equipment": ["Z1B"]},
    {"equipment": '["Z1B"]'},
    {"equipment": 738},
    {"equipment": "🛩" * 255},
    {"equipment": "x" * 256},
    {"sourceAirport": "ß" * 128},
    {"codeShare": True},
    {"departureTime": "2025-03-09T02:30:59"},
    {"departureTime": "2025-02-30 10:00"},
    {"departureTime": " "},
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all seven tables to ``output_dir``."""
    rng = Random(seed)
    routes = _generate_routes(rng)
    history, revisions = _generate_audit_trail(rng, routes)
    tables = {
        "route_events": _generate_events(rng),
        "route_imports": _generate_imports(rng),
        "routes": routes,
        "routes_aud": history,
        "revinfo": revisions,
        "route_feed": _generate_feed(rng, routes),
        "routes_replica": _generate_replica(rng, routes),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    for part in range(2):
        add_rows(output_dir, **{name: rows[part::2] for name, rows in tables.items()})


def _random_state(rng: Random) -> dict:
    if rng.random() < 0.7:
        return {"code_share": "N", "stops": rng.choice([0, 1]), "equipment": "Z1B"}
    return {
        "code_share": rng.choice(["Y", "Y", "Y", "y", "", None]),
        "stops": rng.choice([0, 2]),
        "equipment": rng.choice(["Z1B", "Z1B ", 'Z2"\\/\n\x1f', "é🛩", "", None]),
    }


def _random_raw_identity(rng: Random) -> dict:
    if rng.random() < 1 / 3:
        return dict(HOT_IDENTITY)
    choices = (["Z8PN", "z8pn", "", None], RAW_AIRPORTS, RAW_AIRPORTS, RAW_DEPARTURES)
    return dict(zip(IDENTITY_FIELDS, map(rng.choice, choices), strict=True))


def _add_jitter(rng: Random, timestamp: datetime) -> datetime:
    return timestamp + timedelta(
        microseconds=rng.choice([0, 0, 0, 0, 0, 0, 1, -1, 500_000])
    )


def _random_payload(rng: Random, route: dict) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_PAYLOADS)
    members = {name: route[field] for field, name in WIRE_NAMES.items()}
    if route["departure_time"]:
        members["departureTime"] = route["departure_time"].isoformat(" ", "minutes")
    if rng.random() < 0.5:
        members = {name: value for name, value in members.items() if value is not None}
    if rng.random() < 0.15:
        members |= rng.choice(EDGE_CASE_MEMBERS)
    payload = json.dumps(
        members, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return payload + rng.choice(["", "", "", " eom}"])


def _generate_events(rng: Random) -> list[dict]:
    delays = [timedelta(minutes=minutes) for minutes in (0, 0, 5, 60, 65, -10, 3000)]
    events = []
    for index in range(900):
        arrived_at = datetime(2025, 3, 8) + timedelta(
            minutes=5 * (index + rng.randint(-3, 3))
        )
        sent_at = _add_jitter(rng, arrived_at - rng.choice(delays))
        events.append(
            {
                "seq": 7 * index - 500,
                "msg_key": rng.choice(["B7HC:XBPJF-QPBSS", "relay", "", None]),
                "msg_value": _random_payload(
                    rng, _random_raw_identity(rng) | _random_state(rng)
                ),
                "sent_at": sent_at if rng.random() < 0.9 else None,
                "arrived_at": _add_jitter(rng, arrived_at),
            }
        )
    return events


def _generate_imports(rng: Random) -> list[dict]:
    lines = []
    for index in range(500):
        line = _random_raw_identity(rng) | _random_state(rng)
        if line["departure_time"] and rng.random() < 0.2:
            line["departure_time"] += timedelta(
                microseconds=rng.choice([10, 10**4, 10**7])
            )
        if rng.random() < 0.02:
            line["source_airport"] = "ß" * rng.choice([127, 128])
        in_hot_batch = rng.random() < 1 / 3 and "ßß" not in (
            line["source_airport"] or ""
        )
        submitted_at = datetime(2025, 3, 9) + timedelta(minutes=rng.randrange(3000))
        line["batch_id"] = 40 if in_hot_batch else 2 * rng.randrange(90) + 1
        lines.append(
            line
            | {"line_id": 3 * index, "submitted_at": _add_jitter(rng, submitted_at)}
        )
    return lines


def _generate_routes(rng: Random) -> list[dict]:
    identities = [HOT_IDENTITY, *(_random_raw_identity(rng) for _ in range(60))]
    for _ in range(400):
        start = datetime(2025, 1, 31, 20) + timedelta(weeks=rng.randrange(4))
        leg = [rng.choice(AIRLINES), rng.choice(AIRPORTS), rng.choice(AIRPORTS)]
        departure = _add_jitter(rng, start + timedelta(minutes=15 * rng.randrange(40)))
        if rng.random() < 0.45:
            leg = [rng.choice(["B7HC", leg[0]]), "XBPJF", "QPBSS"]
            departure = rng.choice(
                [datetime(2025, 2, 8), datetime(2025, 2, 8), departure]
            )
        identities.append(dict(zip(IDENTITY_FIELDS, (*leg, departure), strict=True)))

    routes = {}
    for index, identity in enumerate(identities):
        key = route_id(identity)
        key = f"edited-{index}" if key in routes or rng.random() < 0.05 else key
        audit_fields = {
            "created_at": datetime(2025, 1, rng.randint(1, 3)),
            "updated_at": datetime(2025, 2, rng.randint(1, 3)),
            "created_by": rng.choice(["system", "büro", None]),
            "updated_by": rng.choice(["system", "loader_01", None]),
            "version": rng.randrange(3),
        }
        routes[key] = {"id": key} | identity | _random_state(rng) | audit_fields
    return list(routes.values())


def _generate_audit_trail(
    rng: Random, routes: list[dict]
) -> tuple[list[dict], list[dict]]:
    epoch = datetime(1970, 1, 1)
    revs = range(10, 2010, 5)
    revisions = []
    for rev in revs:
        day = datetime(2025, 1, 28) + timedelta(days=rev // 70 + rng.randint(-1, 1))
        millis = (day - epoch) // timedelta(milliseconds=1) + rng.choice([0, 0, 1, -1])
        username = rng.choice(["system", "system", "loader_01", "Loader_01", None])
        revisions.append({"rev": rev, "revtstmp": millis, "username": username})
    for revision in rng.sample(revisions, 15):
        revision["revtstmp"] = None

    history = {}
    audited_routes = [
        *routes[61:160],
        routes[0] | {"id": "gone"},
        routes[0] | {"id": "also gone"},
    ]
    for _ in range(1000):
        route = audited_routes[0] if rng.random() < 0.45 else rng.choice(audited_routes)
        rev = revs[20] if rng.random() < 0.25 else rng.choice(revs)
        revtype = rng.choice([1, 1, 1, 1, 1, 1, 1, 0, 2, None])
        row = route | _random_state(rng) | rng.choice([{}] * 9 + [{"stops": None}])
        row = {"id": route["id"]} if revtype == 2 else row
        history[route["id"], rev] = row | {
            "rev": rev,
            "revtype": revtype,
            "version": None,
        }
    return list(history.values()), rng.sample(revisions[:-3], 380)


def _generate_feed(rng: Random, routes: list[dict]) -> list[dict]:
    records = []
    for index in range(500):
        route = routes[0] if rng.random() < 1 / 3 else rng.choice(routes[:150])
        payload = _random_payload(rng, rng.choice([route, route | _random_state(rng)]))
        record = {
            "feed_seq": 2 * index,
            "msg_key": rng.choice([route["id"]] * 8 + [route["id"].upper(), None]),
            "msg_value": payload if rng.random() < 0.9 else None,
            "published_at": datetime(2025, 2, rng.randint(1, 28)),
        }
        records += [record] * rng.choice([1, 1, 1, 2, 3])
    return records


def _generate_replica(rng: Random, routes: list[dict]) -> list[dict]:
    corruptions = [
        {"id": None},
        {"id": "extra"},
        {"id": "x" * 33},
        {"version": None},
        {"version": 1},
        {"version": 7, "airline": None},
        {"version": 7, "equipment": "🛩" * 255},
        {"version": 7, "updated_at": datetime(2025, 2, 2)},
        {"stops": None, "created_at": None, "updated_by": "u" * 65},
        {"code_share": " " * 256},
        {"equipment": None},
    ]
    replica_rows = rng.choices(routes[:150], k=300) + [routes[0]] * 150
    return [row | rng.choice([{}, rng.choice(corruptions)]) for row in replica_rows]
