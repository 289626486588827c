"""Schemas and constraints for route records and the tables that store them.

All timestamps are ``TIMESTAMP_NTZ``: a departure is a scheduled wall-clock time and must not
shift with the session or system time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()

# Maps each route column to its JSON field name. Tables and payloads both use this order.
WIRE_NAMES = {
    "airline": "airline",
    "source_airport": "sourceAirport",
    "destination_airport": "destinationAirport",
    "code_share": "codeShare",
    "stops": "stops",
    "equipment": "equipment",
    "departure_time": "departureTime",
}
ROUTE_FIELDS = tuple(WIRE_NAMES)
AIRPORT_FIELDS = ("source_airport", "destination_airport")
LEG_FIELDS = ("airline", *AIRPORT_FIELDS)
IDENTITY_FIELDS = (*LEG_FIELDS, "departure_time")
MUTABLE_FIELDS = ("code_share", "stops", "equipment")
TEXT_FIELDS = (*LEG_FIELDS, "code_share", "equipment")

# Non-nullable columns of the routes table.
NOT_NULL_COLUMNS = ("id", "stops", "created_at", "updated_at", "version")

# Maximum string length per column, in code points.
MAX_LENGTHS = {
    "id": 32,
    **dict.fromkeys(TEXT_FIELDS, 255),
    **dict.fromkeys(("created_by", "updated_by", "username"), 64),
}

# Values of ``revtype`` in the audit history.
INSERT, UPDATE, DELETE = 0, 1, 2


class SchemaMismatch(ValueError):
    """Raised when a required column is missing from a table or has the wrong data type."""


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the fields of ``schemas`` and the named ``columns`` into one schema."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for schema in schemas for field in schema] + extra_fields)


def validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has every expected column and type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


ROUTE = build_schema(
    airline=TEXT,
    source_airport=TEXT,
    destination_airport=TEXT,
    code_share=TEXT,
    stops=INT,
    equipment=TEXT,
    departure_time=TIME,
)
AUDIT_STAMPS = build_schema(
    created_at=TIME, updated_at=TIME, created_by=TEXT, updated_by=TEXT, version=BIGINT
)

EVENTS = build_schema(
    seq=BIGINT, msg_key=TEXT, msg_value=TEXT, sent_at=TIME, arrived_at=TIME
)
IMPORTS = build_schema(
    build_schema(line_id=BIGINT, batch_id=BIGINT, submitted_at=TIME), ROUTE
)
ROUTES = build_schema(build_schema(id=TEXT), ROUTE, AUDIT_STAMPS)
HISTORY = build_schema(
    build_schema(id=TEXT, rev=BIGINT, revtype=SMALLINT), ROUTE, AUDIT_STAMPS
)
REVISIONS = build_schema(rev=BIGINT, revtstmp=BIGINT, username=TEXT)
QUARANTINE = build_schema(EVENTS, reason=TEXT)
REJECTED_IMPORTS = build_schema(IMPORTS, reason=TEXT)
PUBLISHED_FEED = build_schema(seq=BIGINT, msg_key=TEXT, msg_value=TEXT)
CAPTURED_FEED = build_schema(
    feed_seq=BIGINT, msg_key=TEXT, msg_value=TEXT, published_at=TIME
)
