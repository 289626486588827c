"""Strict parsing of JSON payloads into typed routes.

Plain ``from_json`` is too permissive: it ignores unknown fields and turns invalid values into
null, so a misspelled departure would silently get the default time and a wrong id.
Here every payload yields either a route or a rejection reason.
"""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions import wire
from routeloom.functions.conditions import any_of
from routeloom.functions.text import is_blank
from routeloom.schemas import ROUTE_FIELDS, TEXT_FIELDS, WIRE_NAMES

BLANK = "blank"
MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
BAD_FIELD_TYPE = "bad_field_type"
BAD_STOPS = "bad_stops"
BAD_DEPARTURE_TIME = "bad_departure_time"


def drop_blank_payloads(messages: DataFrame) -> DataFrame:
    """Keep the messages whose ``msg_value`` contains non-whitespace characters."""
    return messages.where(~is_blank(F.col("msg_value")))


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add the seven route fields parsed from ``msg_value``, and a rejection ``reason``.

    ``reason`` is null for a valid payload, and otherwise names its first error; the route fields
    then hold whatever could be parsed. Missing stops default to 0; other missing fields are null.
    Supports batch and streaming input, without a shuffle.
    """
    parsed = reduce(
        lambda df, columns: df.withColumns(columns), _build_parse_steps(), messages
    )
    # The generator blocks predicate pushdown. Without it, Catalyst would inline the whole parse
    # expression into every downstream filter on the parsed columns.
    return parsed.select(*messages.columns, F.inline(F.array("_outcome")))


def drop_bad_records(parsed: DataFrame) -> DataFrame:
    """Keep the rows with no rejection ``reason`` and drop that column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


@cache
def _build_parse_steps() -> tuple[dict[str, Column], ...]:
    """Build the ``withColumns`` steps in dependency order. Cached to avoid a rebuild per batch."""
    payload = F.col("msg_value")
    members = F.col("_members")
    candidates = payload, wire.truncate_to_parser_limits(payload)
    # JSON types are needed only when the raw text is ambiguous, so few payloads are parsed twice.
    details = F.transform(
        F.coalesce(*map(wire.marked_values, candidates)), _parse_type_and_integer
    )
    converted = {
        "stops": _parse_stops(),
        "departure_time": wire.parse_timestamp(_raw_field("departure_time")),
    }
    return (
        {
            "_members": F.coalesce(*map(wire.json_members, candidates)),
            "_details": F.when(wire.may_hold_container_or_fraction(payload), details),
        },
        {f"_{field}": members[name] for field, name in WIRE_NAMES.items()},
        {field: _raw_field(field) for field in TEXT_FIELDS} | converted,
        {"_outcome": F.struct(*ROUTE_FIELDS, _rejection_reason().alias("reason"))},
    )


def _raw_field(field: str) -> Column:
    return F.col(f"_{field}")


def _parse_type_and_integer(marked: Column) -> Column:
    integer = F.when(
        wire.json_type(marked) == "number", wire.parse_integer_from_number(marked)
    )
    return F.struct(wire.json_type(marked).alias("type"), integer.alias("integer"))


def _details(field: str) -> Column:
    position = F.array_position(F.map_keys("_members"), WIRE_NAMES[field])
    return F.get("_details", position.cast("int") - 1)


def _parse_stops() -> Column:
    """Parse ``stops`` from an integer, quoted or not, or an unquoted decimal (truncated)."""
    text = _raw_field("stops")
    return F.coalesce(
        wire.parse_integer(text),
        F.when(wire.is_absent(text), 0),
        _details("stops")["integer"],
    )


def _has_unknown_field() -> Column:
    known_count = sum(
        _raw_field(field).isNotNull().cast("int") for field in ROUTE_FIELDS
    )
    unknown_names = F.array_except(
        F.map_keys("_members"), F.lit(list(WIRE_NAMES.values()))
    )
    # The cheap count short-circuits for most payloads; null members require comparing the names.
    return (F.size("_members") > known_count) & (F.size(unknown_names) > 0)


def _rejection_reason() -> Column:
    has_nested = any_of(
        _details(field)["type"].isin("object", "array") for field in TEXT_FIELDS
    )
    has_bad_time = F.col("departure_time").isNull() & ~wire.is_absent(
        _raw_field("departure_time")
    )
    parse_error = F.when(is_blank(F.col("msg_value")), BLANK).otherwise(MALFORMED_JSON)
    return (
        F.when(F.col("_members").isNull(), parse_error)
        .when(_has_unknown_field(), UNKNOWN_FIELD)
        .when(F.col("_details").isNotNull() & has_nested, BAD_FIELD_TYPE)
        .when(F.col("stops").isNull(), BAD_STOPS)
        .when(has_bad_time, BAD_DEPARTURE_TIME)
    )
