"""Column expressions for route ids, mutable fields and field validation."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.clock import epoch_micros
from routeloom.functions.conditions import any_of, matching_labels
from routeloom.functions.text import is_blank, or_empty, upper_case
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.schemas import (
    AIRPORT_FIELDS,
    MAX_LENGTHS,
    MUTABLE_FIELDS,
    TEXT_FIELDS,
    WIRE_NAMES,
)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm``, with seconds and 3 or 6 fractional digits only if needed."""
    micros_of_minute = F.pmod(epoch_micros(timestamp), F.lit(60_000_000))
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    precision = F.when(micros_of_minute % 1000 == 0, 3).otherwise(6)
    fraction = F.rpad(F.substring_index(text, ".", -1), precision, "0")
    return (
        F.when(micros_of_minute == 0, F.substring_index(text, ":", 2))
        .when(micros_of_minute % 1_000_000 == 0, text)
        .otherwise(F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction))
    )


def normalize_route_field(field: str) -> Column:
    """Normalize a route field for storage: uppercase airports and leave other fields unchanged."""
    return upper_case(field) if field in AIRPORT_FIELDS else F.col(field)


@cache
def route_id(rules: RouteRules = DEFAULT_RULES) -> Column:
    """Return the truncated SHA-256 hex digest of ``airline|SOURCE|DESTINATION|time``.

    Nulls are treated as empty strings, and nothing is trimmed or escaped. Stored ids depend on
    each of these details.
    """
    key_parts = (
        F.col("airline"),
        normalize_route_field("source_airport"),
        normalize_route_field("destination_airport"),
        format_iso_timestamp(F.col("departure_time")),
    )
    digest = F.sha2(F.concat_ws("|", *map(or_empty, key_parts)), 256)
    # The digest is never null. Marking it non-nullable stops joins from rehashing for a null check.
    return or_empty(F.substring(digest, 1, rules.id_length))


def mutable_fields_struct() -> Column:
    """Combine the three mutable fields into a struct, which makes comparisons null-safe."""
    return F.struct(*MUTABLE_FIELDS)


def exceeds_max_length(column: str) -> Column:
    """Check a string column against the routes table's length limit, without normalizing it."""
    return F.length(column) > MAX_LENGTHS[column]


@cache
def too_long_to_store() -> Column:
    """Check whether any normalized text field is too long. Uppercasing can lengthen a string."""
    exceeds_limit = any_of(
        F.length(normalize_route_field(field)) > MAX_LENGTHS[field]
        for field in TEXT_FIELDS
    )
    return F.coalesce(exceeds_limit, F.lit(False))


def blank_fields(fields: Iterable[str]) -> Column:
    """Return the comma-separated JSON names of the ``fields`` that are blank."""
    blank_checks = {WIRE_NAMES[field]: is_blank(F.col(field)) for field in fields}
    return F.array_join(matching_labels(blank_checks), ",")
