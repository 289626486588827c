"""Enriching typed routes and assigning route ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import floor_time, same_day_at
from routeloom.functions.route import normalize_route_field, route_id
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.schemas import AIRPORT_FIELDS

DEFAULTED = "defaulted"
FLOORED = "floored"
KEPT = "kept"


def fill_default_departure_time(
    routes: DataFrame, now: Column, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Fill null departure times with the default time on the date of ``now``.

    The date becomes part of the id. Taking it from a column rather than from the wall clock lets a
    replay on another day produce the same routes.
    """
    default = same_day_at(now, rules.default_departure)
    return routes.withColumn("departure_time", F.coalesce("departure_time", default))


def floor_departure_time(
    routes: DataFrame, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Floor each departure time to the start of its slot, preserving nulls."""
    return routes.withColumn(
        "departure_time", floor_time(F.col("departure_time"), rules.slot)
    )


def enrich_departure_time(
    routes: DataFrame, now: Column, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Floor non-null departure times and fill nulls with the default."""
    return fill_default_departure_time(floor_departure_time(routes, rules), now, rules)


def enrichment_action(rules: RouteRules = DEFAULT_RULES) -> Column:
    """Label whether :func:`enrich_departure_time` will default, floor or keep a row's time."""
    departure_time = F.col("departure_time")
    return (
        F.when(departure_time.isNull(), DEFAULTED)
        .when(departure_time != floor_time(departure_time, rules.slot), FLOORED)
        .otherwise(KEPT)
    )


def normalize_airports(routes: DataFrame) -> DataFrame:
    """Upper-case both airports to match the routes table. Whitespace is not trimmed."""
    return routes.withColumns(
        {field: normalize_route_field(field) for field in AIRPORT_FIELDS}
    )


def with_route_id(routes: DataFrame, rules: RouteRules = DEFAULT_RULES) -> DataFrame:
    """Derive ``id`` from the current identity fields. Enrich events before calling this."""
    return routes.withColumn("id", route_id(rules))


def to_route_rows(routes: DataFrame, rules: RouteRules = DEFAULT_RULES) -> DataFrame:
    """Assign ids and normalize typed routes for the table, leaving their times unchanged."""
    return normalize_airports(with_route_id(routes, rules))
