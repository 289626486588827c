"""Stateless ingestion stage that turns raw events into keyed records.

Validation classifies every event as exactly one of: blank (dropped silently), rejected
(quarantined with a reason) or accepted. An accepted event, enriched and keyed by its route id, is
called a *record*. Everything here supports batch and streaming input and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.conditions import any_of
from routeloom.functions.route import too_long_to_store
from routeloom.functions.text import is_blank
from routeloom.operators.enrichment import enrich_departure_time, with_route_id
from routeloom.operators.parsing import BLANK, drop_bad_records, parse_payloads
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.schemas import ROUTE_FIELDS

TOO_LONG = "too_long"
MISSING_REQUIRED = "missing_required"


def screen_events(events: DataFrame, rules: RouteRules = DEFAULT_RULES) -> DataFrame:
    """Parse events and validate field lengths and required fields, setting ``reason`` on error."""
    is_incomplete = any_of(is_blank(F.col(field)) for field in rules.required_fields)
    violation = F.when(too_long_to_store(), TOO_LONG).when(
        is_incomplete, MISSING_REQUIRED
    )
    return parse_payloads(events).withColumn("reason", F.coalesce("reason", violation))


def is_rejected() -> Column:
    """Return a filter for events that failed validation, excluding blank ones."""
    return F.col("reason") != BLANK


def get_rejected_events(validated: DataFrame) -> DataFrame:
    """Return the rejected events as received, with their ``reason``."""
    return validated.where(is_rejected()).drop(*ROUTE_FIELDS)


def assign_route_ids(
    validated: DataFrame, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich validated events and add ``id``. Airport codes keep their original case."""
    return (
        validated.withColumn("defaulted", F.col("departure_time").isNull())
        .transform(enrich_departure_time, F.col("arrived_at"), rules)
        .transform(with_route_id, rules)
    )


def build_route_records(
    events: DataFrame, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Validate raw events and return the accepted ones as records."""
    return assign_route_ids(drop_bad_records(screen_events(events, rules)), rules)


def intake_counts() -> list[Column]:
    """Return counts by validation outcome for ``agg`` or ``observe``; ``received`` is the total."""
    return [
        F.count("*").alias("received"),
        F.count_if(F.col("reason") == BLANK).alias("blank"),
        F.count_if(is_rejected()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    ]
