"""Pipeline stages exposed as standalone jobs over ``route_events``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.route import blank_fields
from routeloom.operators import parsing, upsert
from routeloom.operators.feed import get_latest_records
from routeloom.operators.intake import (
    MISSING_REQUIRED,
    assign_route_ids,
    get_rejected_events,
    build_route_records,
    screen_events,
)
from routeloom.operators.payloads import repair_and_revalidate
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import cached, truncate_lineage, resolve_output_dir
from routeloom.schemas import (
    AUDIT_STAMPS,
    EVENTS,
    IDENTITY_FIELDS,
    LEG_FIELDS,
    ROUTE_FIELDS,
)
from routeloom.sources.tables import (
    read_log,
    read_table,
    write_split_by_flag,
    write_table,
    write_tables,
)

_RECORD_COLUMNS = ("seq", "id", *ROUTE_FIELDS, "defaulted", "arrived_at")


def drop_blank_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events whose payload is null, empty or only whitespace."""
    return parsing.drop_blank_payloads(read_table(spark, data_dir, "route_events"))


def drop_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events whose payload parses as a route."""
    parsed_df = parsing.parse_payloads(read_log(spark, data_dir))
    return parsing.drop_bad_records(parsed_df).select(*EVENTS.names)


def parse_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads into typed routes, dropping those that violate the strict wire format."""
    parsed_df = parsing.parse_payloads(read_log(spark, data_dir))
    return parsing.drop_bad_records(parsed_df).select("seq", *ROUTE_FIELDS)


def rejected_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write invalid, non-blank payloads to ``quarantine`` with their rejection reason."""
    rejected_df = get_rejected_events(screen_events(read_log(spark, data_dir), rules))
    return write_table(
        rejected_df, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    ).drop("sent_at")


def rekey_by_identity(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich accepted events and assign route ids, so all deliveries of a route share a key."""
    return build_route_records(read_log(spark, data_dir), rules).select(
        *_RECORD_COLUMNS
    )


def latest_routes(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest full record and the delivery count for each route in the log."""
    records_df = build_route_records(read_log(spark, data_dir), rules)
    return get_latest_records(records_df, F.count("*").alias("deliveries"))


def stamp_audit_columns(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Dry-run the upsert and return the audit columns and version of each affected route."""
    records_df = build_route_records(read_log(spark, data_dir), rules)
    with cached(
        upsert.build_proposals(records_df, rules).drop(*IDENTITY_FIELDS)
    ) as proposals_df:
        changes_df = upsert.real_changes(
            proposals_df, read_table(spark, data_dir, "routes")
        )
        return truncate_lineage(
            changes_df.where("is_final").select("id", *AUDIT_STAMPS.names)
        )


def require_route_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    required: tuple[str, ...] = LEG_FIELDS,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write records that lack a ``required`` field to ``held_back`` and the rest to ``passed``.

    Returns the ``held_back`` records with the JSON names of their missing fields.
    """
    validated_df = screen_events(
        read_log(spark, data_dir), replace(rules, required_fields=required)
    )
    is_incomplete = F.col("reason") == MISSING_REQUIRED
    keyed_df = assign_route_ids(
        validated_df.where(F.col("reason").isNull() | is_incomplete), rules
    )
    missing_fields = F.when(is_incomplete, blank_fields(required)).alias("missing")
    records_df = keyed_df.select(
        *_RECORD_COLUMNS, "reason", missing_fields, is_incomplete.alias("held")
    )
    incomplete_df, _ = write_split_by_flag(
        records_df, "held", resolve_output_dir(spark, output_dir), "held_back", "passed"
    )
    return incomplete_df.select("seq", "id", "reason", "missing")


def replay_rejected_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Recover payloads that were rejected only for their field names or timestamp format.

    Writes recovered events to ``route_events`` for reingestion and the rest to ``quarantine``.
    Returns the recovered records with their original rejection reason.
    """
    rejected_df = get_rejected_events(screen_events(read_log(spark, data_dir), rules))
    with cached(repair_and_revalidate(rejected_df, rules)) as revalidated_df:
        invalid_df = revalidated_df.where(F.col("reason").isNotNull())
        written_tables = write_tables(
            resolve_output_dir(spark, output_dir),
            route_events=parsing.drop_bad_records(revalidated_df).select(
                *EVENTS.names, "old_reason"
            ),
            quarantine=invalid_df.select(
                *EVENTS.names, F.col("old_reason").alias("reason")
            ),
        )
    recovered_df = build_route_records(written_tables["route_events"], rules)
    return recovered_df.select("seq", "old_reason", "id", *ROUTE_FIELDS)
