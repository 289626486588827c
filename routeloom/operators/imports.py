"""Prepare typed route imports for direct upsert, as individual lines or as batches (lists).

Imported lines are keyed and normalized but not enriched: their timestamps are stored as given.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.route import mutable_fields_struct, too_long_to_store
from routeloom.operators.enrichment import to_route_rows
from routeloom.operators.intake import TOO_LONG
from routeloom.operators.parsing import drop_bad_records
from routeloom.operators.skew import join_skewed
from routeloom.operators.upsert import stamp_audit_columns
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.schemas import IDENTITY_FIELDS, IMPORTS, MUTABLE_FIELDS

LIST_REFUSED = "list_refused"


def validate_lines(imports: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each line with a string that exceeds the length limit."""
    return imports.withColumn("reason", F.when(too_long_to_store(), TOO_LONG))


def validate_lists(imports: DataFrame) -> DataFrame:
    """Add ``reason`` and ``list_time``, rejecting the whole batch if any line is invalid."""
    lines = validate_lines(imports)
    batch_stats = lines.groupBy("batch_id").agg(
        F.max("submitted_at").alias("list_time"), F.count("reason").alias("_bad_lines")
    )
    return (
        join_skewed(lines, batch_stats, ["batch_id"], "inner", told_apart_by="line_id")
        .withColumn(
            "reason",
            F.coalesce("reason", F.when(F.col("_bad_lines") > 0, LIST_REFUSED)),
        )
        .drop("_bad_lines")
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines as submitted, with their ``reason``."""
    return validated.where(F.col("reason").isNotNull()).select(*IMPORTS.names, "reason")


def build_line_upserts(
    validated: DataFrame, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Build one upsert per line accepted by :func:`validate_lines`, each in its own transaction."""
    lines = to_route_rows(drop_bad_records(validated), rules)
    return stamp_audit_columns(lines, "line_id", "submitted_at", rules.audit_user)


def build_list_upserts(
    validated: DataFrame, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Build one upsert per id in each batch accepted by :func:`validate_lists`.

    A batch is one transaction, so only its net change to a route is applied: the identity fields
    of the first line with the mutable fields of the last.
    """
    net_changes = (
        to_route_rows(drop_bad_records(validated), rules)
        .groupBy("id", "batch_id", "list_time")
        .agg(
            F.min_by(F.struct(*IDENTITY_FIELDS), "line_id").alias("identity"),
            F.max_by(mutable_fields_struct(), "line_id").alias("state"),
        )
        .select("id", "batch_id", "list_time", "identity.*", "state.*")
    )
    return stamp_audit_columns(net_changes, "batch_id", "list_time", rules.audit_user)


def lookup_stored(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Look up each line by id: whether it exists, the stored values and whether they differ."""
    stored = routes.select("id", mutable_fields_struct().alias("stored"), "version")
    return join_skewed(lines, stored, ["id"], "left", told_apart_by="line_id").select(
        "line_id",
        "id",
        F.col("stored").isNotNull().alias("found"),
        *(F.col("stored")[field].alias(f"stored_{field}") for field in MUTABLE_FIELDS),
        F.col("version").alias("stored_version"),
        (F.col("stored") != mutable_fields_struct()).alias("differs"),
    )
