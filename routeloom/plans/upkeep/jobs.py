"""Validation and repair jobs for ``routes`` and its unconstrained replica ``routes_replica``."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.operators import identity, replica
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import resolve_output_dir
from routeloom.schemas import ROUTE_FIELDS
from routeloom.sources.tables import read_table, write_tables


def check_route_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replica ids that violate the routes table's constraints, by rule and column."""
    return replica.constraint_breaches(read_table(spark, data_dir, "routes_replica"))


def diff_route_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids whose rows differ between table and replica, with the mismatch type."""
    replica_df = read_table(spark, data_dir, "routes_replica")
    return replica.diff_replica(read_table(spark, data_dir, "routes"), replica_df)


def merge_route_replica(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the table with its replica, keeping the higher version, and write the result.

    Replica rows that violate the table's constraints are written to ``quarantine``.
    """
    valid_df, invalid_df = replica.sort_out_unstorable(
        read_table(spark, data_dir, "routes_replica")
    )
    merged_df = replica.merge_replica(read_table(spark, data_dir, "routes"), valid_df)
    written_tables = write_tables(
        resolve_output_dir(spark, output_dir), routes=merged_df, quarantine=invalid_df
    )
    return written_tables["routes"]


def verify_route_ids(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Find routes whose stored and recomputed ids differ, so a redelivery would not match them."""
    return identity.find_stale_ids(read_table(spark, data_dir, "routes"), rules)


def migrate_slot_width(
    spark: SparkSession,
    data_dir: str,
    *,
    slot: timedelta = timedelta(minutes=60),
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the table re-keyed for a wider ``slot``, merging routes that get the same id.

    Also writes ``id_map``, which maps each old id to its new id.
    """
    routes_df = read_table(spark, data_dir, "routes")
    rekeyed_df = identity.rekey_routes(routes_df, replace(rules, slot=slot))
    written_tables = write_tables(
        resolve_output_dir(spark, output_dir),
        routes=identity.merge_rekeyed(rekeyed_df),
        id_map=rekeyed_df.select("old_id", F.col("id").alias("new_id")),
    )
    output_columns = (
        "id",
        "kept_id",
        *ROUTE_FIELDS,
        "created_at",
        "updated_at",
        "merged",
    )
    return written_tables["routes"].select(*output_columns)


def near_duplicate_routes(
    spark: SparkSession, data_dir: str, *, tolerance: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Cluster near-duplicate routes that differ in spelling or slightly in departure time."""
    return identity.near_duplicates(read_table(spark, data_dir, "routes"), tolerance)
