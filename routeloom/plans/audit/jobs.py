"""Jobs on the history table ``routes_aud`` and the revision log ``revinfo``. Timestamps are UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.operators import history, time_travel
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import truncate_lineage, resolve_output_dir
from routeloom.schemas import MUTABLE_FIELDS
from routeloom.sources.loads import compute_load_name
from routeloom.sources.store import store_on_tables
from routeloom.sources.tables import read_table, write_split_by_flag, write_table


def route_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the history with its missing version numbers backfilled."""
    backfilled = history.fill_versions(read_table(spark, data_dir, "routes_aud"))
    written = write_table(
        backfilled, f"{resolve_output_dir(spark, output_dir)}/routes_aud"
    )
    return written.select("id", "rev", "revtype", "version")


def rebuild_routes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the routes table from history alone, to recover from data loss or manual edits."""
    rebuilt = time_travel.current_state(read_table(spark, data_dir, "routes_aud"))
    return write_table(rebuilt, f"{resolve_output_dir(spark, output_dir)}/routes")


def routes_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: datetime = datetime(2025, 2, 10),
    output_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot of the routes table as of ``instant``."""
    snapshot = time_travel.state_as_of(*_read_audit_trail(spark, data_dir), instant)
    return write_table(
        snapshot, f"{resolve_output_dir(spark, output_dir)}/routes_snapshot"
    )


def route_validity_intervals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 dimension table with every route state and its validity interval."""
    dimension = time_travel.build_validity_intervals(
        *_read_audit_trail(spark, data_dir)
    )
    return write_table(
        dimension, f"{resolve_output_dir(spark, output_dir)}/route_dimension"
    )


def route_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level route changes with the user, timestamp, and old and new values."""
    return history.extract_field_changes(*_read_audit_trail(spark, data_dir))


def route_net_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2025, 2, 1),
    until: datetime = datetime(2025, 2, 22),
) -> DataFrame:
    """Return the net changes that a consumer synced at ``since`` must apply to reach ``until``."""
    return time_travel.compute_net_changes(
        *_read_audit_trail(spark, data_dir), since, until
    )


def last_minute_changes(
    spark: SparkSession, data_dir: str, *, notice: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the flights with a net change in the ``notice`` period before departure."""
    routes = read_table(spark, data_dir, "routes")
    return time_travel.find_changes_before_departure(
        routes, *_read_audit_trail(spark, data_dir), notice
    )


def check_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between the routes table, history and revision log, by id."""
    return history.find_audit_inconsistencies(
        read_table(spark, data_dir, "routes"), *_read_audit_trail(spark, data_dir)
    )


def revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and changes per user and day."""
    return history.daily_activity(*_read_audit_trail(spark, data_dir))


def flapping_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes whose values repeatedly revert, a sign of competing senders or replays."""
    return history.detect_flapping(read_table(spark, data_dir, "routes_aud"))


def roll_back_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    faulty_user: str = "loader_01",
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Revert ``faulty_user``'s latest updates in one new revision and return the restored values.

    Writes to the store in ``output_dir``, which uses the tables in ``data_dir`` as its base.
    Existing history is left unchanged.
    """
    store = store_on_tables(spark, data_dir, resolve_output_dir(spark, output_dir))
    tables = store.routes(), store.history(), store.revisions()
    now = datetime.now(UTC).replace(tzinfo=None)
    restored = truncate_lineage(
        time_travel.build_rollback_updates(
            *tables, faulty_user, by=rules.audit_user, at=now
        )
    )
    store.amend(
        store.open_load(compute_load_name("roll-back", restored.drop("updated_at"))),
        restored,
    )
    return restored.select("id", "restored_rev", *MUTABLE_FIELDS, "version")


def expire_route_history(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: datetime = datetime(2025, 2, 10),
    output_dir: str | None = None,
) -> DataFrame:
    """Retain the history needed for time travel from ``limit`` onward and archive the rest.

    All revisions are kept, since both tables reference them. Returns each row's destination.
    """
    history_df, revisions = _read_audit_trail(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    flagged = time_travel.mark_expired(history_df, revisions, limit)
    archived, retained = write_split_by_flag(
        flagged, "expired", target_dir, "routes_aud_archive", "routes_aud"
    )
    write_table(revisions, f"{target_dir}/revinfo")
    return (
        retained.withColumn("placed_in", F.lit("history"))
        .union(archived.withColumn("placed_in", F.lit("archive")))
        .select("id", "rev", "revtype", "placed_in")
    )


def _read_audit_trail(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "routes_aud"), read_table(
        spark, data_dir, "revinfo"
    )
