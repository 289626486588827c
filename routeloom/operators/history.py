"""Row-level analysis of the route audit history: versions, field changes and consistency checks.

A route's history is ordered by ``rev`` alone, because revision timestamps can be out of order. A
null ``revtype`` is treated as an update.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import from_epoch_millis
from routeloom.functions.conditions import matching_labels
from routeloom.functions.route import mutable_fields_struct
from routeloom.operators.ordered import (
    OrderedGroups,
    lag_value,
    running_count,
    running_max,
)
from routeloom.operators.skew import HotKeySplit, join_skewed
from routeloom.schemas import DELETE, INSERT, MUTABLE_FIELDS, ROUTE_FIELDS, UPDATE


def has_revtype(revtype: int) -> Column:
    """Return whether a history row has the given revision type; never null."""
    return F.col("revtype").eqNullSafe(revtype)


def plan_route_salting(history: DataFrame) -> HotKeySplit:
    """Plan the hot-key split for history keyed by route ``id`` and ordered by ``rev``."""
    return HotKeySplit.plan(history, ["id"], ["rev"])


def with_revision(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Add ``revtstmp`` and ``username``, which are null where the revision is missing."""
    return join_skewed(history, revisions, ["rev"], "left", told_apart_by="id")


def fill_versions(history: DataFrame, split: HotKeySplit | None = None) -> DataFrame:
    """Set ``version``, counting from 0 each time a route is created; null for deletes."""
    row_number = F.col("_number")
    start_row = F.when(has_revtype(INSERT), row_number).when(
        has_revtype(DELETE), row_number + 1
    )
    version = F.when(~has_revtype(DELETE), row_number - F.coalesce("_start", F.lit(1)))
    return (
        OrderedGroups.of(history, split or plan_route_salting(history))
        .scan(_number=running_count())
        .scan(_start=running_max(start_row))
        .to_frame()
        .withColumn("version", version)
        .select(*history.columns)
    )


def extract_field_changes(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per update and changed mutable field: old and new value, user and time."""
    previous_state = F.col("_before")
    comparisons = (
        F.struct(
            F.lit(field).alias("field_name"),
            previous_state[field].cast("string").alias("old_value"),
            F.col(field).cast("string").alias("new_value"),
        )
        for field in MUTABLE_FIELDS
    )
    changed_at = from_epoch_millis(F.col("revtstmp")).alias("changed_at")
    return (
        OrderedGroups.of(with_revision(history, revisions), plan_route_salting(history))
        .scan(_before=lag_value(_state_unless_deleted()))
        .to_frame()
        .where(~has_revtype(INSERT) & (previous_state != _state_unless_deleted()))
        .select("id", "rev", F.inline(F.array(*comparisons)), "username", changed_at)
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def detect_flapping(history: DataFrame) -> DataFrame:
    """Find routes that reverted a change (A -> B -> A), with revert count and longest streak."""
    state = _state_unless_deleted()
    row_number = F.col("_number")
    state_restored = (state != F.col("_one_back")) & (state == F.col("_two_back"))
    is_revert = F.coalesce(state_restored, F.lit(False))
    return (
        OrderedGroups.of(history, plan_route_salting(history))
        .scan(_one_back=lag_value(state), _number=running_count())
        .scan(_two_back=lag_value(F.col("_one_back")))
        .scan(_last_calm=running_max(F.when(~is_revert, row_number)))
        .to_frame()
        .groupBy("id")
        .agg(
            F.count("*").alias("history_rows"),
            F.count_if(is_revert).alias("reverts"),
            F.max(row_number - F.col("_last_calm")).alias("longest_run"),
            F.max(F.when(is_revert, F.col("rev"))).alias("last_revert_rev"),
        )
        .where(F.col("reverts") > 0)
    )


def find_audit_inconsistencies(
    routes: DataFrame, history: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Reconcile routes, history and revisions, returning one row per id and inconsistency."""
    snapshot = F.struct(F.struct(*ROUTE_FIELDS).alias("fields"), "version")
    audit_summary = (
        fill_versions(with_revision(history, revisions), plan_route_salting(history))
        .groupBy("id")
        .agg(
            F.max_by(F.when(~has_revtype(DELETE), snapshot), "rev").alias("newest"),
            F.min_by(has_revtype(INSERT), "rev").alias("starts_with_insert"),
            F.bool_or(F.col("revtstmp").isNull()).alias("lacks_time"),
        )
    )
    has_history = F.col("lacks_time").isNotNull()
    is_stored = F.col("stored").isNotNull()
    is_active = F.col("newest").isNotNull()
    checks = {
        "no_history": ~has_history,
        "no_row": is_active & ~is_stored,
        "deleted_but_stored": has_history & ~is_active & is_stored,
        "no_insert": ~F.col("starts_with_insert"),
        "no_revision_time": F.col("lacks_time"),
        "values_differ": F.col("stored.fields") != F.col("newest.fields"),
        "version_differs": F.col("stored.version") != F.col("newest.version"),
    }
    return (
        routes.select("id", snapshot.alias("stored"))
        .join(audit_summary, "id", "full")
        .select("id", F.explode(matching_labels(checks)).alias("problem"))
    )


def daily_activity(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count transactions and changes per UTC date and user, including revisions with no changes."""
    group_keys = ["revision_date", "username"]
    revtypes = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
    dated = revisions.withColumn(
        "revision_date", F.to_date(from_epoch_millis(F.col("revtstmp")))
    )
    change_counts = history.groupBy("rev").agg(
        F.count("*").alias("size"),
        *(
            F.count_if(has_revtype(revtype)).alias(name)
            for name, revtype in revtypes.items()
        ),
    )
    per_revision = dated.join(change_counts, "rev", "left")
    per_route = (
        join_skewed(history, dated, ["rev"], "inner", told_apart_by="id")
        .select(*group_keys, "id")
        .distinct()
    )
    return (
        per_revision.unionByName(per_route, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("rev").alias("revisions"),
            *(F.sum(name).alias(name) for name in revtypes),
            F.count("id").alias("routes_touched"),
            F.max("size").alias("largest_revision"),
        )
        .fillna(0)
    )


def _state_unless_deleted() -> Column:
    """Return a history row's mutable fields as a struct; null for deletes, which have no state."""
    return F.when(~has_revtype(DELETE), mutable_fields_struct())


def summarize_route_history(
    history: DataFrame, revisions: DataFrame, *aggs: Column
) -> DataFrame:
    """Return ``history_rows``, any aliased ``aggs`` and the latest revision's metadata per id."""
    metadata_cols = ("revtype", "revtstmp", "username")
    metadata = F.struct(*(F.col(name).alias(f"last_{name}") for name in metadata_cols))
    summary = (
        with_revision(history.select("id", "rev", "revtype"), revisions)
        .groupBy("id")
        .agg(
            F.count("*").alias("history_rows"),
            *aggs,
            F.max_by(metadata, "rev").alias("last"),
        )
    )
    return summary.select(*summary.columns[:-1], "last.*")
