"""Reconstruct point-in-time states of the routes table from its audit trail.

The state of a route at an instant is its history row with the highest ``rev`` among those with a
revision timestamp at or before that instant. Rows without a revision timestamp are ignored, and a
route whose state is a deletion is excluded. All timestamps are UTC.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import epoch_millis, from_epoch_millis, time_literal
from routeloom.functions.route import mutable_fields_struct
from routeloom.operators.history import (
    fill_versions,
    has_revtype,
    plan_route_salting,
    with_revision,
)
from routeloom.operators.latest import latest_per_key
from routeloom.operators.ordered import OrderedGroups, lead_value
from routeloom.schemas import DELETE, MUTABLE_FIELDS, ROUTE_FIELDS, ROUTES, UPDATE


def state_as_of(
    history: DataFrame, revisions: DataFrame, instant: datetime
) -> DataFrame:
    """Return the routes that existed at ``instant``, each with the ``rev`` of its state."""
    visible = with_revision(history, revisions).where(
        _is_visible_at(time_literal(instant))
    )
    states = latest_per_key(
        visible.select("id", "rev", "revtype", *ROUTE_FIELDS), ["id"], "rev"
    )
    return states.where(~has_revtype(DELETE)).drop("revtype")


def current_state(history: DataFrame) -> DataFrame:
    """Rebuild the current routes table from the full history, recomputing version numbers."""
    latest = latest_per_key(fill_versions(history), ["id"], "rev")
    return latest.where(~has_revtype(DELETE)).fillna({"stops": 0}).select(*ROUTES.names)


def compute_net_changes(
    history: DataFrame, revisions: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the net route additions, removals and changes between ``since`` and ``until``."""
    start = time_literal(since)
    end = time_literal(until)
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(old["values"] != new["values"], "changed")
    )
    return (
        with_revision(history, revisions)
        .where(_is_visible_at(F.greatest(start, end)))
        .groupBy("id")
        .agg(_state_at(start).alias("old"), _state_at(end).alias("new"))
        .select("id", change_kind.alias("change_kind"), *_old_and_new_values())
        .where(F.col("change_kind").isNotNull())
    )


def find_changes_before_departure(
    routes: DataFrame, history: DataFrame, revisions: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the routes whose state at departure differs from their state ``lookback`` earlier."""
    departure = F.col("departure_time")
    timestamped_history = with_revision(history.drop("departure_time"), revisions)
    return (
        plan_route_salting(history)
        .join(timestamped_history, routes.select("id", departure))
        .where(_is_visible_at(departure))
        .groupBy("id", "departure_time")
        .agg(
            _state_at(departure - lookback).alias("old"),
            _state_at(departure).alias("new"),
        )
        .where(F.col("old.values") != F.col("new.values"))
        .select(
            "id",
            "departure_time",
            F.col("old.rev").alias("old_rev"),
            F.col("new.rev").alias("new_rev"),
            *_old_and_new_values(),
        )
    )


def build_validity_intervals(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension in which each state is valid until the route's next revision."""
    timestamped_history = with_revision(history, revisions).withColumn(
        "valid_from", from_epoch_millis(F.col("revtstmp"))
    )
    return (
        OrderedGroups.of(timestamped_history, plan_route_salting(history))
        .scan(successor=lead_value(F.struct("rev", "valid_from")))
        .to_frame()
        .where(~has_revtype(DELETE))
        .select(
            "id",
            "rev",
            *ROUTE_FIELDS,
            "valid_from",
            F.col("successor.valid_from").alias("valid_to"),
            F.col("successor.rev").alias("next_rev"),
            F.col("successor").isNull().alias("is_current"),
        )
    )


def mark_expired(
    history: DataFrame, revisions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add an ``expired`` flag that is true for rows already superseded at ``cutoff``.

    Expired rows are not needed for time travel to ``cutoff`` or later.
    """
    cutoff_revs = (
        with_revision(history, revisions)
        .where(_is_visible_at(time_literal(cutoff)))
        .groupBy("id")
        .agg(F.max("rev").alias("horizon"))
    )
    is_expired = F.col("rev") < F.coalesce("horizon", "rev")
    joined = plan_route_salting(history).join(history, cutoff_revs, "left")
    return joined.select(*history.columns, is_expired.alias("expired"))


def build_rollback_updates(
    routes: DataFrame,
    history: DataFrame,
    revisions: DataFrame,
    faulty_user: str,
    *,
    by: str,
    at: datetime,
) -> DataFrame:
    """Build updates that revert ``faulty_user``'s changes, stamped with user ``by`` and time ``at``.

    A route last changed by the faulty user is restored to the latest history row written by anyone
    else, identified by ``restored_rev``. Routes that other users have changed since are skipped, as
    are routes that would have to be deleted.
    """
    is_other_user = ~F.col("username").eqNullSafe(faulty_user)
    targets = (
        with_revision(history, revisions)
        .fillna({"stops": 0})
        .groupBy("id")
        .agg(
            _latest_state(is_other_user).alias("target"),
            F.max("rev").alias("newest_rev"),
        )
        .where(F.col("target.rev") < F.col("newest_rev"))
    )
    restored_columns = {
        **{field: F.col("target.values")[field] for field in MUTABLE_FIELDS},
        "updated_at": time_literal(at),
        "updated_by": F.lit(by),
        "version": F.col("version") + 1,
        "revtype": F.lit(UPDATE).cast("short"),
    }
    return (
        routes.join(targets, "id")
        .where(F.col("target.values") != mutable_fields_struct())
        .withColumns(restored_columns)
        .select(*ROUTES.names, "revtype", F.col("target.rev").alias("restored_rev"))
    )


def _is_visible_at(instant: Column) -> Column:
    return F.col("revtstmp") <= epoch_millis(instant)


def _latest_state(condition: Column) -> Column:
    """Aggregate to the ``rev`` and ``values`` of the latest matching row, or null for a deletion."""
    state = F.when(
        ~has_revtype(DELETE), F.struct("rev", mutable_fields_struct().alias("values"))
    )
    return F.max_by(state, F.when(condition, F.col("rev")))


def _state_at(instant: Column) -> Column:
    return _latest_state(_is_visible_at(instant))


def _old_and_new_values() -> list[Column]:
    return [
        F.col(f"{side}.values.{field}").alias(f"{side}_{field}")
        for field in MUTABLE_FIELDS
        for side in ("old", "new")
    ]
