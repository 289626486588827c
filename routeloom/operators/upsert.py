"""Set-based upserts that preserve every intermediate change.

The result is equivalent to applying records one at a time. For each id, the stored row is ordered
before the incoming records and each row is compared with the previous one. Rows that differ are
changes, and their running count gives the version. A whole batch therefore needs one shuffle by
id, and the result does not depend on batch boundaries.

A *proposal* is a candidate row as it would be stored if its id were new, plus ``cause``: a
``BIGINT`` that orders the proposals and identifies their transaction, such as an event's ``seq``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import epoch_millis
from routeloom.functions.route import mutable_fields_struct
from routeloom.operators.enrichment import normalize_airports
from routeloom.operators.ordered import (
    OrderedGroups,
    first,
    lead_value,
    lag_value,
    running_count,
)
from routeloom.operators.skew import HotKeySplit
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import truncate_lineage
from routeloom.schemas import (
    IDENTITY_FIELDS,
    INSERT,
    REVISIONS,
    ROUTE_FIELDS,
    ROUTES,
    UPDATE,
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_IMMUTABLE_COLUMNS = (*IDENTITY_FIELDS, "created_at", "created_by")


def stamp_audit_columns(
    routes: DataFrame, cause_column: str, time_column: str, user: str
) -> DataFrame:
    """Convert keyed, normalized routes to proposals, stamped with ``user`` and ``time_column``."""
    return routes.select(
        "id",
        *ROUTE_FIELDS,
        F.col(time_column).alias("created_at"),
        F.col(time_column).alias("updated_at"),
        F.lit(user).alias("created_by"),
        F.lit(user).alias("updated_by"),
        F.lit(0).cast("bigint").alias("version"),
        F.col(cause_column).alias("cause"),
    )


def build_proposals(records: DataFrame, rules: RouteRules = DEFAULT_RULES) -> DataFrame:
    """Build one proposal per record, each a separate transaction stamped with its arrival time."""
    return stamp_audit_columns(
        normalize_airports(records), "seq", "arrived_at", rules.audit_user
    )


def label_outcomes(
    proposals: DataFrame, stored: DataFrame | None, row_count: int | None = None
) -> DataFrame:
    """Add an ``outcome`` column that labels each proposal as inserted, updated or unchanged.

    Args:
        proposals: Rows with at least ``id``, ``cause`` and the mutable fields.
        stored: The existing rows, at most one per id, or ``None`` for an empty target table.
        row_count: Estimated number of proposals. Avoids a count.
    """
    split = HotKeySplit.plan(proposals, ["id"], ["cause"], row_count)
    if split.cuts and not proposals.is_cached:
        # Scanning split hot keys reads the input twice, and proposals are costly to parse.
        proposals = truncate_lineage(proposals)
    return (
        _with_previous_state(proposals, stored, split)
        .to_frame()
        .where(F.col("cause").isNotNull())
        .select(*proposals.columns, _outcome().alias("outcome"))
    )


def real_changes(
    proposals: DataFrame, stored: DataFrame | None, row_count: int | None = None
) -> DataFrame:
    """Return the full row after each insert or effective update, with ``cause`` and ``revtype``.

    Mutable fields are overwritten, including with nulls. Identity fields and creation audit columns
    keep their initial values, and ``version`` is incremented on each change. ``is_final`` flags the
    last change per id, which avoids another shuffle when updating the table. Takes the same
    arguments as :func:`label_outcomes`, but both inputs must also have ``version``.
    """
    split = HotKeySplit.plan(proposals, ["id"], ["cause"], row_count)
    if split.cuts and stored is not None:
        # Each scan of split hot keys rereads the input, and looking up stored rows is costly.
        stored = truncate_lineage(stored)
    immutable_columns = [
        name for name in _IMMUTABLE_COLUMNS if name in proposals.columns
    ]
    first_row = F.col("_origin")
    updated_columns = {name: first_row[name] for name in immutable_columns} | {
        "version": first_row["version"] + F.col("_number") - 1,
        "revtype": F.when(F.col("_before").isNull(), INSERT)
        .otherwise(UPDATE)
        .cast("short"),
        "is_final": F.col("_next_cause").isNull(),
    }
    return (
        _with_previous_state(proposals, stored, split)
        .where(_outcome() != UNCHANGED)
        .scan(
            _origin=first(F.struct("version", *immutable_columns)),
            _number=running_count(),
            _next_cause=lead_value(F.col("cause")),
        )
        .to_frame()
        .where(F.col("cause").isNotNull())
        .withColumns(updated_columns)
        .select(*proposals.columns, "revtype", "is_final")
    )


def get_final_rows(changes: DataFrame) -> DataFrame:
    """Return the final routes row for each changed id."""
    return changes.where("is_final").select(*ROUTES.names)


def assign_revision_numbers(
    changes: DataFrame, last_rev: int, first_cause: int
) -> DataFrame:
    """Add ``rev``: one monotonically increasing number per ``cause``, greater than ``last_rev``.

    Offsetting ``cause`` leaves gaps, but avoids the global sort that consecutive numbers require.
    """
    return changes.withColumn("rev", F.col("cause") - first_cause + (last_rev + 1))


def extract_revisions(history: DataFrame, *, shared: bool) -> DataFrame:
    """Extract revisions from new history rows. Set ``shared`` to deduplicate shared revisions."""
    revisions = history.select("rev", epoch_millis(F.col("updated_at")), "updated_by")
    return (revisions.distinct() if shared else revisions).toDF(*REVISIONS.names)


def _with_previous_state(
    proposals: DataFrame, stored: DataFrame | None, split: HotKeySplit
) -> OrderedGroups:
    """Union proposals with stored rows and add the previous state per id as ``_before``.

    The stored row has a null ``cause``, so it sorts before the proposals.
    """
    combined = proposals
    if stored is not None:
        combined = combined.unionByName(stored, allowMissingColumns=True).select(
            *proposals.columns
        )
    return OrderedGroups.of(combined, split).scan(
        _before=lag_value(mutable_fields_struct())
    )


def _outcome() -> Column:
    previous_state = F.col("_before")
    return (
        F.when(previous_state.isNull(), INSERTED)
        .when(previous_state != mutable_fields_struct(), UPDATED)
        .otherwise(UNCHANGED)
    )
