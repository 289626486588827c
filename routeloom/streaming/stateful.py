"""Stateful streams that compare each micro-batch with the previous state.

State is stored in a durable table rather than managed by per-key callbacks, which would send all
rows of a hot key to one Python worker. Each batch reads only the state written by earlier batches,
so replaying it after a failure produces the same output.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeloom.operators import feed
from routeloom.operators.enrichment import normalize_airports
from routeloom.operators.intake import build_route_records
from routeloom.operators.upsert import real_changes, build_proposals
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import cached
from routeloom.schemas import (
    BIGINT,
    BOOLEAN,
    CAPTURED_FEED,
    INSERT,
    INT,
    ROUTE,
    TEXT,
    build_schema,
)
from routeloom.sources.loads import KeyedTable, LoadTable, write_in_order
from routeloom.streaming.runner import start_ordered_loading, start_loading

_VERSIONED_STATE_SCHEMA = build_schema(
    code_share=TEXT, stops=INT, equipment=TEXT, version=BIGINT
)
_COUNTS_SCHEMA = build_schema(route_count=BIGINT, nonstop=BIGINT, code_shares=BIGINT)


class StatefulStream(ABC):
    """Base class for streams that store their tables and checkpoint in one directory."""

    folder: str
    state: KeyedTable

    @abstractmethod
    def write(self, load: str, df: DataFrame) -> None:
        """Apply one batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Consume ``stream``, resuming from the checkpoint."""
        self.state.begin_writing()
        return start_loading(stream, self.write, self.folder, interval)


class ChangeDetector(StatefulStream):
    """Emits only new and changed routes. Late events are written to a separate table."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: RouteRules = DEFAULT_RULES
    ) -> None:
        self.folder, self.rules = base_dir, rules
        change_schema = build_schema(
            build_schema(seq=BIGINT, id=TEXT, change_kind=TEXT), _VERSIONED_STATE_SCHEMA
        )
        self.emitted = LoadTable(
            spark, f"{base_dir}/changes", build_schema(change_schema, is_final=BOOLEAN)
        )
        self.state = KeyedTable(
            spark,
            f"{base_dir}/state",
            build_schema(_VERSIONED_STATE_SCHEMA, id=TEXT),
            ["id"],
        )

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Consume ``stream`` in ``seq`` order, resuming from the checkpoint."""
        self.state.begin_writing()
        return start_ordered_loading(stream, self.write, self.folder, interval)

    def write(self, load: str, df: DataFrame) -> None:
        """Append the changes in a load, then upsert the latest per id into the state table."""
        proposals = build_proposals(build_route_records(df, self.rules), self.rules)
        with cached(
            proposals.select("id", "cause", *_VERSIONED_STATE_SCHEMA.names)
        ) as batch:
            changes = real_changes(batch, self.state.lookup(batch, before=load))
            kind = F.when(F.col("revtype") == INSERT, "new").otherwise("changed")
            changes = changes.withColumnRenamed("cause", "seq").withColumn(
                "change_kind", kind
            )
            self.emitted.write(load, changes)
        self.state.write(load, self.emitted.read([load]).where("is_final"))

    def read(self) -> DataFrame:
        """Return all changes emitted so far."""
        return self.emitted.read().drop("is_final")


class RouteCounts(StatefulStream):
    """Counts routes per airline and equipment, retracting updated routes from their old group."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: RouteRules = DEFAULT_RULES
    ) -> None:
        self.folder, self.rules = base_dir, rules
        counts_schema = build_schema(
            build_schema(airline=TEXT, equipment=TEXT), _COUNTS_SCHEMA
        )
        self.counts = LoadTable(spark, f"{base_dir}/counts", counts_schema)
        state_schema = build_schema(ROUTE, id=TEXT, seq=BIGINT)
        self.state = KeyedTable(spark, f"{base_dir}/routes", state_schema, ["id"])

    def write(self, load: str, df: DataFrame) -> None:
        """Update the counts incrementally from a batch, without recounting unaffected routes."""
        with (
            cached(
                feed.get_latest_records(build_route_records(df, self.rules))
            ) as batch,
            cached(
                _filter_newer_rows(batch, self.state.lookup(batch, before=load), "seq")
            ) as updates,
        ):
            replaced_df = updates.where(F.col("replaced").isNotNull()).select(
                "replaced.*"
            )
            prev_loads = [label for label in self.counts.known_loads() if label < load]
            counts = (
                self.counts.read(prev_loads[-1:])
                .unionByName(_compute_count_deltas(updates, +1))
                .unionByName(_compute_count_deltas(replaced_df, -1))
                .groupBy("airline", "equipment")
                .agg(*(F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names))
                .where(F.col("route_count") > 0)
            )
            write_in_order(load, (self.state.updates, updates), (self.counts, counts))
        self.state.compact_if_due()

    def read(self) -> DataFrame:
        """Return the latest counts for groups with at least one route."""
        return self.counts.read(self.counts.loads()[-1:])


class FeedReplica(StatefulStream):
    """A typed replica of the routes table, maintained from the change feed.

    Tombstones are retained with their ``feed_seq`` but hidden from readers, so redelivery of a
    stale record cannot restore a deleted route.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.folder = base_dir
        state_schema = build_schema(
            build_schema(id=TEXT, feed_seq=BIGINT, status=TEXT), ROUTE
        )
        self.state = KeyedTable(spark, f"{base_dir}/routes", state_schema, ["id"])
        quarantine_schema = build_schema(CAPTURED_FEED, reason=TEXT)
        self.quarantine = LoadTable(spark, f"{base_dir}/quarantine", quarantine_schema)

    def write(self, load: str, df: DataFrame) -> None:
        """Apply a batch of feed records, quarantining those that are corrupt or have no key."""
        with cached(feed.decode_changes(df)) as decoded:
            reason = F.when(F.col("msg_key").isNull(), "keyless").otherwise(
                feed.CORRUPT
            )
            invalid_df = (
                decoded.where(~feed.is_applicable())
                .withColumn("reason", reason)
                .distinct()
            )
            batch = normalize_airports(feed.get_latest_feed_state(decoded))
            updates = _filter_newer_rows(
                batch, self.state.lookup(batch, before=load), "feed_seq"
            )
            write_in_order(
                load, (self.quarantine, invalid_df), (self.state.updates, updates)
            )
        self.state.compact_if_due()

    def read(self) -> DataFrame:
        """Return the current routes, excluding tombstones."""
        return self.state.read().where(F.col("status") == feed.ROUTE).drop("status")


def _filter_newer_rows(
    batch: DataFrame, state_df: DataFrame, order_col: str
) -> DataFrame:
    """Return rows that are new or newer than the stored row, which is attached as ``replaced``."""
    previous_df = state_df.select("id", F.struct(*state_df.columns).alias("replaced"))
    replaced = F.col("replaced")
    is_newer = replaced.isNull() | (F.col(order_col) > replaced[order_col])
    return batch.join(previous_df, "id", "left").where(is_newer)


def _compute_count_deltas(routes: DataFrame, sign: int) -> DataFrame:
    """Return each route's deltas to its group's counts. ``sign`` is +1 to add, -1 to retract."""
    return routes.select(
        "airline",
        "equipment",
        F.lit(sign).alias("route_count"),
        F.when(F.col("stops") == 0, sign).otherwise(0).alias("nonstop"),
        F.when(F.col("code_share") == "Y", sign).otherwise(0).alias("code_shares"),
    )
