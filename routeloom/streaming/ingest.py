"""End-to-end ingestion of raw events into routes, audit trail, change feed and quarantine."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeloom.operators.feed import encode_changes, get_latest_records
from routeloom.operators.intake import (
    intake_counts,
    is_rejected,
    assign_route_ids,
    get_rejected_events,
    screen_events,
)
from routeloom.operators.parsing import drop_bad_records
from routeloom.operators.upsert import build_proposals
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import cached, run_concurrently
from routeloom.schemas import MUTABLE_FIELDS, PUBLISHED_FEED, QUARANTINE
from routeloom.sources.broker import assign_sequence_numbers, records_to_events
from routeloom.sources.database import StoreMirror
from routeloom.sources.loads import LoadTable, Sink
from routeloom.sources.sequencing import LATE, BatchSplitLog
from routeloom.sources.store import RouteStore, StoreConflict
from routeloom.streaming import runner

FLUSH_INTERVAL = timedelta(seconds=1)


def feed_table(store: RouteStore) -> LoadTable:
    """Return the default change feed sink, a table under the store's root."""
    return LoadTable(store.spark, f"{store.root}/route_feed", PUBLISHED_FEED)


def quarantine_table(store: RouteStore) -> LoadTable:
    """Return the default sink for rejected events, a table under the store's root."""
    return LoadTable(store.spark, f"{store.root}/quarantine", QUARANTINE)


def build_delivery_report(store: RouteStore, feed: DataFrame) -> DataFrame:
    """Return each published route's stored values and the number of rows written to each sink."""
    audit_counts = (
        store.history()
        .where(F.col("cause").isNotNull())
        .join(store.revisions(), "rev", "left")
        .groupBy("id")
        .agg(F.count("*").alias("history_rows"), F.count("revtstmp").alias("revisions"))
    )
    feed_counts = feed.groupBy(F.col("msg_key").alias("id")).agg(
        F.count("*").alias("feed_rows")
    )
    return (
        store.routes()
        .select("id", *MUTABLE_FIELDS, "version")
        .join(audit_counts, "id", "left")
        .fillna(0, ["history_rows", "revisions"])
        .join(feed_counts, "id")
    )


class RouteIngest:
    """Upserts raw events into a store and fans them out to the other sinks.

    Each batch is parsed once and written to the store first, so feed consumers never see a route
    that is missing from the table. Table writes are idempotent per load, so a restart completes
    a partially written batch without creating duplicates.

    A backlog is processed in bounded loads of consecutive ``seq``, each committed separately. An
    event is quarantined as ``late`` if a later event from its source, or from the store's
    backfill, has already been applied.

    Args:
        store: The routes table and its audit trail.
        rules: Enrichment rules and the audit user.
        feed: Sink that receives one keyed JSON record per accepted event.
        quarantine: Sink that receives rejected events with their rejection reason.
        mirror: A database that is kept in sync with the store.
        coalesce: Publish only the latest record for each route in a load.
    """

    def __init__(
        self,
        store: RouteStore,
        rules: RouteRules = DEFAULT_RULES,
        *,
        feed: Sink | None = None,
        quarantine: Sink | None = None,
        mirror: StoreMirror | None = None,
        coalesce: bool = False,
    ) -> None:
        self.store, self.rules = store, rules
        self.feed = feed or feed_table(store)
        self.quarantine = quarantine or quarantine_table(store)
        self.mirror, self.coalesce = mirror, coalesce
        self._backfills = BatchSplitLog(store.spark, f"{store.root}/_backfill_ranges")
        if mirror:
            mirror.require_wide_revisions()

    def start(
        self, events: DataFrame, checkpoint: str, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Ingest a stream of events that already have ``seq`` and ``arrived_at``."""
        return self._start(events, checkpoint, interval, from_topic=False)

    def start_live(
        self,
        records: DataFrame,
        checkpoint: str,
        interval: timedelta | None = FLUSH_INTERVAL,
    ) -> StreamingQuery:
        """Ingest a stream of topic records, using wall-clock arrival times."""
        return self._start(
            records_to_events(records), checkpoint, interval, from_topic=True
        )

    def backfill(self, events: DataFrame) -> None:
        """Backfill an empty store from a full event log. Later runs load only new events."""
        other_loads = [
            load for load in self.store.loads() if load.split("-")[1] != "backfill"
        ]
        if other_loads:
            raise StoreConflict(
                f"a backfill needs an empty store, but there is {other_loads[0]}"
            )
        for progress, load_df in self._backfills.loads_of_log(events):
            load = self.store.open_load(f"backfill-{progress.events}")
            with cached(_prune_raw_payloads(self._prepare(load_df))) as batch:
                # The first load is the entire table, so write it as a bucketed snapshot.
                self._fan_out(load, batch, rewrite=int(load.partition("-")[0]) == 0)

    def _start(
        self,
        events: DataFrame,
        checkpoint: str,
        interval: timedelta | None,
        *,
        from_topic: bool,
    ) -> StreamingQuery:
        backfill_end = self._backfills.progress_before(self._backfills.runs())
        split_log = BatchSplitLog(
            self.store.spark, f"{checkpoint}/ranges", origin=backfill_end
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # The query id and batch ids are stable for the lifetime of the checkpoint.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_key = f"{query_id}-{batch_id}"
            prev_progress = split_log.progress_before(batch_id)
            batch = _prune_raw_payloads(
                batch, is_late=False if from_topic else prev_progress.covers()
            )
            # Topic batches are already size-limited by the source.
            with cached(batch) if from_topic else split_log.holding(batch) as staged_df:
                if from_topic:
                    staged_df = assign_sequence_numbers(
                        staged_df, prev_progress.last_seq
                    )
                splits = split_log.cuts_of(batch_id, staged_df)
                for progress, load_df in split_log.unfinished(splits, staged_df):
                    self._fan_out(
                        self.store.open_load(f"{batch_key}-{progress.events}"), load_df
                    )
                if splits.covered:
                    late_df = staged_df.where(prev_progress.covers())
                    late_df = late_df.withColumn(
                        "reason", F.coalesce("reason", F.lit(LATE))
                    )
                    self.quarantine.write(
                        f"{LATE}-{batch_key}", get_rejected_events(late_df)
                    )

        prepared_df = self._prepare(events).observe("intake", *intake_counts())
        return runner.start(
            prepared_df.writeStream.foreachBatch(write_batch), checkpoint, interval
        )

    def _prepare(self, events: DataFrame) -> DataFrame:
        return assign_route_ids(screen_events(events, self.rules), self.rules)

    def _fan_out(self, load: str, batch: DataFrame, *, rewrite: bool = False) -> None:
        records = drop_bad_records(batch)
        self.store.upsert(load, build_proposals(records, self.rules), rewrite=rewrite)
        if self.mirror:
            self.mirror.catch_up(self.store, up_to=load)
        changes = encode_changes(
            get_latest_records(records) if self.coalesce else records
        )
        run_concurrently(
            self.store.spark,
            lambda: self.feed.write(load, changes),
            lambda: self.quarantine.write(load, get_rejected_events(batch)),
        )
        self.store.compact_if_due()


def _prune_raw_payloads(batch: DataFrame, is_late: Column | bool = False) -> DataFrame:
    """Null out raw payloads to reduce cache size, except for events that will be quarantined."""
    keep_raw = is_rejected() | is_late
    return batch.withColumns(
        {c: F.when(keep_raw, F.col(c)) for c in ("msg_key", "msg_value")}
    )
