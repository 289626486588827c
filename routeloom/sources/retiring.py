"""Archive old flights to limit the growth of a store's routes table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import time_literal
from routeloom.operators.history import summarize_route_history
from routeloom.schemas import CAPTURED_FEED, ROUTES, TEXT
from routeloom.sources.loads import LoadTable
from routeloom.sources.store import ADOPTED, RouteStore


class RouteArchiver:
    """Manages a store's archive table and a change feed that extends the one at ``feed_path``."""

    def __init__(self, store: RouteStore, feed_path: str) -> None:
        self.store = store
        self.archive = LoadTable(store.spark, f"{store.root}/routes_archive", ROUTES)
        self.feed = LoadTable(store.spark, f"{store.root}/captured_feed", CAPTURED_FEED)
        self.feed.link(ADOPTED, feed_path)

    def retire(self, cutoff: datetime, archived_at: datetime, user: str) -> None:
        """Archive the routes departing before ``cutoff``, delete them, then publish tombstones.

        Each step writes one load based on previously committed output, so a failed run can be
        completed by rerunning it. Routes with a null departure time are never archived.
        """
        load_id = self.store.open_load(
            f"retire-{cutoff:%Y%m%dT%H%M%S.%f}-{archived_at:%Y%m%dT%H%M%S.%f}"
        )
        is_departed = F.col("departure_time") < time_literal(cutoff)
        self.archive.write(
            load_id, self.store.routes(before=load_id).where(is_departed)
        )
        archived_df = self.archive.read([load_id])
        self.store.delete(load_id, archived_df, user, archived_at)

        last_seq = self.feed.read().agg(F.max("feed_seq")).first()[0] or 0
        tombstones_df = archived_df.select(
            (F.monotonically_increasing_id() + (last_seq + 1)).alias("feed_seq"),
            F.col("id").alias("msg_key"),
            F.lit(None).cast(TEXT).alias("msg_value"),
            time_literal(archived_at).alias("published_at"),
        )
        self.feed.write(load_id, tombstones_df)

    def report(self) -> DataFrame:
        """Return each route's location (``placed_in``), history summary and tombstone count."""
        tables = {"routes": self.store.routes(), "archive": self.archive.read()}
        active_df, archived_df = (
            df.select(
                "id", F.lit(table_name).alias("placed_in"), "departure_time", "version"
            )
            for table_name, df in tables.items()
        )
        history_df = summarize_route_history(
            self.store.history(), self.store.revisions()
        ).drop("last_username")
        tombstone_counts_df = (
            self.feed.read()
            .where(F.col("msg_value").isNull())
            .groupBy(F.col("msg_key").alias("id"))
            .agg(F.count_distinct("feed_seq").alias("tombstones"))
        )
        report_df = (
            active_df.union(archived_df)
            .join(history_df, "id", "left")
            .join(tombstone_counts_df, "id", "left")
        )
        return report_df.fillna(0, ["history_rows", "tombstones"])
