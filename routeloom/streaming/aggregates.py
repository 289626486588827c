"""Live tables built from streaming aggregations backed by Spark's state store.

No watermarks are used: routes never expire and late events are never dropped. State is therefore
unbounded, so use the RocksDB state store, as :func:`routeloom.runtime.session_builder` does.
Partial aggregation runs before the shuffle, so a hot key sends only one row per task to its state.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from routeloom.functions.clock import epoch_micros, floor_divide, duration_to_micros
from routeloom.operators.feed import get_latest_records
from routeloom.operators.intake import intake_counts, build_route_records, screen_events
from routeloom.operators.ordered import OrderedGroups, sessionize
from routeloom.operators.skew import HotKeySplit
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.schemas import BIGINT, ROUTE, TEXT, TIME, build_schema
from routeloom.sources.loads import KeyedTable
from routeloom.streaming.runner import start_upserting


class LiveAggregate(ABC):
    """An aggregation over the event stream, with its table and checkpoint in one directory."""

    schema: StructType
    keys: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, folder: str, rules: RouteRules = DEFAULT_RULES
    ) -> None:
        self.folder, self.rules = folder, rules
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)

    @abstractmethod
    def aggregate(self, events_df: DataFrame) -> DataFrame:
        """Aggregate raw events into one row per key."""

    def start(
        self, events_df: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch's updated groups. Events may be unordered."""
        return start_upserting(
            self.aggregate(events_df), self.table, self.folder, interval
        )

    def read(self) -> DataFrame:
        """Read the result as of the last committed micro-batch."""
        return self.table.read()


class LatestRoutes(LiveAggregate):
    """The latest record for each route, by ``seq``."""

    schema = build_schema(build_schema(id=TEXT, seq=BIGINT), ROUTE)
    keys = ("id",)

    def aggregate(self, events_df: DataFrame) -> DataFrame:
        """Return the latest full record for each route ID."""
        return get_latest_records(build_route_records(events_df, self.rules))


class IngestHealth(LiveAggregate):
    """Received, blank, rejected and accepted event counts in sliding windows of arrival time."""

    schema = build_schema(
        window_start=TIME,
        received=BIGINT,
        blank=BIGINT,
        rejected=BIGINT,
        accepted=BIGINT,
    )
    keys = ("window_start",)
    length, slide = "60 minutes", "15 minutes"
    alert_above_percent = 10

    def aggregate(self, events_df: DataFrame) -> DataFrame:
        """Compute the event counts for each window."""
        return (
            screen_events(events_df, self.rules)
            .groupBy(F.window("arrived_at", self.length, self.slide))
            .agg(*intake_counts())
            .withColumn("window_start", F.col("window.start"))
        )

    def read(self) -> DataFrame:
        """Read the windows, setting ``alert`` where the rejection rate exceeds the threshold."""
        exceeds_threshold = (
            F.col("rejected") * 100 > F.col("received") * self.alert_above_percent
        )
        return super().read().withColumn("alert", exceeds_threshold)


class SenderBursts(LiveAggregate):
    """Publishing sessions per airline, separated by gaps longer than ``longest_pause``.

    The stream counts records in time buckets (``cell``) as wide as the session gap, so all records
    in a bucket belong to one session, however late they arrive. Adjacent buckets are sessionized
    on read, which lets a late record merge two sessions without retracting earlier output.
    """

    schema = build_schema(
        airline=TEXT,
        cell=BIGINT,
        first_sent=TIME,
        last_sent=TIME,
        deliveries=BIGINT,
        late_deliveries=BIGINT,
    )
    keys = ("airline", "cell")
    longest_pause = timedelta(minutes=10)
    late_after = timedelta(hours=1)

    def aggregate(self, events_df: DataFrame) -> DataFrame:
        """Compute the time range and delivery counts per airline and ``sent_at`` bucket."""
        sent_at = F.col("sent_at")
        time_bucket = floor_divide(
            epoch_micros(sent_at), duration_to_micros(self.longest_pause)
        )
        return (
            build_route_records(events_df, self.rules)
            .dropna(subset=["airline", "sent_at"])
            .groupBy("airline", time_bucket.alias("cell"))
            .agg(
                F.min(sent_at).alias("first_sent"),
                F.max(sent_at).alias("last_sent"),
                F.count("*").alias("deliveries"),
                F.count_if(F.col("arrived_at") - sent_at > self.late_after).alias(
                    "late_deliveries"
                ),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per airline and session, including open sessions."""
        buckets_df = super().read()
        ordered_groups = OrderedGroups.of(
            buckets_df, HotKeySplit.plan(buckets_df, ["airline"], ["cell"])
        )
        start = epoch_micros(F.col("first_sent"))
        end = epoch_micros(F.col("last_sent"))
        return (
            sessionize(
                ordered_groups, start, end, duration_to_micros(self.longest_pause)
            )
            .groupBy("airline", "chain")
            .agg(
                F.min("first_sent").alias("first_sent"),
                F.max("last_sent").alias("last_sent"),
                F.sum("deliveries").alias("deliveries"),
                F.sum("late_deliveries").alias("late_deliveries"),
            )
            .drop("chain")
        )
