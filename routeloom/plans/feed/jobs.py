"""Jobs that build the change feed from ``route_events`` or read the captured ``route_feed``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.operators import feed
from routeloom.operators.intake import build_route_records
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import truncate_lineage, resolve_output_dir
from routeloom.schemas import PUBLISHED_FEED, ROUTE_FIELDS
from routeloom.sources.broker import FEED_TOPIC, TopicFeedSink, FileTopicSink
from routeloom.sources.endpoint import Endpoint
from routeloom.sources.tables import read_log, read_table, stream_log, write_table
from routeloom.streaming.ingest import FLUSH_INTERVAL
from routeloom.streaming.relay import start_publishing, start_ordered_publishing

_CANDIDATE_INTERVALS = tuple(
    timedelta(seconds=seconds) for seconds in (1, 10, 60, 600, 3600)
)


def route_changes(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Return the route changelog as typed rows. Redeliveries count as updates."""
    return build_route_records(read_log(spark, data_dir), rules).select(
        "seq", "id", *ROUTE_FIELDS
    )


def publish_route_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    sink: Endpoint | TopicFeedSink | None = None,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream every record to ``sink`` as JSON keyed by route id, and return the full feed.

    File sinks include ``seq``. Topics receive only ``key`` and ``value``, in ``seq`` order per key.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    sink = sink or Endpoint("parquet", f"{base_dir}/route_feed")
    if isinstance(sink, Endpoint) and sink.path is None:
        sink = TopicFeedSink(sink)
    if isinstance(sink, TopicFeedSink):
        publish_kwargs = {
            "sink": sink,
            "min_batches": 1,
            "rules": rules,
            "output_dir": base_dir,
        }
        return publish_route_topic(spark, data_dir, **publish_kwargs)
    events_df = stream_log(spark, data_dir)
    start_publishing(
        events_df, sink, f"{base_dir}/checkpoint", rules=rules
    ).awaitTermination()
    return sink.read(spark, PUBLISHED_FEED)


def publish_route_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    sink: TopicFeedSink | FileTopicSink | None = None,
    topic: str = FEED_TOPIC,
    coalesce: bool = False,
    min_batches: int = 3,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream records to a keyed topic in order, so each route's last message is its latest state.

    If ``sink`` is omitted, ``topic`` is emulated with files in ``output_dir``. With ``coalesce``,
    only the latest record per route in each batch is sent. Returns the messages in the sink.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    sink = sink or FileTopicSink(f"{base_dir}/{topic}")
    events_df = stream_log(spark, data_dir, in_order=True)
    start_ordered_publishing(
        events_df, sink, base_dir, rules=rules, coalesce=coalesce, min_loads=min_batches
    ).awaitTermination()
    return sink.read(spark)


def coalesce_route_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: timedelta = FLUSH_INTERVAL,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a coalesced feed with only the latest record per route in each flush ``interval``."""
    coalesced_df = feed.coalesce_changes(
        build_route_records(read_log(spark, data_dir), rules), interval
    )
    written_df = write_table(
        coalesced_df, f"{resolve_output_dir(spark, output_dir)}/route_feed"
    )
    return written_df.select("msg_key", "interval_start", "seq", "msg_value", "merged")


def flush_interval_savings(
    spark: SparkSession,
    data_dir: str,
    *,
    intervals: Sequence[timedelta] = _CANDIDATE_INTERVALS,
    rules: RouteRules = DEFAULT_RULES,
) -> DataFrame:
    """Report the reduction in feed volume for each candidate flush interval, to guide tuning."""
    return feed.coalescing_savings(
        build_route_records(read_log(spark, data_dir), rules), intervals
    )


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tombstones (records with a null value) from the captured feed."""
    return feed.drop_tombstones(read_table(spark, data_dir, "route_feed"))


def decode_route_changes(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Decode each distinct feed record as a route, a tombstone or, unless ``strict``, corrupt."""
    # Rows with the same ``feed_seq`` are exact duplicates.
    records_df = read_log(spark, data_dir, "route_feed").distinct()
    return feed.decode_changes(records_df, strict=strict).drop("msg_value")


def compact_change_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the latest record for each non-deleted key, so new consumers bootstrap quickly."""
    compacted_df = feed.compact_feed(read_table(spark, data_dir, "route_feed"))
    return write_table(
        compacted_df, f"{resolve_output_dir(spark, output_dir)}/route_feed"
    )


def reconcile_change_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report drift between the feed and ``routes``, and write the records that repair it."""
    feed_df = read_log(spark, data_dir, "route_feed")
    drift_df = truncate_lineage(
        feed.detect_feed_drift(feed_df, read_table(spark, data_dir, "routes"))
    )
    repairs_df = drift_df.select(
        F.col("id").alias("msg_key"), F.col("repair_value").alias("msg_value")
    )
    write_table(repairs_df, f"{resolve_output_dir(spark, output_dir)}/feed_repairs")
    return drift_df


def feed_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publication lag of each audited change and identify unpublished changes."""
    history_df = read_table(spark, data_dir, "routes_aud")
    row_count = history_df.count() + read_table(spark, data_dir, "route_feed").count()
    return feed.compute_publication_lags(
        read_log(spark, data_dir, "route_feed"), history_df, row_count
    )
