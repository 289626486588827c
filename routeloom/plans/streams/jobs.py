"""Stateful streaming jobs. Rerunning with the same ``output_dir`` processes only new files."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import resolve_output_dir
from routeloom.sources.tables import stream_log
from routeloom.streaming.aggregates import (
    IngestHealth,
    LatestRoutes,
    LiveAggregate,
    SenderBursts,
)
from routeloom.streaming.stateful import (
    FeedReplica,
    ChangeDetector,
    RouteCounts,
    StatefulStream,
)


def stream_latest_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest record per route, emitting only the routes present in each batch."""
    service = LatestRoutes(spark, resolve_output_dir(spark, output_dir), rules)
    return _run_to_completion(service, stream_log(spark, data_dir))


def stream_real_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate redeliveries, emitting only new or changed routes with their version."""
    service = ChangeDetector(spark, resolve_output_dir(spark, output_dir), rules)
    return _run_to_completion(service, stream_log(spark, data_dir, in_order=True))


def stream_route_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain running route counts per airline and equipment."""
    service = RouteCounts(spark, resolve_output_dir(spark, output_dir), rules)
    return _run_to_completion(service, stream_log(spark, data_dir))


def stream_ingest_health(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor the rejection rate in sliding one-hour windows and flag windows above 10%."""
    service = IngestHealth(spark, resolve_output_dir(spark, output_dir), rules)
    return _run_to_completion(service, stream_log(spark, data_dir))


def stream_sender_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each airline's events into bursts, including late-arriving events."""
    service = SenderBursts(spark, resolve_output_dir(spark, output_dir), rules)
    return _run_to_completion(service, stream_log(spark, data_dir))


def stream_feed_replica(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a typed routes replica from ``route_feed``, applying tombstones as deletes."""
    service = FeedReplica(spark, resolve_output_dir(spark, output_dir))
    return _run_to_completion(service, stream_log(spark, data_dir, "route_feed"))


def _run_to_completion(
    service: LiveAggregate | StatefulStream, stream_df: DataFrame
) -> DataFrame:
    service.start(stream_df).awaitTermination()
    return service.read()
