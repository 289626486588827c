"""Stateless streams for landing raw event files and standalone change feed publishing.

Spark's file sink keeps a commit log, so file output is exactly-once across restarts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from routeloom.operators.feed import encode_changes, get_latest_records
from routeloom.operators.intake import build_route_records
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.schemas import EVENTS, build_schema
from routeloom.sources.endpoint import Endpoint
from routeloom.sources.loads import Sink
from routeloom.streaming import runner

LANDED_EVENT_SCHEMA = build_schema(EVENTS, arrival_date=DateType())


def land_events(
    spark: SparkSession, source: Endpoint, path: str, checkpoint: str
) -> DataFrame:
    """Incrementally load new event files into a table partitioned by arrival date.

    Payloads are not parsed, so malformed ones are landed too. Returns the full landing table.
    """
    sink = Endpoint("parquet", path)
    events = source.stream(spark, EVENTS).withColumn(
        "arrival_date", F.to_date("arrived_at")
    )
    writer = sink.stream_writer(events).partitionBy("arrival_date")
    runner.start(writer, checkpoint, interval=None).awaitTermination()
    return sink.read(spark, LANDED_EVENT_SCHEMA)


def start_publishing(
    events: DataFrame,
    sink: Endpoint,
    checkpoint: str,
    interval: timedelta | None = None,
    rules: RouteRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Publish every record in a stream, including redeliveries, keyed by route id."""
    feed = encode_changes(build_route_records(events, rules))
    return runner.start(sink.stream_writer(feed), checkpoint, interval)


def start_ordered_publishing(
    events: DataFrame,
    topic: Sink,
    base_dir: str,
    interval: timedelta | None = None,
    rules: RouteRules = DEFAULT_RULES,
    *,
    coalesce: bool = False,
    min_loads: int = 1,
) -> StreamingQuery:
    """Publish records with per-key ordering, for sinks that do not carry ``seq``.

    With ``coalesce``, only the latest record for each route in a load is sent. The checkpoint and
    any events that arrived too late to be sent in order are stored in ``base_dir``.
    """

    def publish_load(load: str, load_df: DataFrame) -> None:
        records = build_route_records(load_df, rules)
        topic.write(
            load, encode_changes(get_latest_records(records) if coalesce else records)
        )

    return runner.start_ordered_loading(
        events, publish_load, base_dir, interval, min_loads
    )
