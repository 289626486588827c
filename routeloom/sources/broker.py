"""Kafka sources and sinks.

Kafka access requires the ``spark-sql-kafka`` connector on the classpath. Files that follow
:data:`TOPIC_RECORD_SCHEMA` can be used in place of a topic.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType

from routeloom.functions.clock import to_utc_ntz
from routeloom.operators.ordered import OrderedGroups, running_count
from routeloom.operators.skew import HotKeySplit
from routeloom.schemas import BIGINT, INT, TEXT, build_schema
from routeloom.sources.endpoint import Endpoint
from routeloom.sources.folders import Folder
from routeloom.sources.loads import LoadTable
from routeloom.sources.tables import empty_table

# Default input and output topic names.
EVENT_TOPIC = "routes"
FEED_TOPIC = "routes-ag"

# The columns of Spark's Kafka source that the service uses.
TOPIC_RECORD_SCHEMA = build_schema(
    key=BinaryType(),
    value=BinaryType(),
    partition=INT,
    offset=BIGINT,
    timestamp=TimestampType(),
)

MAX_BATCH_RECORDS = 10_000_000

_MESSAGE_SCHEMA = build_schema(key=TEXT, value=TEXT)


def topic_source(servers: str, topic: str = EVENT_TOPIC, **options: str) -> Endpoint:
    """Create a Kafka source that reads bounded batches from the earliest offset or a checkpoint."""
    defaults = {
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_BATCH_RECORDS),
    }
    return Endpoint(
        "kafka", options={"kafka.bootstrap.servers": servers, **defaults, **options}
    )


def topic_sink(servers: str, topic: str = FEED_TOPIC, **options: str) -> Endpoint:
    """Create a Kafka sink for the change feed, defaulting to LZ4 compression and ``acks=all``."""
    defaults = {"topic": topic, "kafka.acks": "all", "kafka.compression.type": "lz4"}
    return Endpoint(
        "kafka", options={"kafka.bootstrap.servers": servers, **defaults, **options}
    )


@dataclass(frozen=True)
class TopicFeedSink:
    """Key-value feed sink with at-least-once delivery: a retried load is published again."""

    endpoint: Endpoint

    def write(self, load_id: str, feed_df: DataFrame) -> None:
        """Publish a load's feed records, in ``seq`` order per key."""
        binary_columns = (F.col(name).cast("binary") for name in _MESSAGE_SCHEMA.names)
        self.endpoint.append(to_keyed_messages(feed_df).select(*binary_columns))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ``key`` and ``value`` of every message in the topic as strings."""
        if self.endpoint.path and not Folder(spark, self.endpoint.path).names():
            return empty_table(spark, _MESSAGE_SCHEMA)
        options = dict(self.endpoint.options)
        if "topic" in options:
            options["subscribe"] = options.pop("topic")
        records_df = replace(self.endpoint, options=options).read(
            spark, TOPIC_RECORD_SCHEMA
        )
        return records_df.select(
            *(F.col(name).cast(TEXT) for name in _MESSAGE_SCHEMA.names)
        )


@dataclass(frozen=True)
class FileTopicSink:
    """File-backed sink that emulates a topic, storing only keys and values in write order."""

    path: str

    def write(self, load_id: str, feed_df: DataFrame) -> None:
        """Append a load idempotently. ``load_id`` must start with an increasing number."""
        LoadTable(feed_df.sparkSession, self.path, _MESSAGE_SCHEMA).write(
            load_id, to_keyed_messages(feed_df)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages, with a ``position`` that numbers them per key in write order."""
        table = LoadTable(spark, self.path, _MESSAGE_SCHEMA)
        load_ids = table.loads()
        messages_df = table.read_labelled(load_ids).withColumns(
            {
                "load": F.substring_index("load", "-", 1).cast(BIGINT),
                "row": (
                    F.col("_metadata.row_index") if load_ids else F.lit(0).cast(BIGINT)
                ),
            }
        )
        ordered_groups = OrderedGroups.of(
            messages_df, HotKeySplit.plan(messages_df, ["key"], ["load", "row"])
        )
        return (
            ordered_groups.scan(position=running_count())
            .to_frame()
            .select("key", "position", "value")
        )


def to_keyed_messages(feed_df: DataFrame) -> DataFrame:
    """Convert feed records to ``key`` and ``value``, partitioned by key and sorted by ``seq``.

    Messages do not include ``seq``, so a single task must write all records for a key to preserve
    their order. The load size limit bounds the work of that task.
    """
    sorted_df = feed_df.repartition("msg_key").sortWithinPartitions("seq")
    return sorted_df.select("msg_key", "msg_value").toDF(*_MESSAGE_SCHEMA.names)


def records_to_events(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to events without ``seq``, using the current UTC time as arrival time.

    In a streaming query the timestamp is fixed per batch and stored in the checkpoint, so a
    replayed batch gets the same time, and therefore the same default departures and ids.
    """
    return records_df.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        to_utc_ntz(F.col("timestamp")).alias("sent_at"),
        to_utc_ntz(F.current_timestamp()).alias("arrived_at"),
    )


def assign_sequence_numbers(batch_df: DataFrame, last_seq: int | None) -> DataFrame:
    """Replace a single topic's partition and offset with a unique ``seq`` above ``last_seq``.

    Offsets are not comparable across partitions. ``seq`` preserves the order within each
    partition and interleaves the partitions.
    """
    # Collects only one row per topic partition.
    min_offsets = dict(batch_df.groupBy("partition").agg(F.min("offset")).collect())
    num_partitions = max(min_offsets, default=0) + 1
    min_offset_array = F.lit(
        [min_offsets.get(partition, 0) for partition in range(num_partitions)]
    )
    position = (
        F.col("offset") - min_offset_array[F.col("partition")]
    ) * num_partitions + F.col("partition")
    return batch_df.withColumn("seq", (last_seq or 0) + 1 + position).drop(
        "partition", "offset"
    )
