"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks. Block ``j`` (zero-based) of a source
with weight ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline, which keeps every source
less than one block away from its target after any number of slots. See Baruah et al.,
"Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996).

Weights are integer shares, so the schedule repeats with a period equal to their sum.
:mod:`routeloom.llm.pfair` computes one period in slot ranges, and blocks are joined to it to get
their slots. Sources are kept in DataFrames, so their number is unbounded. Positions within a
source are computed with a two-level prefix sum, so no task has to process an entire source.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeloom.llm.pfair import compute_period, build_period_schedule
from routeloom.llm.scratch import stored
from routeloom.operators.skew import join_skewed

# Stream key prefixes. Keys are never null and sort in this order.
_OTHERS, _NAMED, _UNNAMED = "012"
_RANGES_PER_TASK = 16


@dataclass(frozen=True)
class TargetMix:
    """Target source weights, expressed as integer shares relative to their total.

    Attributes:
        shares: The share of each named source. The ``None`` key matches rows with a null source.
        others: The combined share of all unlisted sources, which are treated as a single source.
    """

    shares: Mapping[str | None, int]
    others: int = 0

    def __post_init__(self) -> None:
        if min([*self.shares.values(), self.others]) < 0:
            raise ValueError("shares must not be negative")


def compute_unimax_mix(docs: DataFrame, budget: float = 0.8) -> DataFrame:
    """Compute the most uniform source quotas that sum to a ``budget`` fraction of all documents.

    Small sources are used in full, and large ones split the remainder equally. See Chung et al.,
    "UniMax" (2023). Returns one row per ``source`` with its document ``quota``.
    """
    source_counts = docs.groupBy(F.col("source").cast("string").alias("source")).count()
    # Safe to collect: N documents produce at most sqrt(2 N) distinct source sizes.
    histogram = sorted(
        source_counts.groupBy(F.col("count").alias("size")).count().collect()
    )
    target_docs = budget * sum(size * count for size, count in histogram)
    remaining_docs = target_docs
    remaining_sources = sum(count for _, count in histogram)
    cap = 0
    for size, count in histogram:
        cap = ceil(remaining_docs / remaining_sources)
        if cap <= size:
            break
        remaining_docs = remaining_docs - size * count
        remaining_sources = remaining_sources - count
    return source_counts.select("source", F.least("count", F.lit(cap)).alias("quota"))


def schedule_sources(
    docs: DataFrame,
    mix: TargetMix | DataFrame,
    block_size: int = 8,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a slot in a schedule that interleaves sources at their target weights.

    Args:
        docs: DataFrame with ``doc_id`` and ``source`` columns.
        mix: The target mix. Sources with no rows are dropped, and the rest keep their ratios.
            A DataFrame of ``source`` and ``quota`` gives each source one share per block of its
            quota, rounded up. One period then covers every quota, even those smaller than a block.
        block_size: Block length in ``size`` units. A row belongs to the block in which it starts.
        size: Row size, such as a token count. Treated as 1 if omitted, null or less than 1.
        seed: Random seed for the row order within each source.

    Returns:
        One row per input row: the original columns as the ``doc`` struct; the source's ``weight``;
        the row's ``block`` and ``position`` within its source; the block's ``release``,
        ``deadline`` and ``slot``; and ``in_mix``, true if that slot precedes the first slot
        assigned to an exhausted source.

    Rows from a source with no share get a null slot and are excluded from the mix. Rows with
    duplicate ids, including null, are adjacent in unspecified order. Document text does not affect
    the schedule. Deadline ties are broken by share descending, then source name ascending.

    The result depends on two tables that remain in the shared scratch directory: the sources and
    the schedule for one period.
    """
    size = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(1))
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    df = docs.select(
        F.struct("*").alias("doc"), "source", size.alias("size"), sort_key.alias("draw")
    )
    df, targets = _assign_stream_keys(df, mix, block_size)
    block_counts = df.groupBy("key").agg(
        _ceil_div(F.sum("size"), F.lit(block_size)).alias("blocks")
    )
    streams = _assign_stream_ids(block_counts.join(targets.where("share != 0"), "key"))

    # Safe to collect: a period of P slots has at most sqrt(2 P) distinct shares.
    share_groups = streams.groupBy("share").agg(F.min("stream"), F.count("*")).collect()
    shares = {first_stream: share for share, first_stream, _ in share_groups}
    group_sizes = {first_stream: count for _, first_stream, count in share_groups}
    if min(shares.values(), default=0) < 0:
        raise ValueError("quotas must not be negative")
    period = compute_period(shares, group_sizes)
    period_schedule = stored(
        build_period_schedule(docs.sparkSession, shares, group_sizes)
    )

    block, share = F.col("block"), F.col("share")
    slot = _int_div(block, share) * period + F.col("phase")
    first_missing_blocks = streams.withColumn("block", F.col("blocks")).withColumn(
        "turn", block % share
    )
    cutoff_slot = (
        first_missing_blocks.join(period_schedule, ["stream", "turn"])
        .agg(F.min(slot))
        .first()[0]
        or 0
    )

    positioned_df = (
        _with_positions(df, streams.drop("blocks"))
        .withColumn("block", _int_div(F.col("position"), F.lit(block_size)))
        .withColumn("turn", block % share)
    )
    # Both factors grow with the corpus, so use a decimal to avoid 64-bit overflow.
    scaled_block = block.cast("decimal(19,0)") * period
    return join_skewed(
        positioned_df,
        period_schedule,
        ["stream", "turn"],
        "left",
        told_apart_by="position",
    ).select(
        "doc",
        F.coalesce(share / max(period, 1), F.lit(0.0)).alias("weight"),
        "block",
        "position",
        _int_div(scaled_block, share).alias("release"),
        _ceil_div(scaled_block + period, share).alias("deadline"),
        slot.alias("slot"),
        F.coalesce(slot < cutoff_slot, F.lit(False)).alias("in_mix"),
    )


def select_mixed_documents(schedule: DataFrame) -> DataFrame:
    """Return the documents in the mix in schedule order, with only their original columns."""
    return schedule.where("in_mix").orderBy("slot", "position").select("doc.*")


def _assign_stream_keys(
    df: DataFrame, mix: TargetMix | DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a stream ``key`` column, and a lookup table of ``share`` by key."""
    key = F.coalesce(
        F.concat(F.lit(_NAMED), F.col("source").cast("string")), F.lit(_UNNAMED)
    )
    spark = df.sparkSession
    df = df.withColumn("key", key)
    if isinstance(mix, DataFrame):
        quota = F.ceil(F.sum("quota")).cast("long")
        share = F.when(quota > 0, _ceil_div(quota, F.lit(block_size))).otherwise(quota)
        return df, mix.groupBy(key.alias("key")).agg(share.alias("share"))

    named_df = _create_local_dataframe(
        spark, "source string, share long", mix.shares.items()
    )
    named_df = named_df.select(key.alias("key"), "share")
    others_df = _create_local_dataframe(
        spark, "key string, share long", [(_OTHERS, mix.others)]
    )
    resolved_key = F.when(F.col("share").isNotNull(), F.col("key")).otherwise(_OTHERS)
    df = (
        df.join(F.broadcast(named_df), "key", "left")
        .withColumn("key", resolved_key)
        .drop("share")
    )
    return df, named_df.union(others_df)


def _assign_stream_ids(streams: DataFrame) -> DataFrame:
    """Add consecutive zero-based ``stream`` ids, ordered by ``share`` descending, then ``key``."""
    id_columns = {
        "part": F.spark_partition_id(),
        "stream": F.monotonically_increasing_id(),
    }
    sorted_df = stored(streams.orderBy(F.desc("share"), "key").withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min("stream"), F.count("*")).collect()
    )
    start_ids = accumulate((count for _, _, count in partition_stats), initial=0)
    offsets = (
        (partition_id, start_id - min_id)
        for (partition_id, min_id, _), start_id in zip(partition_stats, start_ids)
    )
    offsets = _create_local_dataframe(
        streams.sparkSession, "part int, shift long", offsets
    )
    joined_df = sorted_df.join(F.broadcast(offsets), "part")
    return joined_df.withColumn("stream", F.col("stream") + F.col("shift")).drop(
        "part", "shift"
    )


def _with_positions(df: DataFrame, streams: DataFrame) -> DataFrame:
    """Join the stream columns and add each row's ``position`` within its stream.

    The position is the exclusive prefix sum of ``size``, ordered by ``draw``.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.shiftright("draw", 64 - (num_partitions * _RANGES_PER_TASK).bit_length())
    df = df.withColumn("stretch", bucket)

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_sizes = df.groupBy("key", "stretch").agg(F.sum("size").alias("size"))
    start = exclusive_prefix_sum(Window.partitionBy("key").orderBy("stretch"))
    bucket_offsets = bucket_sizes.select("key", "stretch", start.alias("start")).join(
        streams, "key", "left"
    )
    bucket_window = Window.partitionBy("key", "stretch").orderBy(
        "draw", "source", "size"
    )
    joined_df = df.join(bucket_offsets, ["key", "stretch"])
    return joined_df.withColumn(
        "position", F.col("start") + exclusive_prefix_sum(bucket_window)
    )


def _create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    struct_array = pa.array(
        list(rows), pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _int_div(dividend + divisor - 1, divisor)
