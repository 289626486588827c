"""Compact, mergeable sketches for approximate queries on logs too large to count exactly."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.clock import millis_between
from routeloom.runtime import truncate_lineage

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Frequent-item sketches are first merged in this many groups, so no task merges them all.
_MERGE_GROUPS = 256
# Five ids per 64-bit word and five bits per id give a false positive rate of about 1%.
_IDS_PER_WORD = 5
_BITS_PER_ID = 5
_WORDS_PER_FILE = 10_000_000


def build_daily_id_sketches(records: DataFrame) -> DataFrame:
    """Return the exact record count and a HyperLogLog sketch of the ids for each arrival date."""
    return records.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("id", _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Merge any set of daily sketches into one row with the estimated distinct id count."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes")
    )


def estimate_distinct_id_growth(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct id counts for each date."""
    # With one row per day, this unpartitioned window is bounded by the date range, not the log size.
    cumulative = Window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "arrival_date",
        "deliveries",
        F.hll_sketch_estimate("sketch").alias("daily_routes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative)).alias(
            "total_routes"
        ),
    )


def estimate_daily_delay_quantiles(events: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact maximum of delivery delay per arrival date."""
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        events.where(F.col("sent_at").isNotNull())
        .withColumn("delay", millis_between(F.col("sent_at"), F.col("arrived_at")))
        .groupBy(F.to_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("event_count"),
            *(
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
            F.max("delay").alias("max_ms"),
        )
    )


def find_frequent_senders(events: DataFrame, min_share: float) -> DataFrame:
    """Find the heavy hitters among sender keys.

    Returns every key with at least ``min_share`` of the keyed events, and none with less than half
    that share. Each group of partitions gets a frequent-items sketch with an error below a quarter
    of ``min_share``, and the same bound holds for the summed estimates. A threshold of three
    quarters of ``min_share`` therefore satisfies both guarantees.
    """
    max_items = F.lit(math.ceil(24 / min_share))
    top_keys = F.call_function("approx_top_k", F.col("msg_key"), max_items, max_items)
    partial_counts = truncate_lineage(
        events.where(F.col("msg_key").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(top_keys.alias("leaders"), F.count("*").alias("events"))
    )
    total_events = partial_counts.agg(F.sum("events")).first()[0] or 0
    return (
        partial_counts.select(F.inline("leaders"))
        .groupBy(F.col("item").alias("msg_key"))
        .agg(F.sum("count").alias("estimated_events"))
        .where(F.col("estimated_events") >= 0.75 * min_share * total_events)
    )


def build_id_filter(routes: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of all ids, stored as a table of indexed 64-bit words.

    Each id sets bits in a single word, so the filter is built with a grouped aggregation, probed
    with a join, and never has to fit on one machine. It takes about three bytes per id.
    """
    word_count = max(math.ceil(routes.count() / _IDS_PER_WORD), 1)
    return (
        routes.groupBy(_word_index(word_count).alias("word"))
        .agg(F.bit_or(_bit_mask()).alias("bits"))
        .withColumn("words", F.lit(word_count).cast("bigint"))
        .repartition(math.ceil(word_count / _WORDS_PER_FILE), "word")
        .sortWithinPartitions("word")
    )


def probe_id_filter(ids: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known`` to distinct ids. False means that an id is definitely not stored."""
    size_row = id_filter.select("words").first()
    mask = _bit_mask()
    return (
        ids.withColumn("word", _word_index(size_row["words"] if size_row else 1))
        .join(id_filter, "word", "left")
        .select(
            *ids.columns,
            F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_known"),
        )
    )


def _word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(word_count))


def _bit_mask() -> Column:
    """Return an id's bit mask within its word. Only the low six bits of a shift amount are used."""
    id_hash = F.hash("id")
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, F.shiftright(id_hash, 6 * index))
        for index in range(_BITS_PER_ID)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
