"""Tests that hot key splitting reduces skew without changing results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from routeloom.operators import ordered
from routeloom.operators.ranges import count_in_range
from routeloom.operators.skew import HotKeySplit
from tests.support import to_multiset, make_df, collect_rows, settings


@pytest.fixture
def log(spark):
    """Build a DataFrame with two hot keys (one null), many cold keys and non-uniform positions."""
    rng = Random(5)
    rows = [
        {
            "key": rng.choice(["hot", None, f"cold {rng.randrange(150)}"]),
            "position": i**5 - 10**12,
            "value": rng.choice([None, *range(-5, i)]) if i % 3 else None,
        }
        for i in range(900)
    ]
    return make_df(
        spark, rows, "key string, position bigint, value bigint"
    ).repartition(3)


@pytest.mark.parametrize("tasks", [8, 200])
def test_hot_key_blocks_are_smaller_than_average_partition(spark, tasks):
    num_rows = 1_200_000
    key = F.when(F.col("id").between(300_000, 700_000), -1).otherwise(
        F.col("id") % 50_000
    )
    df = spark.range(num_rows).withColumn("key", key)
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        split = HotKeySplit.plan(df, ["key"], ["id"])
    max_block_rows = (
        df.groupBy("key", split.block()).count().agg(F.max("count")).first()[0]
    )
    assert max_block_rows < num_rows / tasks
    assert len(split.cuts) < 4 * tasks


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(100_000).withColumn("key", F.col("id") % 100)
    assert not HotKeySplit.plan(df, ["key"], ["id"]).cuts


@pytest.mark.usefixtures("as_if_huge")
def test_split_scans_match_native_window_functions(log):
    split = HotKeySplit.plan(log, ["key"], ["position"])
    assert len({boundary[0] for boundary in split.cuts}) == 2
    value = F.col("value")
    scanned = ordered.OrderedGroups.of(log, split).scan(
        before=ordered.lag_value(value),
        after=ordered.lead_value(value),
        start=ordered.first(F.col("position")),
        total=ordered.running_sum(F.zeroifnull(value)),
        number=ordered.running_count(),
        highest=ordered.running_max(value),
    )
    window = Window.partitionBy("key").orderBy("position")
    window_exprs = [
        F.lag(value),
        F.lead(value),
        F.first("position"),
        F.sum(F.zeroifnull(value)),
    ]
    window_exprs += [F.row_number(), F.max(value)]
    assert to_multiset(scanned.to_frame()) == to_multiset(
        log.select("*", *(expr.over(window) for expr in window_exprs))
    )


@pytest.mark.usefixtures("as_if_huge")
def test_scan_propagates_state_across_filtered_out_blocks(log):
    is_sampled = F.col("number") % 120 == 1
    scanned = (
        ordered.OrderedGroups.of(log, HotKeySplit.plan(log, ["key"], ["position"]))
        .scan(number=ordered.running_count())
        .where(is_sampled)
        .scan(before=ordered.lag_value(F.col("number")))
    )
    window = Window.partitionBy("key").orderBy("position")
    sampled_df = log.withColumn("number", F.row_number().over(window)).where(is_sampled)
    assert to_multiset(scanned.to_frame()) == to_multiset(
        sampled_df.withColumn("before", F.lag("number").over(window))
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_joins_match_unsalted_joins(spark, log, how):
    lookup_rows = [
        {"key": key, "name": str(key).title()}
        for key in ("hot", "cold 1", "unused", None)
    ]
    lookup_df = make_df(spark, lookup_rows, "key string, name string")
    split = HotKeySplit.plan(log, ["key"], ["position"])
    assert split.cuts
    assert to_multiset(split.join(log, lookup_df, how)) == to_multiset(
        log.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("offsets", [(0, 0), (2, 8), (-3, 3)])
def test_range_counts_match_brute_force(spark, offsets):
    rng = Random(7)
    rows = [
        {
            "key": rng.choice("aaab"),
            "at": rng.choice([9, rng.randrange(40)]),
            "tie": tiebreaker,
        }
        for tiebreaker in range(300)
    ]
    df = make_df(spark, rows, "key string, at bigint, tie bigint")
    for probe in collect_rows(count_in_range(df, df, ["key"], offsets)):
        distances = [
            row["at"] - probe["at"] for row in rows if row["key"] == probe["key"]
        ]
        assert probe["matches"] == sum(
            offsets[0] <= distance <= offsets[1] for distance in distances
        )
