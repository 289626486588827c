"""Tests that Pfair mixing keeps every source within one block of its target share."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeloom.llm.mixing import (
    TargetMix,
    compute_unimax_mix,
    select_mixed_documents,
    schedule_sources,
)
from routeloom.llm.pfair import earliest_deadline_first, compute_min_backlogs
from tests import support
from tests.llm.corpora import documents
from tests.support import to_multiset, collect_rows


def make_source_documents(spark, doc_counts):
    sources = Counter(doc_counts).elements()
    return documents(
        spark, [(doc_id, None, None, source) for doc_id, source in enumerate(sources)]
    )


def largest_deviation(slot_sources, shares):
    served = Counter()
    max_lag = 0
    period = sum(shares.values())
    for num_slots, source in enumerate(slot_sources, 1):
        served[source] += 1
        lags = (
            served[key] - Fraction(num_slots * share, period)
            for key, share in shares.items()
        )
        max_lag = max(max_lag, *map(abs, lags))
    return max_lag


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(shares=st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_lag_stays_below_one_block(shares):
    shares = dict(enumerate(shares))
    assert (
        largest_deviation(
            [stream for stream, _ in earliest_deadline_first(shares)], shares
        )
        < 1
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(
        st.tuples(st.integers(1, 30), st.integers(1, 4)), min_size=1, max_size=6
    ),
    length=st.integers(1, 40),
)
def test_scheduling_by_slot_range_matches_single_pass(groups, length):
    shares, group_sizes, stream_shares = {}, {}, []
    for share, count in groups:
        shares[len(stream_shares)], group_sizes[len(stream_shares)] = share, count
        stream_shares += [share] * count
    period = sum(stream_shares)
    assignments = []
    min_backlogs = {}
    backlogs = {}
    for start in range(0, period, length):
        slots = range(start, min(start + length, period))
        assignments += earliest_deadline_first(shares, group_sizes, slots, backlogs)
        for group, block, backlog in compute_min_backlogs(shares, group_sizes, slots):
            backlogs[group] = min_backlogs[group, block] = min(
                backlog, min_backlogs.get((group, block), backlog)
            )

    served = [0] * len(stream_shares)
    for slot in range(period):
        _, stream = min(
            (-(-(served[stream] + 1) * period // share), stream)
            for stream, share in enumerate(stream_shares)
            if served[stream] * period // share <= slot
        )
        assert assignments[slot] == (stream, served[stream])
        served[stream] += 1


def assert_each_source_is_scheduled_by_its_own_share(schedule_df, shares):
    sources = sorted(shares, key=lambda name: (-shares[name], name))
    period = sum(shares.values())
    assignments = earliest_deadline_first(
        {stream: shares[name] for stream, name in enumerate(sources)}
    )
    phases = {
        (sources[stream], block_index): phase
        for phase, (stream, block_index) in enumerate(assignments)
    }
    for row in schedule_df.select("doc.source", "*").drop("doc").toArrow().to_pylist():
        source = row["source"]
        block = row["block"]
        share = shares[row["source"]]
        assert row["weight"] == share / period
        assert row["release"] == block * period // share <= row["slot"]
        assert row["deadline"] == -(-(block + 1) * period // share) > row["slot"]
        assert row["slot"] == block // share * period + phases[source, block % share]


@pytest.mark.usefixtures("as_if_huge")
def test_hot_source_is_capped_at_quota_with_many_sources(spark):
    source_col = F.when(
        F.col("id") < 60_000, (F.col("id") % 6000).cast("string")
    ).otherwise("hot")
    docs_df = spark.range(70_000).select(
        F.col("id").alias("doc_id"), source_col.alias("source")
    )
    schedule_df = schedule_sources(docs_df, compute_unimax_mix(docs_df), block_size=2)
    sources = [*map(str, range(6000)), "hot"]
    assert to_multiset(select_mixed_documents(schedule_df).select("source")) == {
        (name,): 10 for name in sources
    }
    assert schedule_df.count() == 70_000
    assert_each_source_is_scheduled_by_its_own_share(
        schedule_df, dict.fromkeys(sources, 5)
    )


def test_sources_smaller_than_one_block_are_fully_included(spark):
    source_col = F.when(F.col("id") < 10_000, "hot").otherwise(
        F.col("id").cast("string")
    )
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), source_col.alias("source")
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        schedule_df = schedule_sources(docs_df, compute_unimax_mix(docs_df))
    long_tail = dict.fromkeys(map(str, range(10_000, 30_000)), 1)
    assert_each_source_is_scheduled_by_its_own_share(
        schedule_df, long_tail | {"hot": 500}
    )
    source_counts = Counter(
        row.source for row in select_mixed_documents(schedule_df).collect()
    )
    assert source_counts == long_tail | {"hot": 4008}


def test_long_period_preserves_exact_shares(spark):
    shares = {"a": 100_003, "b": 50_021, "c": 7}
    schedule_df = schedule_sources(
        make_source_documents(spark, dict.fromkeys(shares, 100)), TargetMix(shares)
    )
    assert_each_source_is_scheduled_by_its_own_share(schedule_df, shares)


def test_mix_matches_target_until_a_source_is_exhausted(spark):
    docs_df = make_source_documents(
        spark, {"hot": 400, "rare": 40, None: 60, "x": 30, "y": 30, "barred": 5}
    )
    mix = TargetMix({"hot": 5, "rare": 2, None: 1, "barred": 0, "absent": 9}, others=1)
    schedule_df = schedule_sources(docs_df, mix, block_size=4)
    rows = collect_rows(schedule_df.where("slot IS NOT NULL"), "slot", "position")
    assert len(rows) == 560 and schedule_df.count() == 565
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    mixed_rows = [row for row in rows if row["in_mix"]]
    assert [row["slot"] for row in mixed_rows] == [
        index // 4 for index in range(len(mixed_rows))
    ]
    slot_sources = [row["doc"]["source"] for row in mixed_rows[::4]]
    pooled_sources = ["x" if source == "y" else source for source in slot_sources]
    assert largest_deviation(pooled_sources, {"hot": 5, "rare": 2, None: 1, "x": 1}) < 1
    assert slot_sources.count("rare") == 10
    assert select_mixed_documents(schedule_df).toArrow().to_pylist() == [
        row["doc"] for row in mixed_rows
    ]

    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        rerun_df = schedule_sources(
            docs_df.orderBy(F.desc("doc_id")), mix, block_size=4
        )
        assert (
            collect_rows(rerun_df.where("slot IS NOT NULL"), "slot", "position") == rows
        )


def test_sizing_by_text_length_gives_null_and_duplicate_rows_distinct_positions(spark):
    rows = [(doc_id, "ab" * 3, None, "short") for doc_id in (1, 1, 1, None, None)]
    rows += [(7, None, None, "long"), (7, "x" * 10**6, None, "long")]
    docs_df = documents(spark, rows)
    mix = TargetMix({"short": 1, "long": 1})
    schedule_df = schedule_sources(docs_df, mix, block_size=10, size=F.length("text"))
    expected = [("short", 6 * index, 6 * index // 10 * 2 + 1) for index in range(5)]
    expected += [("long", 0, 0), ("long", 1, 0)]
    assert to_multiset(schedule_df.select("doc.source", "position", "slot")) == Counter(
        expected
    )


def test_unimax_mix_fully_includes_small_sources_at_any_cardinality(spark):
    docs_df = make_source_documents(spark, {"hot": 600, "warm": 300, None: 100})
    assert dict(compute_unimax_mix(docs_df, budget=0.6).collect()) == {
        "hot": 250,
        "warm": 250,
        None: 100,
    }
    source_col = F.when(F.col("id") < 10_000, "hot").otherwise(
        F.col("id").cast("string")
    )
    long_tail_df = spark.range(30_000).select(source_col.alias("source"))
    quotas = dict.fromkeys(map(str, range(10_000, 30_000)), 1) | {"hot": 4000}
    assert dict(compute_unimax_mix(long_tail_df).collect()) == quotas


def test_handles_empty_input_and_rejects_negative_shares(spark):
    docs_df = documents(spark, [])
    assert schedule_sources(docs_df, compute_unimax_mix(docs_df)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        TargetMix({"a": -1})
    docs_df = make_source_documents(spark, {"a": 1})
    with pytest.raises(ValueError, match="negative"):
        schedule_sources(docs_df, docs_df.select("source", F.lit(-1).alias("quota")))
