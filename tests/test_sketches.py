"""Tests that approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from routeloom.operators import sketches
from routeloom.plans.estimates import jobs
from routeloom.sources.tables import write_table
from tests.support import collect_rows, settings, read_table_rows


def test_delay_percentiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    delays_by_date = defaultdict(list)
    for event in read_table_rows(data_dir, "route_events"):
        if event["sent_at"]:
            delay_ms = (event["arrived_at"] - event["sent_at"]) // timedelta(
                milliseconds=1
            )
            delays_by_date[event["arrived_at"].date()].append(delay_ms)
    daily_stats = collect_rows(jobs.approx_arrival_delays(spark, data_dir))
    assert len(daily_stats) == len(delays_by_date)
    for row in daily_stats:
        delays = sorted(delays_by_date[row["arrival_date"]])
        assert (row["event_count"], row["max_ms"]) == (len(delays), delays[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            ranks = range(
                bisect_left(delays, estimate) + 1, bisect_right(delays, estimate) + 1
            )
            rank_error = min(
                abs(rank - len(delays) * percentile / 100) for rank in ranks
            )
            assert rank_error <= 0.002 * len(delays) + 1


def assert_frequent_keys_found(estimates: dict, exact_counts: dict, total: int):
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_finds_hot_senders(spark, data_dir):
    exact_counts = Counter(
        event["msg_key"] for event in read_table_rows(data_dir, "route_events")
    )
    del exact_counts[None]
    estimates = dict(jobs.approx_hot_senders(spark, data_dir).collect())
    assert_frequent_keys_found(estimates, exact_counts, exact_counts.total())


def test_finds_hot_senders_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.floor(F.pow(F.lit(10.0**8), F.rand(1))).cast("string")
    events_df = spark.range(1_000_000, numPartitions=3).select(key.alias("msg_key"))
    exact_counts = dict(
        events_df.groupBy("msg_key").count().where("count > 100").collect()
    )
    # With partition coalescing disabled, some tasks receive no sketches.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        estimates = dict(sketches.find_frequent_senders(events_df, 0.002).collect())
    assert_frequent_keys_found(estimates, exact_counts, 1_000_000)


def test_large_id_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_ids_df(start, end):
        return spark.range(start, end).select(
            F.md5(F.col("id").cast("string")).alias("id")
        )

    num_ids = 300_000
    id_filter = write_table(
        sketches.build_id_filter(make_ids_df(0, num_ids)), str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 4 * num_ids
    )
    assert (
        sketches.probe_id_filter(make_ids_df(0, num_ids), id_filter)
        .where("NOT maybe_known")
        .isEmpty()
    )
    unknown_ids_df = sketches.probe_id_filter(
        make_ids_df(num_ids, 2 * num_ids), id_filter
    )
    assert unknown_ids_df.where("maybe_known").count() < 0.012 * num_ids
