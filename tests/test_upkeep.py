"""Tests for maintenance job outputs and the invariants they must preserve."""

from datetime import datetime

from pyspark.sql import functions as F

from routeloom.operators import feed, time_travel
from routeloom.operators.history import find_audit_inconsistencies
from routeloom.plans.audit import jobs as audit_jobs
from routeloom.plans.feed import jobs as feed_jobs
from routeloom.plans.upkeep import jobs as upkeep_jobs
from routeloom.schemas import CAPTURED_FEED
from routeloom.sources.tables import read_table
from tests.support import to_multiset


def test_publishing_repairs_resolves_all_feed_drift(spark, odd_dir, tmp_path):
    assert not feed_jobs.reconcile_change_feed(
        spark, odd_dir, output_dir=str(tmp_path)
    ).isEmpty()
    repairs_df = spark.read.parquet(f"{tmp_path}/feed_repairs").withColumn(
        "feed_seq", F.lit(10**6)
    )
    feed_df = read_table(spark, odd_dir, "route_feed")
    repaired_df = feed_df.unionByName(repairs_df, allowMissingColumns=True)
    assert feed.detect_feed_drift(
        repaired_df, read_table(spark, odd_dir, "routes")
    ).isEmpty()


def test_feed_compaction_is_idempotent(spark, odd_dir):
    compacted_df = feed_jobs.compact_change_feed(spark, odd_dir).select(
        *CAPTURED_FEED.names
    )
    assert to_multiset(
        feed.compact_feed(compacted_df).select(*CAPTURED_FEED.names)
    ) == to_multiset(compacted_df)


def test_history_expiry_preserves_all_rows_and_time_travel_from_cutoff(
    spark, odd_dir, tmp_path
):
    cutoff = datetime(2025, 2, 10)
    audit_jobs.expire_route_history(
        spark, odd_dir, limit=cutoff, output_dir=str(tmp_path)
    )
    retained_df, archived_df, revisions_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("routes_aud", "routes_aud_archive", "revinfo")
    )
    history_df = read_table(spark, odd_dir, "routes_aud")
    assert to_multiset(retained_df) + to_multiset(archived_df) == to_multiset(
        history_df
    )
    assert to_multiset(revisions_df) == to_multiset(
        read_table(spark, odd_dir, "revinfo")
    )
    for as_of in (cutoff, datetime(2025, 2, 17)):
        expected_df = time_travel.state_as_of(history_df, revisions_df, as_of)
        assert to_multiset(
            time_travel.state_as_of(retained_df, revisions_df, as_of)
        ) == to_multiset(expected_df)


def test_every_old_id_maps_to_a_migrated_route(spark, odd_dir, tmp_path):
    migrated_df = upkeep_jobs.migrate_slot_width(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    id_map_df = spark.read.parquet(f"{tmp_path}/id_map")
    assert to_multiset(id_map_df.select("old_id")) == to_multiset(
        read_table(spark, odd_dir, "routes").select("id")
    )
    assert to_multiset(id_map_df.groupBy("new_id").count()) == to_multiset(
        migrated_df.select("id", "merged")
    )
