"""Producing the keyed change feed, and reading, compacting and repairing a captured one."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import (
    epoch_micros,
    floor_divide,
    floor_time,
    from_epoch_micros,
)
from routeloom.functions.route import mutable_fields_struct
from routeloom.functions.wire import route_to_json
from routeloom.operators.history import has_revtype
from routeloom.operators.latest import latest_per_key
from routeloom.operators.parsing import parse_payloads
from routeloom.operators.ranges import find_next_point
from routeloom.schemas import DELETE, ROUTE_FIELDS

ROUTE = "route"
TOMBSTONE = "tombstone"
CORRUPT = "corrupt"


def encode_changes(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode route records as feed records: ``seq``, the id as key and the route as JSON value."""
    key = F.col("id").alias("msg_key")
    value = route_to_json().alias("msg_value")
    return records.select("seq", key, value, *extra_cols)


def get_latest_records(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the record with the highest ``seq`` for each id, plus any aliased aggregates."""
    return latest_per_key(
        records.select("id", "seq", *ROUTE_FIELDS), ["id"], "seq", *aggregates
    )


def coalesce_changes(records: DataFrame, interval: timedelta) -> DataFrame:
    """Build a feed of the latest record per route and flush ``interval`` of arrival time."""
    interval_start = floor_time(F.col("arrived_at"), interval).alias("interval_start")
    coalesced = latest_per_key(
        records.select("id", interval_start, "seq", *ROUTE_FIELDS),
        ["id", "interval_start"],
        "seq",
        F.count("*").alias("merged"),
    )
    return encode_changes(coalesced, "interval_start", "merged")


def coalescing_savings(records: DataFrame, intervals: Sequence[timedelta]) -> DataFrame:
    """Count the records :func:`coalesce_changes` would publish for each flush interval."""
    flush_windows = (
        F.struct(
            F.lit(interval // timedelta(milliseconds=1))
            .cast("bigint")
            .alias("interval_ms"),
            floor_time(F.col("arrived_at"), interval).alias("interval_start"),
        )
        for interval in sorted(set(intervals))
    )
    return (
        records.select("id", F.inline(F.array(*flush_windows)))
        .groupBy("interval_ms", "interval_start", "id")
        .count()
        .groupBy("interval_ms")
        .agg(F.sum("count").alias("records"), F.count("*").alias("published"))
        .withColumn("saved_share", 1 - F.col("published") / F.col("records"))
    )


def drop_tombstones(feed: DataFrame) -> DataFrame:
    """Drop feed records with a null value."""
    return feed.where(F.col("msg_value").isNotNull())


def decode_changes(feed: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``status`` (route, tombstone or corrupt) and, for routes, the seven route fields.

    With ``strict``, a corrupt value fails the job instead of being labelled.
    """
    on_corrupt = F.lit(CORRUPT)
    if strict:
        message = F.format_string(
            "corrupt feed value at feed_seq %d: %s", "feed_seq", "reason"
        )
        on_corrupt = F.raise_error(message)
    is_route = F.col("reason").isNull()
    status = (
        F.when(is_route, ROUTE)
        .when(F.col("msg_value").isNull(), TOMBSTONE)
        .otherwise(on_corrupt)
    )
    decoded = parse_payloads(feed).select(
        *feed.columns,
        status.alias("status"),
        *(F.when(is_route, F.col(field)).alias(field) for field in ROUTE_FIELDS),
    )
    # The filter keeps every row, but makes the check run even if ``status`` is never selected.
    return decoded.where(F.col("status") != CORRUPT) if strict else decoded


def is_applicable() -> Column:
    """Check whether a decoded record can be applied as an upsert or delete of a key."""
    return F.col("msg_key").isNotNull() & (F.col("status") != CORRUPT)


def get_latest_feed_state(decoded: DataFrame) -> DataFrame:
    """Return the latest route or tombstone for each key, with the key aliased as ``id``."""
    applicable = decoded.where(is_applicable()).select(
        F.col("msg_key").alias("id"), "feed_seq", "status", *ROUTE_FIELDS
    )
    return latest_per_key(applicable, ["id"], "feed_seq")


def compact_feed(feed: DataFrame) -> DataFrame:
    """Return each key's latest record and ``superseded`` count, dropping tombstoned keys."""
    keyed = feed.where(F.col("msg_key").isNotNull())
    # Aggregate separately, since the distinct count would add another shuffle of every payload.
    counts = keyed.groupBy("msg_key").agg(
        (F.count_distinct("feed_seq") - 1).alias("superseded")
    )
    return drop_tombstones(latest_per_key(keyed, ["msg_key"], "feed_seq")).join(
        counts, "msg_key"
    )


def detect_feed_drift(feed: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the ids where the feed and the table differ, with the value that repairs the feed.

    Only mutable fields are compared, because the feed preserves the original case of airports.
    """
    published = get_latest_feed_state(decode_changes(feed)).select(
        "id",
        "feed_seq",
        F.when(F.col("status") == ROUTE, mutable_fields_struct()).alias("published"),
    )
    is_stored = F.col("stored").isNotNull()
    status = (
        F.when(F.col("feed_seq").isNull(), "not_published")
        .when(is_stored & F.col("published").isNull(), "tombstoned")
        .when(~is_stored & F.col("published").isNotNull(), "not_stored")
        .when(F.col("stored") != F.col("published"), "different")
    )
    repair_value = F.when(is_stored, route_to_json())
    return (
        routes.withColumn("stored", mutable_fields_struct())
        .join(published, "id", "full")
        .where(status.isNotNull())
        .select(
            "id", status.alias("status"), "feed_seq", repair_value.alias("repair_value")
        )
    )


def compute_publication_lags(
    feed: DataFrame, history: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Compute the lag from each timestamped insert or update to its next matching feed record.

    The search ends when the route next takes the same values, since any later record belongs to
    that change. A change that was not published by then has a null ``published_at``.

    ``row_count`` is the approximate combined row count of both inputs; passing it avoids a count.
    """
    state = mutable_fields_struct().alias("state")
    changes = history.where(
        ~has_revtype(DELETE) & F.col("updated_at").isNotNull()
    ).select(
        "id",
        state,
        epoch_micros(F.col("updated_at")).alias("at"),
        (-F.col("rev")).alias("tie"),
    )
    published_routes = decode_changes(feed).where(F.col("status") == ROUTE)
    publications = published_routes.select(
        F.col("msg_key").alias("id"),
        state,
        epoch_micros(F.col("published_at")).alias("at"),
    )
    return find_next_point(
        changes, publications, ["id", "state"], row_count, exclusive=True
    ).select(
        "id",
        (-F.col("tie")).alias("rev"),
        from_epoch_micros(F.col("at")).alias("changed_at"),
        from_epoch_micros(F.col("next_at")).alias("published_at"),
        floor_divide(F.col("next_at") - F.col("at"), 1000).alias("lag_ms"),
    )
