"""Route identity checks and rekeying: stale ids, id collisions and duplicate flights."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import epoch_micros, duration_to_micros
from routeloom.functions.route import normalize_route_field, route_id
from routeloom.functions.text import all_non_empty, or_empty, upper_case
from routeloom.operators.enrichment import (
    floor_departure_time,
    normalize_airports,
    with_route_id,
)
from routeloom.operators.ordered import OrderedGroups, sessionize
from routeloom.operators.skew import HotKeySplit, join_skewed
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import truncate_lineage
from routeloom.schemas import LEG_FIELDS, ROUTE_FIELDS, ROUTES


def recency_rank(id_column: str = "id") -> Column:
    """Return a sort key that orders routes by most recent update, then by smallest id."""
    return F.struct(-epoch_micros(F.col("updated_at")), id_column)


def find_stale_ids(routes: DataFrame, rules: RouteRules = DEFAULT_RULES) -> DataFrame:
    """Find routes whose id differs from the recomputed id, and whether the latter is ``taken``."""
    expected = routes.select("id", route_id(rules).alias("expected_id"))
    existing_ids = routes.select(
        F.col("id").alias("expected_id"), F.lit(True).alias("taken")
    )
    return (
        join_skewed(expected, existing_ids, ["expected_id"], "left", told_apart_by="id")
        .where(F.col("id") != F.col("expected_id"))
        .select("id", "expected_id", F.col("taken").isNotNull().alias("taken"))
    )


def rekey_routes(routes: DataFrame, rules: RouteRules) -> DataFrame:
    """Floor departure times and recompute ids with new ``rules``, keeping each ``old_id``."""
    renamed = routes.withColumnRenamed("id", "old_id")
    return with_route_id(floor_departure_time(renamed, rules), rules)


def merge_rekeyed(rekeyed: DataFrame) -> DataFrame:
    """Deduplicate routes by their new id, adding ``kept_id`` and the ``merged`` row count.

    Keeps the most recently updated route, with the creation audit columns of its group's oldest.
    """
    survivor = F.struct("old_id", *ROUTE_FIELDS, "updated_at", "updated_by", "version")
    return (
        rekeyed.groupBy("id")
        .agg(
            F.min_by(survivor, recency_rank("old_id")).alias("survivor"),
            F.min(F.struct("created_at", "created_by")).alias("oldest"),
            F.count("*").alias("merged"),
        )
        .select("id", "survivor.*", "oldest.*", "merged")
        .select(*ROUTES.names, F.col("old_id").alias("kept_id"), "merged")
    )


def find_id_collisions(records: DataFrame) -> DataFrame:
    """Find ids under which routes with different leg fields overwrite each other, and the cause."""
    # The id hashes null as empty, so any remaining collision must come from the ``|`` separator.
    hash_input = F.struct(*(or_empty(F.col(field)) for field in LEG_FIELDS))
    cause = F.when(F.min(hash_input) != F.max(hash_input), "separator").otherwise(
        "null_or_empty"
    )
    return (
        normalize_airports(records)
        .groupBy("id", *LEG_FIELDS)
        .agg(F.count("*").alias("deliveries"), F.min("seq").alias("first_seq"))
        .groupBy("id")
        .agg(
            cause.alias("cause"),
            F.count("*").alias("spellings"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_seq").alias("first_seq"),
        )
        .where(F.col("spellings") > 1)
    )


def find_undated_duplicates(records: DataFrame) -> DataFrame:
    """Find flights whose defaulted departure time gave them a new id on each day they were sent."""
    return (
        records.where("defaulted")
        .groupBy(
            *(
                or_empty(normalize_route_field(field)).alias(field)
                for field in LEG_FIELDS
            )
        )
        .agg(
            F.count_distinct("departure_time").alias("copies"),
            F.count("*").alias("deliveries"),
            F.min("departure_time").alias("first_departure"),
            F.max("departure_time").alias("last_departure"),
        )
        .where(F.col("copies") > 1)
    )


def near_duplicates(routes: DataFrame, tolerance: timedelta) -> DataFrame:
    """Cluster routes on the same leg that depart within ``tolerance`` of each other.

    Legs are compared ignoring case and leading or trailing spaces. Matches are transitive, so
    sessionizing by departure time finds the clusters without a pairwise self-join.
    """
    flights = routes.select(
        "id",
        "updated_at",
        *(upper_case(F.trim(field)).alias(field) for field in LEG_FIELDS),
        epoch_micros(F.col("departure_time")).alias("departure"),
    ).where(all_non_empty(*LEG_FIELDS) & F.col("departure").isNotNull())
    departure = F.col("departure")
    split = HotKeySplit.plan(
        flights, LEG_FIELDS, [departure, F.xxhash64("id")], routes.count()
    )
    groups = OrderedGroups.of(flights, split)
    sessionized = sessionize(
        groups, departure, departure, duration_to_micros(tolerance)
    )
    members = truncate_lineage(sessionized.where(~F.col("is_alone")))
    clusters = members.groupBy(*LEG_FIELDS, "chain").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.min_by("id", recency_rank()).alias("preferred_id"),
    )
    is_preferred = (F.col("id") == F.col("preferred_id")).alias("preferred")
    return split.join(members, clusters, also_on=["chain"]).select(
        "id", "cluster_id", "cluster_size", is_preferred
    )
