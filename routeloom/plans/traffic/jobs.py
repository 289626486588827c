"""Read-only reports on ``route_events``."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import identity, traffic
from routeloom.operators.intake import build_route_records, screen_events
from routeloom.operators.payloads import profile_fields
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.sources.tables import read_log, read_table


def observe_ingest(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Count received, dropped, rejected and accepted events per day."""
    return traffic.count_daily_ingest(
        screen_events(read_log(spark, data_dir), rules), rules
    )


def upsert_outcomes(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Count the inserts, updates and no-ops that an upsert would produce per day and airline."""
    return traffic.count_daily_outcomes(
        build_route_records(read_log(spark, data_dir), rules),
        read_table(spark, data_dir, "routes"),
        row_count=read_table(spark, data_dir, "route_events").count(),
    )


def stale_overwrites(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Find routes whose final value came from a late-arriving event that overwrote a newer one."""
    return traffic.find_stale_overwrites(
        build_route_records(read_log(spark, data_dir), rules)
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field names and JSON types to detect schema drift that causes rejections."""
    return profile_fields(read_log(spark, data_dir))


def hot_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 100,
    rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top routes by delivery count, to identify stuck senders and data skew."""
    return traffic.find_hot_routes(
        build_route_records(read_log(spark, data_dir), rules), places
    )


def identity_collisions(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Find id collisions that cause distinct routes to overwrite each other."""
    return identity.find_id_collisions(
        build_route_records(read_log(spark, data_dir), rules)
    )


def undated_route_copies(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Find undated flights duplicated because the default departure yields a new id each day."""
    return identity.find_undated_duplicates(
        build_route_records(read_log(spark, data_dir), rules)
    )
