"""Row-level transformations of ``route_imports``. Each job returns one row per import line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.wire import route_to_json
from routeloom.operators import enrichment
from routeloom.operators.imports import lookup_stored
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.schemas import ROUTE_FIELDS
from routeloom.sources.tables import read_table


def default_departure_time(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Fill missing departure times with the default time on the submission date."""
    imports_df = read_table(spark, data_dir, "route_imports")
    return enrichment.fill_default_departure_time(
        imports_df, F.col("submitted_at"), rules
    )


def floor_departure_time(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Floor each departure time to the start of its slot."""
    return enrichment.floor_departure_time(
        read_table(spark, data_dir, "route_imports"), rules
    )


def enrich_departure_times(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's departure time before and after enrichment, and the action applied."""
    return (
        read_table(spark, data_dir, "route_imports")
        .withColumn("given_time", F.col("departure_time"))
        .withColumn("action", enrichment.enrichment_action(rules))
        .transform(enrichment.enrich_departure_time, F.col("submitted_at"), rules)
        .select("line_id", "given_time", "departure_time", "action")
    )


def normalize_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert source and destination airport codes to uppercase."""
    return enrichment.normalize_airports(read_table(spark, data_dir, "route_imports"))


def route_identity_key(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the route id of each import line."""
    imports_df = read_table(spark, data_dir, "route_imports")
    return enrichment.with_route_id(imports_df, rules).select("line_id", "id")


def to_route_rows(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Convert import lines to rows for a direct upsert: keyed and normalized, but not enriched."""
    imports_df = read_table(spark, data_dir, "route_imports")
    return enrichment.to_route_rows(imports_df, rules).select(
        "line_id", "id", *ROUTE_FIELDS
    )


def encode_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each import line to the JSON wire format."""
    imports_df = read_table(spark, data_dir, "route_imports")
    return imports_df.select("line_id", route_to_json().alias("msg_value"))


def lookup_routes(
    spark: SparkSession, data_dir: str, *, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each import line as new, unchanged or changed relative to ``routes``."""
    imports_df = enrichment.with_route_id(
        read_table(spark, data_dir, "route_imports"), rules
    )
    return lookup_stored(imports_df, read_table(spark, data_dir, "routes"))
