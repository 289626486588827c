"""Searches and reports over ``routes``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import schedule
from routeloom.operators.code_shares import match_operating_routes
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.sources.tables import read_table

_DEFAULT_SEARCH = ("Z8PN", "qpbss", "xbpjf")


def find_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    airline: str | None = None,
    source: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Find routes by airline, source and destination, treating each as a separate search.

    If no criteria are given, defaults to one large airline and the two main hubs.
    """
    if airline is None and source is None and destination is None:
        airline, source, destination = _DEFAULT_SEARCH
    routes_df = read_table(spark, data_dir, "routes")
    return schedule.search_routes(routes_df, airline, source, destination)


def route_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes by airline, source and destination, with subtotals and a grand total."""
    return schedule.rollup_route_counts(read_table(spark, data_dir, "routes"))


def airport_peak_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    span: timedelta = timedelta(minutes=60),
    rules: RouteRules = DEFAULT_RULES,
) -> DataFrame:
    """Report each airport's daily departures, peak slot and peak rolling window of ``span``."""
    return schedule.compute_daily_peaks(
        read_table(spark, data_dir, "routes"), rules.slot, span
    )


def weekly_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dated routes into weekly services with their periods of operation."""
    return schedule.build_weekly_series(read_table(spark, data_dir, "routes"))


def match_code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each code share to its likely operating route, if any."""
    return match_operating_routes(read_table(spark, data_dir, "routes"))


def onward_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    earliest: timedelta = timedelta(hours=2),
    latest: timedelta = timedelta(hours=8),
) -> DataFrame:
    """Count the available connecting flights for each route."""
    return schedule.count_connections(
        read_table(spark, data_dir, "routes"), earliest, latest
    )
