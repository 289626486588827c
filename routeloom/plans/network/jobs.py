"""Graph analyses of ``routes``. Each iterates to convergence, with no limit on path length."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import network
from routeloom.sources.tables import read_table

_MAIN_HUB = "XBPJF"


def airport_reachability(
    spark: SparkSession, data_dir: str, *, start: str = _MAIN_HUB
) -> DataFrame:
    """Return every airport reachable from ``start`` with the minimum number of legs."""
    return network.fewest_legs(read_table(spark, data_dir, "routes"), start)


def earliest_itineraries(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = _MAIN_HUB,
    ready_at: datetime = datetime(2025, 2, 1),
    leg_time: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Compute the earliest arrival at each airport from ``start``, using scheduled departures."""
    routes_df = read_table(spark, data_dir, "routes")
    return network.earliest_arrivals(routes_df, start, ready_at, leg_time)


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airline's connected components. Small components indicate isolated routes."""
    return network.airline_components(read_table(spark, data_dir, "routes"))


def airport_hub_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute each airport's weighted PageRank to within a relative ``tolerance``."""
    return network.hub_ranks(read_table(spark, data_dir, "routes"), damping, tolerance)
