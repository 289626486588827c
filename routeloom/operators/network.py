"""Graph analysis of the stored routes, with airports as nodes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import time_literal
from routeloom.functions.text import all_non_empty
from routeloom.operators.graph import cheapest_paths, connected_components, page_rank
from routeloom.schemas import LEG_FIELDS


def fewest_legs(routes: DataFrame, origin: str) -> DataFrame:
    """Return each airport reachable from ``origin``, its minimum leg count and its predecessor."""
    edges = (
        _filter_valid_legs(routes)
        .select("source", "target", F.col("source").alias("via"))
        .distinct()
    )
    paths = cheapest_paths(edges, origin, start_cost=F.lit(0), cost=F.col("cost") + 1)
    return paths.toDF("airport", "legs", "reached_from")


def earliest_arrivals(
    routes: DataFrame, origin: str, ready_at: datetime, leg_time: timedelta
) -> DataFrame:
    """Return the earliest time a traveller can be ready at each airport, and the last route taken.

    Routes have no arrival times, so each is assumed to take ``leg_time``, including the connection.
    """
    departure = F.col("departure_time")
    flights = (
        _filter_valid_legs(routes)
        .where(departure >= time_literal(ready_at))
        .groupBy("source", "target", "departure_time")
        .agg(F.min("id").alias("via"))
    )
    arrival = F.when(departure >= F.col("cost"), departure + leg_time)
    paths = cheapest_paths(
        flights, origin, start_cost=time_literal(ready_at), cost=arrival
    )
    return paths.toDF("airport", "ready_at", "last_route_id")


def airline_components(routes: DataFrame) -> DataFrame:
    """Find the connected components of each airline's network, labelled by smallest airport."""
    edges = routes.where(all_non_empty(*LEG_FIELDS)).select(
        F.struct("airline", F.col("source_airport").alias("airport")).alias("source"),
        F.struct("airline", F.col("destination_airport").alias("airport")).alias(
            "target"
        ),
    )
    component = F.col("component.airport").alias("component")
    return connected_components(edges).select("node.*", component, "component_size")


def hub_ranks(routes: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return each airport's departure count and PageRank, with edges weighted by route count."""
    edges = (
        _filter_valid_legs(routes)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, damping, tolerance).toDF("airport", "departures", "score")


def _filter_valid_legs(routes: DataFrame) -> DataFrame:
    """Keep routes between two distinct, non-empty airports, renamed ``source`` and ``target``."""
    renames = {"source_airport": "source", "destination_airport": "target"}
    is_valid_leg = all_non_empty("source", "target") & (
        F.col("source") != F.col("target")
    )
    return routes.withColumnsRenamed(renames).where(is_valid_leg)
