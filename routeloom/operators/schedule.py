"""Schedule queries and aggregations over the routes table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.clock import (
    epoch_micros,
    floor_divide,
    floor_time,
    duration_to_micros,
)
from routeloom.functions.conditions import any_of, matching_labels
from routeloom.functions.text import all_non_empty
from routeloom.operators.ranges import count_in_range
from routeloom.schemas import AIRPORT_FIELDS, LEG_FIELDS, ROUTE_FIELDS


def search_routes(
    routes: DataFrame,
    airline: str | None = None,
    source: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Return one row per route and search criterion it matches, using a single filtered scan."""
    criteria = {
        "airline": ("airline", airline),
        "source": ("source_airport", source and source.upper()),
        "destination": ("destination_airport", destination and destination.upper()),
    }
    predicates = {
        name: F.col(column) == value
        for name, (column, value) in criteria.items()
        if value is not None
    }
    if not predicates:
        raise ValueError("give an airline, a source or a destination to search for")
    searched_by = F.explode(matching_labels(predicates)).alias("searched_by")
    matched = routes.where(any_of(predicates.values()))
    return matched.select(searched_by, "id", *ROUTE_FIELDS, "version")


def rollup_route_counts(routes: DataFrame) -> DataFrame:
    """Roll up route counts from airline and airport pair (``depth`` 3) to the grand total (0)."""
    # Pre-aggregate so that the rollup does not expand every route into four rows.
    pre_aggregated = routes.groupBy(*LEG_FIELDS, "equipment").agg(
        F.count("*").alias("route_count"),
        F.count_if(F.col("stops") == 0).alias("nonstop"),
        F.count_if(F.col("code_share") == "Y").alias("code_shares"),
        F.min("departure_time").alias("first_departure"),
        F.max("departure_time").alias("last_departure"),
    )
    count_columns = ("route_count", "nonstop", "code_shares")
    # A rollup of empty input has no grand total, so add a row of zeros to guarantee one.
    zeros = routes.sparkSession.sql(
        f"SELECT {', '.join(f'0 AS {name}' for name in count_columns)}"
    )
    totals = (
        pre_aggregated.unionByName(zeros, allowMissingColumns=True)
        .rollup(*LEG_FIELDS)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_distinct("equipment").alias("equipment_kinds"),
            F.min("first_departure").alias("first_departure"),
            F.max("last_departure").alias("last_departure"),
            (len(LEG_FIELDS) - F.bit_count(F.grouping_id())).alias("depth"),
        )
        .where((F.col("route_count") > 0) | (F.col("depth") == 0))
    )
    return totals.select("depth", *totals.columns[:-1])


def compute_daily_peaks(
    routes: DataFrame, slot_size: timedelta, window_size: timedelta
) -> DataFrame:
    """Compute total and peak departures per airport and date.

    Peaks are measured over fixed slots of ``slot_size`` and rolling windows of ``window_size``.
    """
    departure = F.col("departure_time")
    flights = _filter_scheduled(routes, "source_airport").withColumn(
        "at", epoch_micros(departure)
    )
    departure_counts = flights.groupBy("source_airport", "departure_time", "at").count()
    rolling_counts = count_in_range(
        departure_counts.withColumn("tie", F.lit(0).cast("bigint")),
        flights,
        ["source_airport"],
        offsets=(0, duration_to_micros(window_size) - 1),
        row_count=3 * routes.count(),
    )
    peak_sort_key = F.struct(
        (-F.col("matches")).alias("negated"), departure.alias("start")
    )
    return (
        rolling_counts.groupBy(
            "source_airport", floor_time(departure, slot_size).alias("slot")
        )
        .agg(F.sum("count").alias("in_slot"), F.min(peak_sort_key).alias("peak"))
        .groupBy("source_airport", F.to_date("slot").alias("departure_date"))
        .agg(
            F.sum("in_slot").alias("departures"),
            F.max("in_slot").alias("fullest_slot"),
            F.min("peak")["start"].alias("peak_start"),
            (-F.min("peak")["negated"]).alias("peak_departures"),
        )
    )


def build_weekly_series(routes: DataFrame) -> DataFrame:
    """Group departures by airline, airport pair and time of week into runs of consecutive weeks."""
    week_micros = duration_to_micros(timedelta(weeks=1))
    departure_micros = epoch_micros(F.col("departure_time"))
    # After deduplication a window partition has one row per week, so the date range bounds its size.
    window = Window.partitionBy(*LEG_FIELDS, "time_of_week").orderBy("departure_time")
    return (
        _filter_scheduled(routes, *LEG_FIELDS)
        .select(*LEG_FIELDS, "departure_time")
        .distinct()
        .withColumn("time_of_week", F.pmod(departure_micros, F.lit(week_micros)))
        .withColumn(
            "series",
            floor_divide(departure_micros, week_micros) - F.row_number().over(window),
        )
        .groupBy(*LEG_FIELDS, "time_of_week", "series")
        .agg(
            F.min("departure_time").alias("first_departure"),
            F.max("departure_time").alias("last_departure"),
            (F.weekday(F.min("departure_time")) + 1).alias("iso_weekday"),
            F.count("*").alias("week_count"),
        )
        .drop("time_of_week", "series")
    )


def count_connections(
    routes: DataFrame, min_gap: timedelta, max_gap: timedelta
) -> DataFrame:
    """Count flights leaving each route's destination ``min_gap`` to ``max_gap`` after it departs.

    Return flights to the route's source are excluded. Each route needs four range counts at its
    destination: all flights and return flights, each for all airlines and for its own airline.
    """
    flights = _filter_scheduled(routes, *AIRPORT_FIELDS)
    position = epoch_micros(F.col("departure_time")).alias("at")
    departures = flights.select(
        position, _connection_keys("source_airport", "destination_airport")
    )
    arrivals = flights.select(
        "id",
        position,
        F.xxhash64("id").alias("tie"),
        _connection_keys("destination_airport", "source_airport"),
    )
    counts = count_in_range(
        arrivals,
        departures,
        ["airport", "bound_for", "carrier"],
        offsets=(duration_to_micros(min_gap), duration_to_micros(max_gap)),
        row_count=3 * 4 * routes.count(),
    )
    signed_count = F.when(F.col("bound_for").isNull(), F.col("matches")).otherwise(
        -F.col("matches")
    )
    is_any_carrier = F.col("carrier").isNull()
    return counts.groupBy("id").agg(
        F.sum(F.when(is_any_carrier, signed_count).otherwise(0)).alias("connections"),
        F.sum(F.when(~is_any_carrier, signed_count).otherwise(0)).alias("same_airline"),
    )


def _filter_scheduled(routes: DataFrame, *required_columns: str) -> DataFrame:
    return routes.where(
        all_non_empty(*required_columns) & F.col("departure_time").isNotNull()
    )


def _connection_keys(airport_column: str, other_airport_column: str) -> Column:
    """Explode a route into one row per join key at ``airport_column``. Null denotes a wildcard."""
    wildcard = F.lit(None).cast("string")
    airline = F.col("airline")

    def build_keys(carrier: Column) -> list[Column]:
        airport = F.col(airport_column).alias("airport")
        endpoints = (wildcard, F.col(other_airport_column))
        return [
            F.struct(airport, end.alias("bound_for"), carrier.alias("carrier"))
            for end in endpoints
        ]

    base_keys = build_keys(wildcard)
    airline_keys = build_keys(airline)
    return F.inline(
        F.when(airline.isNull(), F.array(*base_keys)).otherwise(
            F.array(*base_keys, *airline_keys)
        )
    )
