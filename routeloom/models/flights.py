"""Entity resolution from stored routes to physical flights.

A flight has duplicate routes if it is misspelled, sent with a missing field, retimed or sold by
several airlines. Canonical spellings and the retiming threshold are estimated from the table
itself. Every step is an aggregation or a sort, which avoids pairwise comparison of routes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import epoch_micros, duration_to_micros
from routeloom.functions.text import all_non_empty, or_empty, upper_case
from routeloom.operators.code_shares import match_operating_routes
from routeloom.operators.graph import connected_components
from routeloom.operators.history import has_revtype
from routeloom.operators.ordered import OrderedGroups, lag_value
from routeloom.operators.skew import HotKeySplit, join_skewed
from routeloom.runtime import truncate_lineage
from routeloom.schemas import DELETE, IDENTITY_FIELDS, LEG_FIELDS

# A value is dominant if it appears in at least this fraction of a service's routes.
_DOMINANT_VALUE_SHARE = 0.75
# Minimum number of routes for a service to count as established rather than noise.
_MIN_ESTABLISHED_ROUTES = 3
_GAP_BIN_WIDTH = timedelta(minutes=15)
# Departures of one leg with a gap between these two bounds are assumed to be separate flights.
_MAX_RETIMING_GAP = timedelta(hours=2)
_MAX_BACKGROUND_GAP = timedelta(hours=6)


def resolve_flights(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Return each route's repaired identity fields, ``flight_id`` and that flight's route count.

    The ``flight_id`` is the smallest id among the routes of the flight.
    """
    cleaned = truncate_lineage(
        repair_legs(
            truncate_lineage(
                _normalize_leg_fields(_restore_initial_values(routes, history))
            )
        )
    )
    gaps = truncate_lineage(_gaps_to_previous(cleaned))
    retimings = gaps.where(
        F.col("gap") <= duration_to_micros(estimate_retiming_threshold(gaps))
    )
    code_shares = match_operating_routes(cleaned).where(
        F.col("operating_id").isNotNull()
    )
    edges = retimings.select("id", "previous_id").union(
        code_shares.select("id", "operating_id")
    )
    flights = connected_components(edges.toDF("source", "target")).withColumnRenamed(
        "node", "id"
    )
    return cleaned.join(flights, "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("flight_id"),
        F.coalesce("component_size", F.lit(1)).alias("flight_routes"),
        *IDENTITY_FIELDS,
    )


def repair_legs(routes: DataFrame) -> DataFrame:
    """Impute missing airlines and airports, and correct typos at edit distance 1.

    The other two fields and the time of day identify a recurring service, whose dominant value is
    the replacement. A code with an established service of its own is never treated as a typo.
    """
    fields = routes.select(
        "id", F.inline(F.array(*map(_field_with_service_key, LEG_FIELDS)))
    )
    dominant_values = truncate_lineage(_find_dominant_values(fields))
    established = dominant_values.where(F.col("routes") >= _MIN_ESTABLISHED_ROUTES)
    known_codes = established.groupBy("field", F.col("usual").alias("value")).agg(
        F.count("*").alias("own_services")
    )
    joined = join_skewed(
        fields, dominant_values, ["field", "service"], "inner", told_apart_by="id"
    )
    is_candidate = F.col("value").isNull() | (F.levenshtein("value", "usual", 1) == 1)
    candidates = truncate_lineage(joined.where(is_candidate))
    repairs = (
        join_skewed(
            candidates, known_codes, ["field", "value"], "left", told_apart_by="id"
        )
        .where(F.col("own_services").isNull())
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("field", "usual"))).alias(
                "repairs"
            )
        )
    )
    repaired = {
        field: F.coalesce(F.col("repairs")[field], field) for field in LEG_FIELDS
    }
    return routes.join(repairs, "id", "left").withColumns(repaired).drop("repairs")


def estimate_retiming_threshold(gaps: DataFrame) -> timedelta:
    """Estimate the largest ``gap`` at which two departures of a leg are likely the same flight.

    Gaps between separate flights form a roughly uniform background, and retimings add a peak near
    zero. The threshold grows while the next bin holds more than twice the background count.
    """
    gap_bin = F.ceil(F.col("gap") / duration_to_micros(_GAP_BIN_WIDTH))
    short_gaps = gaps.where(F.col("gap") <= duration_to_micros(_MAX_BACKGROUND_GAP))
    # Safe to collect: one row per bin, so a few dozen at most.
    histogram = dict(short_gaps.groupBy(gap_bin).count().collect())
    retiming_bins = _MAX_RETIMING_GAP // _GAP_BIN_WIDTH
    total_bins = _MAX_BACKGROUND_GAP // _GAP_BIN_WIDTH
    background = sum(n for i, n in histogram.items() if i > retiming_bins) / (
        total_bins - retiming_bins
    )
    threshold_bin = 0
    while (
        threshold_bin < retiming_bins
        and histogram.get(threshold_bin + 1, 0) > 2 * background
    ):
        threshold_bin += 1
    return threshold_bin * _GAP_BIN_WIDTH


def _restore_initial_values(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Restore identity fields and equipment from each route's first history row, where non-null.

    Manual edits bypass the history, and the routes of one flight start out with the same aircraft.
    """
    fields = (*IDENTITY_FIELDS, "equipment")
    initial_values = (
        history.where(~has_revtype(DELETE))
        .groupBy("id")
        .agg(F.min_by(F.struct(*fields), "rev").alias("announced"))
    )
    restored = (
        F.coalesce(F.col("announced")[field], field).alias(field) for field in fields
    )
    return routes.join(initial_values, "id", "left").select(
        "id", "code_share", *restored
    )


def _normalize_leg_fields(routes: DataFrame) -> DataFrame:
    """Trim and upper-case the airline and airports, converting empty strings to null."""
    normalized = {
        field: F.nullif(upper_case(F.trim(field)), F.lit("")) for field in LEG_FIELDS
    }
    return routes.withColumns(normalized)


def _field_with_service_key(field: str) -> Column:
    """Build a struct of a field's name, value and a service key from the rest of the route."""
    time_of_day = F.pmod(
        epoch_micros(F.col("departure_time")),
        F.lit(duration_to_micros(timedelta(days=1))),
    )
    other_fields = (or_empty(F.col(other)) for other in LEG_FIELDS if other != field)
    return F.struct(
        F.lit(field).alias("field"),
        F.col(field).alias("value"),
        F.xxhash64(time_of_day, *other_fields).alias("service"),
    )


def _find_dominant_values(fields: DataFrame) -> DataFrame:
    """Return the dominant value (``usual``), if any, and its route count per field and service."""
    return (
        fields.dropna(subset="value")
        .groupBy("field", "service", "value")
        .count()
        .groupBy("field", "service")
        .agg(
            F.max_by("value", "count").alias("usual"),
            F.max("count").alias("routes"),
            F.sum("count").alias("all_routes"),
        )
        .where(F.col("routes") >= _DOMINANT_VALUE_SHARE * F.col("all_routes"))
    )


def _gaps_to_previous(routes: DataFrame) -> DataFrame:
    """Return each route's ``previous_id`` on the same leg, and the time ``gap`` between them."""
    departure_micros = epoch_micros(F.col("departure_time"))
    complete_routes = routes.where(all_non_empty(*LEG_FIELDS)).dropna(
        subset="departure_time"
    )
    split = HotKeySplit.plan(
        complete_routes, LEG_FIELDS, [departure_micros, F.xxhash64("id")]
    )
    return (
        OrderedGroups.of(complete_routes, split)
        .scan(
            previous_id=lag_value(F.col("id")), previous_at=lag_value(departure_micros)
        )
        .to_frame()
        .select(
            "id", "previous_id", (departure_micros - F.col("previous_at")).alias("gap")
        )
    )
