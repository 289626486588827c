"""Matching code shares to the routes that operate them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.text import all_non_empty
from routeloom.operators.skew import HotKeySplit
from routeloom.runtime import truncate_lineage
from routeloom.schemas import AIRPORT_FIELDS, LEG_FIELDS

_DEPARTURE_KEY = (*AIRPORT_FIELDS, "departure_time")


def match_operating_routes(routes: DataFrame) -> DataFrame:
    """Return the candidate count and the most likely operating route for each code share.

    Candidates are non-code-share routes of another airline with the same airports and time. They
    are ranked by matching equipment, then smallest id. No pairwise join is needed: the count is
    the departure's total minus that of the code share's airline, and since only one airline is
    excluded, the top routes of two distinct airlines always include the best match.
    """
    is_code_share = F.col("code_share").eqNullSafe("Y")
    code_shares = routes.where(is_code_share)
    split = HotKeySplit.plan(routes, _DEPARTURE_KEY, [F.xxhash64("id")])
    # Most departures have no code share, so this join filters out most rows up front.
    operating_routes = routes.where(~is_code_share & all_non_empty(*LEG_FIELDS))
    candidates = split.join(
        operating_routes, code_shares.select(*_DEPARTURE_KEY).distinct()
    )
    candidates = truncate_lineage(
        candidates.select(*_DEPARTURE_KEY, "id", "airline", "equipment")
    )

    by_airline = candidates.groupBy(*_DEPARTURE_KEY, "airline").agg(
        F.count("*").alias("own_routes")
    )
    by_departure = candidates.groupBy(*_DEPARTURE_KEY).agg(
        F.count("*").alias("all_routes")
    )
    overall = by_departure.join(
        _top_two_candidates(candidates, "any_equipment"), list(_DEPARTURE_KEY)
    )
    by_equipment = _top_two_candidates(candidates, "same_equipment", "equipment")
    matched = split.join(code_shares, overall, "left")
    matched = split.join(matched, by_airline, "left", also_on=["airline"])
    matched = split.join(matched, by_equipment, "left", also_on=["equipment"])
    best_match = F.coalesce(
        *map(_first_of_other_airline, ("same_equipment", "any_equipment"))
    )
    return matched.select(
        "id",
        (F.zeroifnull("all_routes") - F.zeroifnull("own_routes")).alias("candidates"),
        best_match["id"].alias("operating_id"),
        best_match["airline"].alias("operating_airline"),
    )


def _top_two_candidates(
    candidates: DataFrame, output_col: str, *extra_keys: str
) -> DataFrame:
    """Collect the two lowest-id routes of distinct airlines into a sorted array per departure."""
    keys = [*_DEPARTURE_KEY, *extra_keys]
    # Spark applies a limit on ``row_number`` before the shuffle, so hot keys stay small.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    return (
        candidates.groupBy(*keys, "airline")
        .agg(F.min("id").alias("id"))
        .withColumn("place", rank)
        .where(F.col("place") <= 2)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("id", "airline"))).alias(output_col))
    )


def _first_of_other_airline(candidates: str) -> Column:
    eligible = F.filter(
        candidates, lambda route: ~route["airline"].eqNullSafe(F.col("airline"))
    )
    return F.get(eligible, 0)
