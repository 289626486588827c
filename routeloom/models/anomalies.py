"""Anomaly detection on hourly activity, relative to each airline's own baseline.

Airlines publish with weekly seasonality, so baselines for volume and for the fraction of records
that actually change a route are estimated per hour of the week. Rejections are not seasonal but
can drift and persist, as when a sender adds a field. They are compared with the airline's own
history, both per hour and over a trailing 24-hour window.

Deviations are standardized by the sampling noise expected for counts of that size, so one bad
event in a low-volume hour is not flagged.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.clock import (
    epoch_micros,
    floor_divide,
    from_epoch_micros,
    duration_to_micros,
)
from routeloom.functions.conditions import matching_labels
from routeloom.functions.text import upper_case
from routeloom.operators.intake import is_rejected, assign_route_ids, screen_events
from routeloom.operators.parsing import drop_bad_records
from routeloom.operators.upsert import UPDATED, label_outcomes
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import cached, truncate_lineage
from routeloom.schemas import MUTABLE_FIELDS

_HOUR = duration_to_micros(timedelta(hours=1))
_WEEK_HOURS = 7 * 24
_DAY_HOURS = 24
# Pseudo-count given to the airline's overall rate when smoothing a baseline rate.
_PRIOR_EVENTS = 20
# Scores are clipped to this when estimating an airline's variance, so anomalies do not inflate it.
_ORDINARY_DEVIATION = 3.0


def hourly_activity(events: DataFrame, rules: RouteRules = DEFAULT_RULES) -> DataFrame:
    """Count events, rejections, records and actual changes per airline and epoch hour.

    If the payload has no airline, the event is attributed to the one in its sender key, if any.
    """
    raw_airline = F.coalesce(
        "airline", F.regexp_extract("msg_key", "^([^:]*):", 1), F.lit("")
    )
    screened = assign_route_ids(screen_events(events, rules), rules).select(
        upper_case(F.trim(raw_airline)).alias("airline"),
        floor_divide(epoch_micros(F.col("arrived_at")), _HOUR).alias("hour"),
        "reason",
        "id",
        F.col("seq").alias("cause"),
        *MUTABLE_FIELDS,
    )
    with cached(screened):
        bad_records = screened.where(F.col("reason").isNotNull())
        return truncate_lineage(
            label_outcomes(drop_bad_records(screened), stored=None)
            .unionByName(bad_records, allowMissingColumns=True)
            .groupBy("airline", "hour")
            .agg(
                F.count("*").alias("events"),
                F.count_if(is_rejected()).alias("rejected"),
                F.count("outcome").alias("records"),
                F.count_if(F.col("outcome") == UPDATED).alias("changes"),
            )
        )


def score_hours(activity: DataFrame, threshold: float) -> DataFrame:
    """Add expected values and scores, and list the ``anomalies`` whose score exceeds ``threshold``.

    Scores can be read as z-scores. ``activity`` has one row per airline and hour, so the size of
    every window partition is bounded by the time range.
    """
    hour_of_week = Window.partitionBy("airline", F.pmod("hour", F.lit(_WEEK_HOURS)))
    airline_window = Window.partitionBy("airline").orderBy("hour")
    trailing_day = airline_window.rangeBetween(1 - _DAY_HOURS, 0)
    earlier_days = airline_window.rangeBetween(Window.unboundedPreceding, -_DAY_HOURS)

    baselines = {
        "expected_events": F.median("events").over(hour_of_week),
        "expected_rejection_rate": _baseline_rate(
            "rejected",
            "events",
            lambda name: F.zeroifnull(F.sum(name).over(earlier_days)),
        ),
        "expected_change_rate": _baseline_rate(
            "changes",
            "records",
            lambda name: F.sum(name).over(hour_of_week) - F.col(name),
        ),
    }
    events = F.col("events")
    rejected = F.col("rejected")
    rejection_rate = F.col("expected_rejection_rate")
    change_rate = F.col("expected_change_rate")
    scores = {
        "volume_score": _count_deviation(events, F.col("expected_events")),
        "change_score": _rate_deviation(
            F.col("changes"), F.col("records"), change_rate
        ),
        "rejection_score": _rate_deviation(rejected, events, rejection_rate),
        "drift_score": _rate_deviation(
            F.sum(rejected).over(trailing_day),
            F.sum(events).over(trailing_day),
            rejection_rate,
        ),
    }
    # Halve the hourly threshold when rejections over the trailing day are already anomalous.
    rejection_limit = F.when(F.col("drift_score") > threshold, threshold / 2).otherwise(
        threshold
    )
    anomalies = {
        "surge": F.col("volume_score") > threshold,
        "slump": F.col("volume_score") < -threshold,
        "change_rate": F.abs("change_score") > threshold,
        "rejections": F.col("rejection_score") > rejection_limit,
    }
    return (
        _fill_missing_hours(activity)
        .withColumns(baselines)
        .withColumns(scores)
        .withColumns(
            {
                name: _adjust_for_overdispersion(name)
                for name in ("volume_score", "change_score")
            }
        )
        .withColumn("anomalies", F.array_join(matching_labels(anomalies), ","))
        .withColumn("is_anomaly", F.col("anomalies") != "")
        .withColumn("hour", from_epoch_micros(F.col("hour") * _HOUR))
        .withColumnRenamed("hour", "hour_start")
    )


def _fill_missing_hours(activity: DataFrame) -> DataFrame:
    """Zero-fill missing rows for each hour of the week in which an airline was ever active."""
    first_hour, last_hour = activity.agg(F.min("hour"), F.max("hour")).fillna(0).first()
    first_week_hour = (
        F.pmod(F.col("hour") - first_hour, F.lit(_WEEK_HOURS)) + first_hour
    )
    return (
        activity.select("airline", first_week_hour.alias("hour"))
        .distinct()
        .withColumn(
            "hour", F.explode(F.sequence("hour", F.lit(last_hour), F.lit(_WEEK_HOURS)))
        )
        .join(activity, ["airline", "hour"], "left")
        .fillna(0)
    )


def _baseline_rate(
    hits: str, trials: str, baseline_sum: Callable[[str], Column]
) -> Column:
    """Estimate the rate from ``baseline_sum``, shrunk toward the airline's leave-one-out rate."""
    window = Window.partitionBy("airline")
    other_hits, other_trials = (
        F.sum(name).over(window) - F.col(name) for name in (hits, trials)
    )
    prior = (other_hits + 1) / (other_trials + 2)
    return (baseline_sum(hits) + _PRIOR_EVENTS * prior) / (
        baseline_sum(trials) + _PRIOR_EVENTS
    )


def _adjust_for_overdispersion(score_col: str) -> Column:
    """Scale a score down for airlines with more variance than sampling noise explains."""
    window = Window.partitionBy("airline")
    weight = F.col("expected_events") + 1
    clipped_square = F.least(F.col(score_col) ** 2, F.lit(_ORDINARY_DEVIATION**2))
    variance = F.sum(weight * clipped_square).over(window) / F.sum(weight).over(window)
    return F.col(score_col) / F.sqrt(F.greatest(variance, F.lit(1.0)))


def _count_deviation(count: Column, expected: Column) -> Column:
    """Return the residual after Anscombe's transform, which gives Poisson counts unit variance."""
    return 2 * (F.sqrt(count + 3 / 8) - F.sqrt(expected + 3 / 8))


def _rate_deviation(hits: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial deviance residual, which remains reliable for small counts."""

    def log_term(count: Column, expected: Column) -> Column:
        return F.when(
            count > 0, count * F.log(F.try_divide(count, expected))
        ).otherwise(0)

    deviance = 2 * (
        log_term(hits, trials * rate) + log_term(trials - hits, trials * (1 - rate))
    )
    return F.signum(hits - trials * rate) * F.sqrt(F.greatest(deviance, F.lit(0.0)))
