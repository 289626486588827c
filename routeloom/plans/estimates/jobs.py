"""Approximate and predictive jobs. Their tests check error bounds and held-out accuracy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.models.anomalies import hourly_activity, score_hours
from routeloom.models.change_risk import DEFAULT_FEATURES, predict_changes
from routeloom.models.equipment import predict_equipment
from routeloom.models.flights import resolve_flights
from routeloom.models.volume import forecast_hourly_volume
from routeloom.operators import sketches
from routeloom.operators.intake import build_route_records
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import resolve_output_dir
from routeloom.sources.tables import read_log, read_table, write_table


def approx_distinct_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate daily and cumulative distinct route counts for state store sizing.

    Writes ``daily_sketches``, so any date range can be estimated without rescanning the events.
    """
    sketches_df = sketches.build_daily_id_sketches(
        build_route_records(read_log(spark, data_dir), rules)
    )
    written_df = write_table(
        sketches_df, f"{resolve_output_dir(spark, output_dir)}/daily_sketches"
    )
    return sketches.estimate_distinct_id_growth(written_df)


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p95 and p99 latency between send time and arrival time."""
    return sketches.estimate_daily_delay_quantiles(
        read_table(spark, data_dir, "route_events")
    )


def approx_hot_senders(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find sender keys that account for at least ``share`` of events, without reading payloads."""
    return sketches.find_frequent_senders(
        read_table(spark, data_dir, "route_events"), share
    )


def approx_known_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RouteRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a membership filter of stored ids to ``id_filter`` and probe it with the log's ids."""
    filter_df = sketches.build_id_filter(read_table(spark, data_dir, "routes"))
    written_df = write_table(
        filter_df, f"{resolve_output_dir(spark, output_dir)}/id_filter"
    )
    records_df = build_route_records(read_log(spark, data_dir), rules)
    delivery_counts_df = records_df.groupBy("id").agg(F.count("*").alias("deliveries"))
    return sketches.probe_id_filter(delivery_counts_df, written_df)


def predict_route_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2025, 2, 15),
    features: int = DEFAULT_FEATURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the change probability of each route departing at or after ``cutoff``.

    Saves the model to ``change_model`` so that later routes can be scored without retraining.
    """
    model_path = f"{resolve_output_dir(spark, output_dir)}/change_model"
    return predict_changes(
        read_table(spark, data_dir, "routes"), cutoff, model_path, features
    )


def predict_missing_equipment(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2025, 2, 22)
) -> DataFrame:
    """Predict equipment for routes that have none or were created at or after ``cutoff``."""
    return predict_equipment(read_table(spark, data_dir, "routes"), cutoff)


def forecast_event_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2025, 3, 22),
    hours: int = 168,
) -> DataFrame:
    """Forecast hourly event counts from ``start`` and return them with the actual counts."""
    return forecast_hourly_volume(
        read_table(spark, data_dir, "route_events"), start, hours
    )


def detect_sender_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 4.0,
    rules: RouteRules = DEFAULT_RULES,
) -> DataFrame:
    """Score each airline's hourly volume, rejections and change rate against its baseline."""
    return score_hours(hourly_activity(read_log(spark, data_dir), rules), threshold)


def resolve_flight_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve routes to physical flights across spelling variants, retimings and code shares."""
    history_df = read_table(spark, data_dir, "routes_aud")
    return resolve_flights(read_table(spark, data_dir, "routes"), history_df)
