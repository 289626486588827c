"""Predicting a route's aircraft equipment.

Equipment is free text with unbounded cardinality, and is mostly determined by the service: the
same airline, airports and time of day. So the model is a lookup table of the most frequent
equipment per context, and prediction backs off to the most specific context seen in training.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import time_literal
from routeloom.functions.text import or_empty, upper_case
from routeloom.operators.skew import join_skewed


def train_equipment_model(training: DataFrame) -> DataFrame:
    """Return the most frequent equipment per ``context`` as ``guess``."""
    most_frequent = F.min_by("equipment", F.struct(-F.col("count"), "equipment"))
    return (
        training.select(_explode_contexts(), "equipment")
        .groupBy("context", "equipment")
        .count()
        .groupBy("context")
        .agg(most_frequent.alias("guess"))
    )


def predict_equipment(routes: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on routes with equipment created before ``cutoff``, and predict for all others.

    ``held_out`` marks the routes whose true equipment is known, so accuracy can be measured.
    """
    is_labeled = or_empty(F.col("equipment")) != ""
    is_training = is_labeled & (F.col("created_at") < time_literal(cutoff))
    model = train_equipment_model(routes.where(is_training))
    to_predict = routes.where(~is_training).select(
        "id", is_labeled.alias("held_out"), _explode_contexts()
    )
    return (
        join_skewed(to_predict, model, ["context"], "left", told_apart_by="id")
        .groupBy("id", "held_out")
        .agg(
            F.min_by(
                "guess", F.when(F.col("guess").isNotNull(), F.col("breadth"))
            ).alias("predicted_equipment")
        )
    )


def _explode_contexts() -> Column:
    """Explode a route into one row per context, from the most specific to the global fallback."""
    airline, source, destination = (
        or_empty(upper_case(F.trim(field)))
        for field in ("airline", "source_airport", "destination_airport")
    )
    hour = F.hour("departure_time")
    minute = F.minute("departure_time")
    contexts = [
        (airline, source, destination, hour, minute),
        (airline, source, destination, hour),
        # Omit the airline so that a code share can match its operating flight.
        (source, destination, hour),
        (airline, source, destination),
        (source, destination),
        (airline,),
        (),
    ]
    hashes = (
        F.xxhash64(F.lit(level), *columns) for level, columns in enumerate(contexts)
    )
    return F.posexplode(F.array(*hashes)).alias("breadth", "context")
