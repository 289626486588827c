"""Forecasting hourly event volume.

Airlines publish in batches at fixed hours of the week, and one-off spikes are common. The median
of the same hour in earlier weeks captures the seasonality and is robust to the spikes.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.clock import (
    epoch_micros,
    floor_divide,
    duration_to_micros,
    time_literal,
)
from routeloom.runtime import truncate_lineage

_HOUR = timedelta(hours=1)
_SEASONS_IN_HOURS = (7 * 24, 24)


def forecast_hourly_volume(events: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Return the ``actual`` count and a ``forecast`` for each of the ``hours`` from ``start`` on.

    The forecast uses only events that arrived before ``start``. With less than a week of history
    it falls back to the same hour of the day, and then to the hourly mean.
    """
    hour = F.col("hour")
    offset_micros = epoch_micros(F.col("arrived_at")) - epoch_micros(
        time_literal(start)
    )
    counts = truncate_lineage(
        events.where(F.col("arrived_at") < time_literal(start + hours * _HOUR))
        .groupBy(floor_divide(offset_micros, duration_to_micros(_HOUR)).alias("hour"))
        .agg(F.count("*").alias("actual"))
    )
    first_hour, past_events = (
        counts.where(hour < 0).agg(F.min(hour), F.sum("actual")).first()
    )
    hourly_mean = past_events / -first_hour if first_hour else 0.0

    historical_count = F.when(hour < 0, F.col("actual"))
    medians = (
        F.median(historical_count).over(Window.partitionBy(F.pmod(hour, F.lit(period))))
        for period in _SEASONS_IN_HOURS
    )
    return (
        events.sparkSession.range(first_hour or 0, hours)
        .toDF("hour")
        .join(counts, "hour", "left")
        .fillna(0)
        .withColumn("forecast", F.coalesce(*medians, F.lit(hourly_mean)))
        .where(hour >= 0)
        .select(
            (time_literal(start) + hour * _HOUR).alias("hour_start"),
            "actual",
            "forecast",
        )
    )
