"""Deduplicate a log to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, plus any aliased ``aggs``.

    The whole row is kept, so its nulls are not filled from earlier rows. Partial aggregation
    reduces a hot key to one row per task before the shuffle. Supports streaming in update mode.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_latest"), *aggs
    )
    return grouped.select(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])
