"""Sort-based range and as-of joins that avoid materializing the matching pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.operators.ordered import (
    BlockWindowFunction,
    OrderedGroups,
    lag_value,
    running_max,
    running_sum,
)
from routeloom.operators.skew import HotKeySplit


def count_in_range(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    offsets: tuple[int, int],
    row_count: int | None = None,
) -> DataFrame:
    """Add ``matches`` to each probe: the number of points with the same keys in its offset range.

    Uses a sweep line. Each point matches an interval of probe positions, so it is replaced by a +1
    delta at the start of that interval and a -1 delta just past its end. The running sum at a probe
    is its match count. This takes one sort of the inputs, regardless of the number of pairs.

    Args:
        probes: Rows with the ``keys``, a ``BIGINT`` position ``at``, a non-null ``BIGINT``
            tiebreaker ``tie`` that distributes probes at the same position, and any other columns.
        points: Rows with the ``keys`` and ``at``.
        keys: The join keys. Null keys match null keys.
        offsets: The minimum and maximum forward distance from a probe to a point, inclusive.
        row_count: Estimated rows to sort (one per probe, two per point). Avoids a count.
    """
    min_offset, max_offset = offsets
    if min_offset > max_offset:
        raise ValueError("the range must not end before it starts")

    def build_delta(position: Column, change: int) -> Column:
        return F.struct(position.alias("at"), F.lit(change).alias("change"))

    start = build_delta(F.col("at") - max_offset, +1)
    end = build_delta(F.col("at") - min_offset + 1, -1)
    deltas = (
        points.select(*keys, F.inline(F.array(start, end)))
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
    )
    matches = running_sum(F.zeroifnull("change"))
    return _sweep(probes, deltas, keys, F.col("at"), row_count, matches=matches)


def find_next_point(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    *,
    exclusive: bool = False,
) -> DataFrame:
    """Add ``next_at`` to each probe: the first point with the same keys at or after it, or null.

    This is a forward as-of join. With ``exclusive``, a point matches only the nearest probe at or
    before it, with ties broken by the lowest ``tie``. See :func:`count_in_range` for the other
    arguments.
    """
    # In descending order, a probe's next point is the most recently scanned one.
    reverse_position = -F.col("at")
    point_position = F.when(F.col("tie").isNull(), reverse_position)
    next_position = (
        lag_value(point_position) if exclusive else running_max(point_position)
    )
    distinct_points = points.select(*keys, "at").distinct()
    matched = _sweep(
        probes,
        distinct_points,
        keys,
        reverse_position,
        row_count,
        next_at=next_position,
    )
    return matched.withColumn("next_at", -F.col("next_at"))


def _sweep(
    probes: DataFrame,
    markers: DataFrame,
    keys: Sequence[str],
    position: Column,
    row_count: int | None,
    **window_functions: BlockWindowFunction,
) -> DataFrame:
    """Apply window functions to the union of probes and markers, and return the probe rows.

    Markers sort before probes at the same position.
    """
    combined = probes.unionByName(markers, allowMissingColumns=True)
    groups = OrderedGroups.of(
        combined, HotKeySplit.plan(combined, keys, [position, "tie"], row_count)
    )
    scanned = groups.scan(**window_functions).to_frame()
    return scanned.where(F.col("tie").isNotNull()).select(
        *probes.columns, *window_functions
    )
