"""Skew-tolerant window functions over the ordered rows of each key.

Regular keys use a standard window. A hot key is split into consecutive blocks that run in
separate tasks. Each block is aggregated into one summary row, and these summaries provide each
block's carry: the state it needs from other blocks, such as the preceding value or running total.
The results are identical to those of a single window over the whole key.

Example::

    split = HotKeySplit.plan(history, keys=["id"], order=["rev"])
    df = OrderedGroups.of(history, split).scan(prev_stops=lag_value(F.col("stops"))).to_frame()
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routeloom.operators.skew import HotKeySplit
from routeloom.runtime import truncate_lineage, get_shared_dir

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed for block-wise evaluation.

    Attributes:
        within: Computes the result for a single block, given the window over its rows.
        summary: Aggregates a block into one value, given the rows' sort key.
        carry: Computes the state needed from other blocks, given the summaries and their window.
        combine: Computes the final result, given the window over the block and its carry.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[WindowSpec, Column], Column]


def lag_value(value: Column) -> BlockWindowFunction:
    """Return ``value`` from the previous row; null for the first row."""
    return _offset_fold(value, F.lag, F.max_by)


def lead_value(value: Column) -> BlockWindowFunction:
    """Return ``value`` from the next row; null for the last row."""
    return _offset_fold(value, F.lead, F.min_by)


def first(value: Column) -> BlockWindowFunction:
    """Return ``value`` from the first row. It must not be null; wrap it in a struct if nullable."""
    return BlockWindowFunction(
        within=lambda window: F.first(value).over(_cumulative_window(window)),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.first(summary).over(_cumulative_window(window)),
        combine=lambda window, carry: F.coalesce(
            carry, F.first(value).over(_cumulative_window(window))
        ),
    )


def running_sum(value: Column) -> BlockWindowFunction:
    """Return the sum of ``value``, which must not be null, up to and including the current row."""
    return _cumulative_fold(
        value, F.sum, lambda block_sum, carry: block_sum + F.coalesce(carry, F.lit(0))
    )


def running_count() -> BlockWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> BlockWindowFunction:
    """Return the maximum non-null ``value`` up to and including the current row."""
    return _cumulative_fold(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned by key and sorted within it. Successive scans share one shuffle and sort."""

    rows: DataFrame
    split: HotKeySplit

    @classmethod
    def of(cls, df: DataFrame, split: HotKeySplit) -> "OrderedGroups":
        """Partition and sort ``df`` by the keys and order of ``split``. Nulls sort first."""
        # Only hot keys need the shared directory, but fail fast even on small runs if it's missing.
        get_shared_dir(df.sparkSession)
        return cls(
            df.withColumn(_BLOCK_COLUMN, split.block()) if split.cuts else df, split
        )

    def scan(self, **window_fns: BlockWindowFunction) -> "OrderedGroups":
        """Add one column per window function, named after its keyword argument."""
        if not self.split.cuts:
            key_window = Window.partitionBy(*self.split.keys).orderBy(*self.split.order)
            columns = {name: fn.within(key_window) for name, fn in window_fns.items()}
            return replace(self, rows=self.rows.withColumns(columns))

        block_keys = [*self.split.keys, _BLOCK_COLUMN]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.split.order)
        columns = {
            name: fn.combine(block_window, F.col("_carry")[name])
            for name, fn in window_fns.items()
        }
        # Safe to broadcast: one row per block, and the split caps the block count for any input.
        carries = F.broadcast(self._carries(window_fns))
        scanned = (
            self.rows.join(
                carries, F.struct(*block_keys) == F.col("_carry_for"), "left"
            )
            .withColumns(columns)
            .drop("_carry_for", "_carry")
        )
        return replace(self, rows=scanned)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter by ``condition``; later scans see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.rows.drop(_BLOCK_COLUMN)

    def _carries(self, window_fns: dict[str, BlockWindowFunction]) -> DataFrame:
        keys = self.split.keys
        sort_key = F.array(*self.split.order)
        window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
        carry_cols = (
            fn.carry(F.col(name), window).alias(name) for name, fn in window_fns.items()
        )
        return truncate_lineage(
            self.rows.where(self.split.is_hot())
            .groupBy(*keys, _BLOCK_COLUMN)
            .agg(*(fn.summary(sort_key).alias(name) for name, fn in window_fns.items()))
            .select(
                F.struct(*keys, _BLOCK_COLUMN).alias("_carry_for"),
                F.struct(*carry_cols).alias("_carry"),
            )
        )


def sessionize(
    groups: OrderedGroups, start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Group rows into sessions where each starts at most ``max_gap`` after the previous one ends.

    Adds ``chain``, which identifies the session by the ``start`` of its first row, and
    ``is_alone``, which is true for single-row sessions.
    """
    linked_to_previous = (start - F.col("_previous_end") <= max_gap).eqNullSafe(True)
    linked_to_next = (F.col("_next_start") - end <= max_gap).eqNullSafe(True)
    return (
        groups.scan(_previous_end=lag_value(end), _next_start=lead_value(start))
        .scan(chain=running_max(F.when(~linked_to_previous, start)))
        .to_frame()
        .withColumn("is_alone", ~linked_to_previous & ~linked_to_next)
        .drop("_previous_end", "_next_start")
    )


def _cumulative_window(
    window: WindowSpec, frame_end: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _offset_fold(
    value: Column, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> BlockWindowFunction:
    def combine(window: WindowSpec, carry: Column) -> Column:
        in_block = offset_fn(F.lit(True)).over(window)
        return F.when(in_block, offset_fn(value).over(window)).otherwise(carry)

    return BlockWindowFunction(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_fn(value, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=combine,
    )


def _cumulative_fold(
    value: Column,
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> BlockWindowFunction:
    return BlockWindowFunction(
        within=lambda window: agg_fn(value).over(_cumulative_window(window)),
        summary=lambda _sort_key: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda window, carry: merge_fn(
            agg_fn(value).over(_cumulative_window(window)), carry
        ),
    )
