"""Mitigate data skew by splitting hot keys across tasks.

A stuck sender can put a third of a log under one route id, and a hub airport can account for a
third of all flights. Aggregations handle this with partial aggregation before the shuffle. Window
functions do not, and adaptive query execution splits a skewed join only when both inputs come
directly from a shuffle and nothing downstream reuses its partitioning. :class:`HotKeySplit` covers
those cases.

The split is planned from a sample, which affects only load balancing, never results.
Without hot keys the split is empty and query plans are unchanged.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.runtime import fits_broadcast

MIN_HOT_ROWS_SETTING = "spark.routeloom.minHotKeyRows"

_MIN_HOT_ROWS = 5_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 32
# Bounds the sample to about 1.3 million positions and the split to about 40,000 blocks.
_MAX_TASKS = 10_000


@dataclass(frozen=True)
class HotKeySplit:
    """Range boundaries that split the rows of hot keys into blocks of roughly equal size.

    Attributes:
        keys: The grouping columns.
        order: ``BIGINT`` columns that define the sort order within a key.
        cuts: Sorted ``(key hash, *order values)`` boundaries; each starts a new block of that key.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    cuts: Sequence[tuple[int | None, ...]] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str | Column],
        row_count: int | None = None,
    ) -> "HotKeySplit":
        """Plan a split for every key with more rows than an average task of the next shuffle.

        Args:
            df: The rows to be grouped, or a cheaper DataFrame with the same keys and sort values.
            keys: The grouping columns.
            order: Columns that define the sort order within a key.
            row_count: Estimated number of rows. Avoids a count.
        """
        conf = df.sparkSession.conf
        order = [
            F.col(column) if isinstance(column, str) else column for column in order
        ]
        row_count = df.count() if row_count is None else row_count
        task_count = min(int(conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS)
        rows_per_task = max(
            row_count / task_count,
            int(conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
        )
        if row_count <= rows_per_task:
            return cls(keys, order)

        rows_per_block = max(rows_per_task / _BLOCKS_PER_TASK, 1)
        step = min(_SAMPLES_PER_BLOCK, int(rows_per_block))
        # Unlike ``sample``, a hash predicate is pushed down to the scan, below any costly parsing.
        is_sampled = F.xxhash64(*order) / 2.0**64 + 0.5 <= step / rows_per_block
        boundary_indices = F.sequence(F.lit(step), F.size("points") - 1, F.lit(step))
        hot_keys = (
            df.where(is_sampled)
            .groupBy(F.xxhash64(*keys).alias("key_hash"))
            .agg(F.sort_array(F.collect_set(F.array(*order))).alias("points"))
            .where(F.size("points") > step * _BLOCKS_PER_TASK)
            .select(
                "key_hash",
                F.transform(boundary_indices, lambda index: F.col("points")[index]),
            )
            .collect()
        )
        boundaries = [
            (key_hash, *point)
            for key_hash, points in sorted(hot_keys)
            for point in points
        ]
        return cls(keys, order, boundaries)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        columns = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(f"xxhash64({columns}) IN ({hashes})")

    def block(self) -> Column:
        """Return a row's block index, which follows the sort order for hot keys and is 0 otherwise."""
        boundaries = _large_literal(self.cuts, "array<array<bigint>>")
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def find_block_index(point: Column) -> Column:
            """Count the boundaries at or before ``point`` using binary search."""
            return F.aggregate(
                F.lit(strides),
                F.lit(0),
                lambda acc, stride: acc
                + F.when(
                    F.try_element_at(boundaries, acc + stride) <= point, stride
                ).otherwise(0),
            )

        # Passing the point through ``transform`` evaluates it once rather than at every stride.
        point = F.array(F.xxhash64(*self.keys), *self.order)
        return F.when(
            self.is_hot(), F.transform(F.array(point), find_block_index)[0]
        ).otherwise(0)

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner or left join on the keys, salting the hot keys of ``left`` to distribute them.

        Rows of ``right`` with a hot key are replicated once per block; other rows are not.
        """
        join_keys = [*self.keys, *also_on]
        if not self.cuts:
            return left.join(right, join_keys, how)
        boundaries_per_key = Counter(boundary[0] for boundary in self.cuts)
        boundary_counts = F.map_from_arrays(
            _large_literal(list(boundaries_per_key), "array<bigint>"),
            _large_literal(list(boundaries_per_key.values()), "array<int>"),
        )
        salt_count = F.when(
            self.is_hot(), boundary_counts[F.xxhash64(*self.keys)] + 1
        ).otherwise(1)
        salted = left.withColumn("_salt", F.pmod(F.hash(*self.order), salt_count))
        replicated = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    told_apart_by: str,
) -> DataFrame:
    """Perform a many-to-one join, salted unless ``right`` is small enough for Spark to broadcast.

    The salt is derived from ``told_apart_by``, a column of ``left`` that varies within a join key.
    """
    if fits_broadcast(right):
        return left.join(right, list(on), how)
    return HotKeySplit.plan(left, on, [F.xxhash64(told_apart_by)]).join(
        left, right, how
    )


def _large_literal(values: Sequence, data_type: str) -> Column:
    """Build a large literal as a single plan node; ``lit`` would add one node per value."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
