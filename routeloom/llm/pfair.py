"""Compute one period of an earliest-deadline-first Pfair schedule, partitioned by slot range.

Streams with equal shares have identical release times and deadlines. They have consecutive ids and
are represented as a group, by first stream id and group size. A period of ``P`` slots has at most
``sqrt(2 P)`` distinct shares, regardless of the number of streams.

A range can be scheduled independently given the blocks still pending at its start. No slot is
idle, so the *backlog* after ``t`` slots is the number of blocks released so far minus ``t``,
regardless of which were scheduled. Among blocks released up to a given slot, the number still
pending cannot exceed the minimum backlog since that slot, and the pending ones are those with the
lowest priority. The first pass therefore computes these minimum backlogs, and the second schedules
each range. The result is identical to a sequential run from slot 0.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MAX_RANGE_SLOTS = 2**18


def build_period_schedule(
    spark: SparkSession, shares: Mapping[int, int], group_sizes: Mapping[int, int]
) -> DataFrame:
    """Return one row per slot in a period: ``phase`` (slot), ``stream``, and ``turn`` (block).

    The ``group_sizes[i]`` consecutive streams starting at id ``i`` each have share ``shares[i]``.
    """
    period = compute_period(shares, group_sizes)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_size = min(period // num_partitions + 1, _MAX_RANGE_SLOTS)

    def compute_range_backlogs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["start"].to_pylist():
                min_backlogs = compute_min_backlogs(
                    shares, group_sizes, range(start - range_size, start)
                )
                if rows := [(start, *entry) for entry in min_backlogs]:
                    yield _to_record_batch(rows, "start", "first", "block", "backlog")

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, backlogs in zip(batch["start"].to_pylist(), batch["backlogs"]):
                slots = range(start, min(start + range_size, period))
                assignments = earliest_deadline_first(
                    shares, group_sizes, slots, dict(backlogs.as_py() or ())
                )
                rows = [
                    (slot, *assignment) for slot, assignment in zip(slots, assignments)
                ]
                yield _to_record_batch(rows, "phase", "stream", "turn")

    starts_df = spark.range(0, period, range_size, num_partitions).toDF("start")
    min_since_release = F.min("backlog").over(
        Window.partitionBy("first", "block").orderBy("start")
    )
    backlogs_df = (
        starts_df.where("start > 0")
        .mapInArrow(
            compute_range_backlogs, "start long, first long, block long, backlog long"
        )
        .select("start", F.struct("first", min_since_release).alias("entry"))
        .groupBy("start")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("backlogs"))
    )
    ranges_df = starts_df.join(backlogs_df, "start", "left").repartition(
        num_partitions, "start"
    )
    return ranges_df.mapInArrow(schedule_ranges, "phase long, stream long, turn long")


def compute_period(shares: Mapping[int, int], group_sizes: Mapping[int, int]) -> int:
    """Return the number of slots after which the schedule repeats."""
    return sum(
        share * group_sizes[first_stream] for first_stream, share in shares.items()
    )


def compute_min_backlogs(
    shares: Mapping[int, int], group_sizes: Mapping[int, int], slots: range
) -> Iterator[tuple[int, int, int]]:
    """Yield the minimum backlog for each block released but not yet due at the end of ``slots``.

    Each tuple is (first stream id, block index, minimum backlog in ``slots`` since its release).
    """
    period = compute_period(shares, group_sizes)
    initial_backlog = -slots.start
    deltas = [-1] * len(slots)
    for first_stream, share in shares.items():
        blocks = range(
            -(-slots.start * share // period), -(-slots.stop * share // period)
        )
        initial_backlog += blocks.start * group_sizes[first_stream]
        for block in blocks:
            deltas[block * period // share - slots.start] += group_sizes[first_stream]
    suffix_mins = list(accumulate(list(accumulate(deltas))[::-1], min))[::-1]
    for first_stream, share in shares.items():
        block, remainder = divmod(slots.stop * share, period)
        if remainder:
            yield first_stream, block, initial_backlog + suffix_mins[
                max(block * period // share - slots.start, 0)
            ]


def earliest_deadline_first(
    shares: Mapping[int, int],
    group_sizes: Mapping[int, int] | None = None,
    slots: range | None = None,
    backlogs: Mapping[int, int] | None = None,
) -> list[tuple[int, int]]:
    """Return the (stream id, block index) assigned to each slot.

    Deadline ties are broken by ascending stream id.

    Args:
        shares: Per-stream share of each group, keyed by the group's first stream id.
        group_sizes: Number of consecutive streams in each group. Defaults to one.
        slots: The slots to schedule. Defaults to one full period.
        backlogs: If ``slots`` starts mid-period, the minimum backlog since the release of each
            block that is not yet due at that point. Uses the same keys as ``shares``.
    """
    group_sizes = group_sizes or dict.fromkeys(shares, 1)
    period = compute_period(shares, group_sizes)
    slots = range(period) if slots is None else slots
    release_queue = []
    ready_queue = []
    assignments = []
    num_pending = 0

    def enqueue_block(first_stream: int, block: int) -> None:
        heapq.heappush(
            release_queue, (block * period // shares[first_stream], first_stream, block)
        )

    def release_next() -> int:
        _, first_stream, block = heapq.heappop(release_queue)
        deadline = -(-(block + 1) * period // shares[first_stream])
        heapq.heappush(ready_queue, (deadline, first_stream, block, first_stream))
        return first_stream

    def dispatch(max_blocks: int) -> int:
        deadline, stream, block, first_stream = heapq.heappop(ready_queue)
        remaining = first_stream + group_sizes[first_stream] - stream
        if max_blocks < remaining:
            heapq.heappush(
                ready_queue, (deadline, stream + max_blocks, block, first_stream)
            )
        else:
            enqueue_block(first_stream, block + 1)
        return min(max_blocks, remaining)

    for first_stream, share in shares.items():
        enqueue_block(first_stream, slots.start * share // period)
    while release_queue and release_queue[0][0] < slots.start:
        first_stream = release_next()
        num_pending += group_sizes[first_stream]
        while num_pending > backlogs[first_stream]:
            num_pending -= dispatch(num_pending - backlogs[first_stream])
    for slot in slots:
        while release_queue and release_queue[0][0] <= slot:
            release_next()
        assignments.append(ready_queue[0][1:3])
        dispatch(1)
    return assignments


def _to_record_batch(rows: list[tuple[int, ...]], *names: str) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, pa.int64()) for column in zip(*rows)], list(names)
    )
