"""Process events in ``seq`` order, in loads of bounded size.

Event order is defined only by ``seq``, but files can arrive out of order and backlogs can be
arbitrarily large. Each batch is therefore split into consecutive ``seq`` ranges that are applied
sequentially. A high-water mark per source prevents older events from overwriting newer ones.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import count, pairwise
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.runtime import cached, estimate_size_bytes
from routeloom.sources.folders import Folder

MAX_LOAD_EVENTS_SETTING = "spark.routeloom.maxLoadEvents"
LATE = "late"

_MAX_LOAD_EVENTS = 200_000_000
_MIN_BYTES_PER_EVENT = 16


class LateEventsError(RuntimeError):
    """Raised when a log contains new events at or below the high-water mark."""


@dataclass(frozen=True)
class SourceProgress:
    """A source's high-water mark (the highest ``seq`` consumed) and total consumed event count."""

    last_seq: int | None = None
    events: int = 0

    def covers(self) -> Column:
        """Return a predicate matching events at or below the high-water mark."""
        return F.lit(False) if self.last_seq is None else F.col("seq") <= self.last_seq


@dataclass(frozen=True)
class BatchSplits:
    """A plan for splitting one batch into loads.

    Attributes:
        before: Source progress before the batch.
        steps: Source progress after each load of the batch.
        covered: Number of events in the batch at or below the high-water mark of ``before``.
    """

    before: SourceProgress
    steps: tuple[SourceProgress, ...]
    covered: int

    @classmethod
    def plan(
        cls, events_df: DataFrame, before: SourceProgress, min_loads: int = 1
    ) -> Self:
        """Split the events after ``before`` into at least ``min_loads`` loads, if enough exist."""
        is_processed = before.covers()
        count_exprs = map(
            F.count_if, (is_processed, ~is_processed, F.col("seq").isNull())
        )
        processed_count, new_count, null_seq_count, max_seq = events_df.agg(
            *count_exprs, F.max("seq")
        ).first()
        if null_seq_count:
            raise ValueError(
                f"{null_seq_count} events have no seq, and so no place in the order"
            )
        if not new_count:
            return cls(before, (), processed_count)
        num_loads = max(
            ceil(new_count / get_max_load_events(events_df.sparkSession)), min_loads
        )
        ranges = (
            _compute_range_sizes(events_df.where(~is_processed), num_loads)
            if num_loads > 1
            else [(max_seq, new_count)]
        )
        steps = [before]
        for last_seq, event_count in ranges:
            steps.append(SourceProgress(last_seq, steps[-1].events + event_count))
        return cls(before, tuple(steps[1:]), processed_count)

    @property
    def after(self) -> SourceProgress:
        """Source progress after the entire batch is applied."""
        return self.steps[-1] if self.steps else self.before

    def loads(self, events_df: DataFrame) -> Iterator[tuple[SourceProgress, DataFrame]]:
        """Yield the resulting progress and the events of each load, in order."""
        for start, end in pairwise([self.before, *self.steps]):
            yield end, events_df.where(~start.covers() & end.covers())

    def require_none_late(self) -> Self:
        """Raise if there are late events. Only valid when the batch is a full re-read of a log."""
        if self.covered > self.before.events:
            raise LateEventsError(
                f"{self.covered - self.before.events} events have joined the log at or below seq "
                f"{self.before.last_seq}, which is already applied; remove or renumber them"
            )
        return self


class BatchSplitLog:
    """Persists the splits of one source by batch ID, so that retries reuse the same splits.

    Processing starts after ``origin``. Each batch is split into at least ``min_loads`` loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_loads: int = 1,
        origin: SourceProgress = SourceProgress(),
    ) -> None:
        self._path = path
        self._folder = Folder(spark, path)
        self._min_loads, self._origin = min_loads, origin

    def runs(self) -> int:
        """Return the number of full-log runs that found new events."""
        return next(
            batch_id for batch_id in count() if not self._folder.holds(str(batch_id))
        )

    def progress_before(self, batch_id: int) -> SourceProgress:
        """Return the source progress at the start of the given batch."""
        previous_splits = self._recorded(batch_id - 1)
        return previous_splits.after if previous_splits else self._origin

    def cuts_of(self, batch_id: int, events_df: DataFrame) -> BatchSplits:
        """Return a micro-batch's splits, planning and saving them on the first attempt."""
        return self._recorded(batch_id) or self._record(
            batch_id, self._plan(batch_id, events_df)
        )

    def unfinished(
        self, splits: BatchSplits, events_df: DataFrame
    ) -> Iterator[tuple[SourceProgress, DataFrame]]:
        """Yield the loads of a batch, skipping those marked done by a previous attempt."""
        for progress, load_df in splits.loads(events_df):
            if not self._folder.holds(marker := f"done-{progress.events}"):
                yield progress, load_df
                if progress != splits.after:
                    self._folder.mark(marker)

    def loads_of_log(
        self, log_df: DataFrame
    ) -> Iterator[tuple[SourceProgress, DataFrame]]:
        """Yield the previous run's possibly unfinished loads, then loads for any new events."""
        batch_id = self.runs()
        if batch_id:
            yield from self.unfinished(self._recorded(batch_id - 1), log_df)
        splits = self._plan(batch_id, log_df).require_none_late()
        if len(splits.steps) > self._min_loads:
            with self._staged(log_df.where(~splits.before.covers())) as staged_df:
                yield from self.unfinished(self._record(batch_id, splits), staged_df)
        elif splits.steps:
            yield from self.unfinished(self._record(batch_id, splits), log_df)

    @contextmanager
    def holding(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Cache ``batch_df`` to avoid recomputation, or stage it if it may exceed one load."""
        max_bytes = get_max_load_events(batch_df.sparkSession) * _MIN_BYTES_PER_EVENT
        with (
            cached(batch_df)
            if estimate_size_bytes(batch_df) <= max_bytes
            else self._staged(batch_df)
        ) as persisted_df:
            yield persisted_df

    @contextmanager
    def _staged(self, events_df: DataFrame) -> Iterator[DataFrame]:
        """Yield a temporary Parquet copy, with files sorted by ``seq`` so loads can skip pages."""
        staging_name = f"_backlog-{uuid.uuid4().hex}"
        path = f"{self._path}/{staging_name}/events"
        try:
            events_df.sortWithinPartitions("seq").write.parquet(path)
            yield events_df.sparkSession.read.schema(events_df.schema).parquet(path)
        finally:
            self._folder.remove(staging_name)

    def _plan(self, batch_id: int, events_df: DataFrame) -> BatchSplits:
        return BatchSplits.plan(
            events_df, self.progress_before(batch_id), self._min_loads
        )

    def _record(self, batch_id: int, splits: BatchSplits) -> BatchSplits:
        self._folder.write_text(str(batch_id), json.dumps(asdict(splits)))
        return splits

    def _recorded(self, batch_id: int) -> BatchSplits | None:
        text = self._folder.read_text(str(batch_id))
        if text is None:
            return None
        entry = json.loads(text)
        steps = tuple(SourceProgress(**step) for step in entry["steps"])
        return BatchSplits(SourceProgress(**entry["before"]), steps, entry["covered"])


def get_max_load_events(spark: SparkSession) -> int:
    """Return the approximate event limit per load, which bounds cache and shuffle size."""
    return int(spark.conf.get(MAX_LOAD_EVENTS_SETTING, str(_MAX_LOAD_EVENTS)))


def _compute_range_sizes(
    events_df: DataFrame, num_ranges: int
) -> list[tuple[int, int]]:
    """Split events into roughly equal ranges and return sorted ``(last_seq, count)`` pairs."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = events_df.agg(
        F.percentile_approx("seq", quantiles, 100 * num_ranges)
    ).first()[0]
    range_index = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("seq")))
    ranges_df = events_df.groupBy(range_index.alias("passed")).agg(
        F.max("seq"), F.count("*")
    )
    return sorted(map(tuple, ranges_df.drop("passed").collect()))
