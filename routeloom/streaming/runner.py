"""Starting streaming queries.

Every service takes an optional ``interval``. With one, it runs until stopped and starts a batch
that often. Without, it works off what the source holds and then ends.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routeloom.schemas import EVENTS
from routeloom.sources.loads import KeyedTable, LoadTable
from routeloom.sources.sequencing import BatchSplitLog


def start(
    writer: DataStreamWriter, checkpoint: str, interval: timedelta | None
) -> StreamingQuery:
    """Start ``writer`` where its ``checkpoint`` left off."""
    writer = writer.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True).start()
    millis = interval // timedelta(milliseconds=1)
    return writer.trigger(processingTime=f"{millis} milliseconds").start()


def start_loading(
    stream: DataFrame,
    write: Callable[[str, DataFrame], None],
    folder: str,
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Hand each batch to ``write`` as a load that is labelled with the number of the batch.

    The numbers mean something only together with the checkpoint, so that is kept in the ``folder``
    of the tables being written.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch, batch_id: write(f"{batch_id:010d}", batch)
    )
    return start(writer, f"{folder}/checkpoint", interval)


def start_ordered_loading(
    events: DataFrame,
    write: Callable[[str, DataFrame], None],
    folder: str,
    interval: timedelta | None,
    min_loads: int = 1,
) -> StreamingQuery:
    """Hand raw events to ``write`` in ``seq`` order, each batch as one or more bounded loads.

    An event that comes after a later one was applied goes to the table ``late_events`` instead.
    """
    ledger = BatchSplitLog(
        events.sparkSession, f"{folder}/checkpoint/ranges", min_loads
    )
    late = LoadTable(events.sparkSession, f"{folder}/late_events", EVENTS)

    def write_batch(label: str, batch: DataFrame) -> None:
        with ledger.holding(batch) as held:
            cuts = ledger.cuts_of(int(label), held)
            for progress, part in ledger.unfinished(cuts, held):
                write(f"{progress.events:019d}", part)
            if cuts.covered:
                late.write(label, held.where(cuts.before.covers()))

    return start_loading(events, write_batch, folder, interval)


def start_upserting(
    aggregate: DataFrame, table: KeyedTable, folder: str, interval: timedelta | None
) -> StreamingQuery:
    """Keep ``table`` equal to a streaming ``aggregate`` by writing the groups a batch touches."""

    def write(load: str, updates: DataFrame) -> None:
        if table.has(load):
            # The rows were written before a failure, but the state is saved only if they are read.
            updates.write.format("noop").mode("append").save()
        else:
            table.write(load, updates)

    table.begin_writing()
    return start_loading(aggregate, write, folder, interval, output_mode="update")
