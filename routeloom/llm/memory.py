"""Helpers for releasing a task's freed memory to the operating system.

Spark reuses Python workers across jobs. Within a worker, the Arrow and C library allocators each
retain freed memory, and neither can reuse the other's. Without an explicit release, a worker grows
to the sum of their peaks and holds that memory during all later work on its executor.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

ArrowTask = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_freed_memory() -> None:
    """Release unused pages held by Arrow and by the C allocator, which NumPy and tokenizers use."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(task: ArrowTask) -> ArrowTask:
    """Wrap a ``mapInArrow`` function to release freed memory before and after it runs."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        yield from task(batches)
        release_freed_memory()

    return wrapper
