"""Spark runtime helpers for sessions, shared storage, checkpointing, caching and concurrency."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")


def session_builder(app_name: str = "routeloom") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Routes never expire, so streaming state must be stored off-heap.
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE_STORE)
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        # Reduce the cost of rebuilding and recompiling the same plans in every micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )


def get_settings_group(spark: SparkSession, group: str) -> dict[str, str]:
    """Return the session's ``spark.routeloom.<group>.*`` settings with the prefix removed."""
    prefix = f"spark.routeloom.{group}."
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share one JVM."""
    return _SINGLE_PROCESS_MASTER.fullmatch(spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only in local mode does a temporary folder stand in for a missing setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="routeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/routeloom-{uuid.uuid4().hex}"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` in bytes from plan statistics, without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast threshold."""
    return estimate_size_bytes(rows) <= broadcast_limit(rows.sparkSession)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. All finish before the first error is raised."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
