"""Read corpus tables from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.runtime import estimate_size_bytes
from routeloom.sources.tables import read_with_inferred_schema

_MIN_TASK_BYTES = 2**20
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if there are too few input splits to use the cores."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    size_bytes = estimate_size_bytes(docs)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if 2 * (size_bytes // _MIN_SPLIT_BYTES + 1) > num_partitions:
        return docs
    # Sort so that row order is deterministic across task retries.
    return docs.repartition(num_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check that the ``doc_id`` string's CRC-32 mod ``num_folds`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
