"""Parquet directories bucketed by key, so that joins on that key avoid shuffling them.

Spark only tracks bucketing in its catalog. Each directory therefore stores its bucket count in a
marker file and is registered as an external table only while it is being written or opened.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routeloom.runtime import estimate_size_bytes
from routeloom.schemas import TEXT, build_schema
from routeloom.sources.folders import Folder

MIN_BUCKETED_BYTES_SETTING = "spark.routeloom.minBucketedBytes"

_MIN_BUCKETED_BYTES = 2**30
_BUCKET_MARKER_PREFIX = "_buckets-"
_CATALOG_CHECKED_SETTING = "spark.routeloom.internal.catalogChecked"


def require_catalog(spark: SparkSession, path: str) -> None:
    """Fail fast if the catalog cannot register a table at ``path``, before bucketing is needed."""
    if spark.conf.get(_CATALOG_CHECKED_SETTING, None) is None:
        _open_bucketed(
            Folder(spark, path), spark, build_schema(id=TEXT), ["id"], buckets=1
        )
        spark.conf.set(_CATALOG_CHECKED_SETTING, "true")


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a new directory with one bucket per shuffle partition. Small data is not bucketed."""
    spark = df.sparkSession
    min_bytes = int(
        spark.conf.get(MIN_BUCKETED_BYTES_SETTING, str(_MIN_BUCKETED_BYTES))
    )
    if estimate_size_bytes(df) < min_bytes:
        df.write.parquet(path)
        return
    folder = Folder(spark, path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder.uri())
    folder.mark(f"{_BUCKET_MARKER_PREFIX}{buckets}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read a directory written by :func:`write_bucketed`."""
    folder = Folder(spark, path)
    marker = next(
        (name for name in folder.names() if name.startswith(_BUCKET_MARKER_PREFIX)),
        None,
    )
    if marker is None:
        return spark.read.schema(schema).parquet(path)
    return _open_bucketed(
        folder, spark, schema, keys, int(marker.removeprefix(_BUCKET_MARKER_PREFIX))
    )


def _open_bucketed(
    folder: Folder,
    spark: SparkSession,
    schema: StructType,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION '{location}' "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"routeloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
