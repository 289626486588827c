"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from routeloom.runtime import resolve_output_dir
from routeloom.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, path: str | None = None, **options: int | str) -> DataFrame:
    """Write ``rows`` as a new Parquet table, by default in the shared directory, and read it back.

    Upstream shuffle files are cleaned up as soon as the write finishes, so a long job's peak disk
    usage is that of its largest step rather than the sum of all steps.
    """
    spark = rows.sparkSession
    path = resolve_output_dir(spark, path)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchDirectory:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = resolve_output_dir(spark)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        parent_dir, dir_name = Folder.around(self._spark, self._folder)
        parent_dir.remove(dir_name)

    def table(self, rows: DataFrame, **options: int | str) -> DataFrame:
        """Materialize ``rows`` as a table that is valid until the context exits."""
        return stored(rows, f"{self._folder}/{next(self._numbers)}", **options)
