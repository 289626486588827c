"""Read named Parquet tables from a data directory and write plain Parquet outputs."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom import schemas
from routeloom.runtime import run_concurrently
from routeloom.sources.folders import Folder

TABLE_SCHEMAS = {
    "route_events": schemas.EVENTS,
    "route_imports": schemas.IMPORTS,
    "routes": schemas.ROUTES,
    "routes_aud": schemas.HISTORY,
    "revinfo": schemas.REVISIONS,
    "route_feed": schemas.CAPTURED_FEED,
    "routes_replica": schemas.ROUTES,
}

_MAX_BATCH_BYTES = 2**40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for schema validation."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def hash_file_metadata(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return (
        reader.load(f"{data_dir}/{name}.parquet")
        .agg(F.hex(F.bit_xor(file_hash)))
        .first()[0]
        or "0"
    )


def read_log(
    spark: SparkSession, data_dir: str, name: str = "route_events"
) -> DataFrame:
    """Read a table of JSON messages with enough partitions to parse them on all cores."""
    log_df = read_table(spark, data_dir, name)
    return _ensure_parallelism(log_df, log_df)


def stream_log(
    spark: SparkSession,
    data_dir: str,
    name: str = "route_events",
    *,
    in_order: bool = False,
) -> DataFrame:
    """Stream a table of JSON messages, processing any backlog in bounded micro-batches.

    File order may differ from log order. When ``in_order`` is set, each micro-batch therefore
    includes all unprocessed files, and the consumer splits it by ``seq`` using
    :mod:`routeloom.sources.sequencing`.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if not in_order:
        reader = reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
    # The streaming file source rejects a single-file path but accepts it as a glob pattern.
    stream_df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return _ensure_parallelism(stream_df, read_table(spark, data_dir, name))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. Never overwrites existing data.

    The table is committed atomically, so a failed write is safe to retry.
    """
    parent, name = Folder.around(rows.sparkSession, path)
    # If the path exists, target it directly so that Spark fails before computing anything.
    target = name if parent.holds(name) else f"_staging-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{parent.uri()}/{target}")
    parent.rename(target, name)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write new tables to ``output_dir`` concurrently, using each keyword as the table name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))


def write_split_by_flag(
    rows: DataFrame, flag_col: str, output_dir: str, true_table: str, false_table: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by ``flag_col`` into two new tables in a single pass and read both back."""
    spark = rows.sparkSession
    staging_name = f"_staging-{uuid.uuid4().hex}"
    tagged_df = rows.withColumn(
        "table", F.when(F.col(flag_col), true_table).otherwise(false_table)
    )
    tagged_df.drop(flag_col).write.partitionBy("table").parquet(
        f"{output_dir}/{staging_name}"
    )
    parent = Folder(spark, output_dir)

    def commit_table(name: str) -> DataFrame:
        if not parent.holds(f"{staging_name}/table={name}"):
            return write_table(empty_table(spark, rows.schema), f"{output_dir}/{name}")
        parent.rename(f"{staging_name}/table={name}", name)
        return spark.read.schema(rows.schema).parquet(f"{output_dir}/{name}")

    return commit_table(true_table), commit_table(false_table)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def _ensure_parallelism(log_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition by sequence number if there are too few input splits. Large logs skip this."""
    num_cores = log_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() >= num_cores:
        return log_df
    return log_df.repartition(num_cores, log_df.columns[0])
