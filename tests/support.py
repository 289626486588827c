"""Helpers for building small tables and comparing results."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeloom.operators.skew import MIN_HOT_ROWS_SETTING
from routeloom.plans import load_sql_statements
from routeloom.sources.buckets import MIN_BUCKETED_BYTES_SETTING
from routeloom.sources.tables import TABLE_SCHEMAS

NOON = datetime(2024, 6, 1, 12)
# Forces small test tables through the code paths intended for large ones.
LARGE_SCALE_CONF = {
    MIN_HOT_ROWS_SETTING: "8",
    MIN_BUCKETED_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_payload(airline="BA", source="LHR", destination="JFK", **overrides) -> str:
    """Build a valid JSON payload; ``overrides`` add or replace fields by their JSON name."""
    route = {
        "airline": airline,
        "sourceAirport": source,
        "destinationAirport": destination,
    }
    return json.dumps(
        {**route, "codeShare": "Y", "stops": 0, "equipment": "738", **overrides}
    )


def make_event_rows(*payloads: str | None, first_seq: int = 1) -> list[dict]:
    """Build one event row per payload, in order, all arriving at :data:`NOON`."""
    return [
        {"seq": seq, "msg_key": f"K{seq}", "msg_value": payload, "arrived_at": NOON}
        for seq, payload in enumerate(payloads, first_seq)
    ]


def make_route_row(route_id: str, **columns) -> dict:
    """Build a routes row with defaults for the required columns."""
    defaults = {"stops": 0, "created_at": NOON, "updated_at": NOON, "version": 0}
    return {"id": route_id, **defaults, **columns}


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling omitted columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def add_file(table_dir: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    """Atomically add a Parquet file to ``table_dir`` so streams never read a partial file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
        table_dir / f".{name}",
    )
    (table_dir / f".{name}").rename(table_dir / name)


def add_rows(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append rows to the named tables in ``data_dir``; create other missing tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            add_file(table_dir, tables.get(name, []), schema)
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect a small DataFrame as a list of dicts sorted by ``sort_cols``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL query in DuckDB."""
    return run_sql(data_dir, load_sql_statements()[job_name])


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete a stream's latest commit file to simulate a crash just before the batch commit."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
