"""Tests for upserts into the durable store and its consistency across loads and failures."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from routeloom.schemas import (
    BIGINT,
    HISTORY,
    IMPORTS,
    REVISIONS,
    ROUTES,
    TEXT,
    build_schema,
)
from routeloom.sources.loads import KeyedTable, LoadTable
from routeloom.sources.tables import write_table
from tests.support import NOON, to_multiset, make_df, make_route_row

PROPOSAL_SCHEMA = build_schema(ROUTES, cause=BIGINT)
KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=BIGINT)


def make_proposal(cause, route_id="a", **columns) -> dict:
    timestamp = NOON + timedelta(seconds=cause)
    row = make_route_row(
        route_id,
        created_at=timestamp,
        updated_at=timestamp,
        updated_by="system",
        **columns,
    )
    return dict.fromkeys(ROUTES.names) | row | {"cause": cause}


ROWS = st.fixed_dictionaries(
    {
        "route_id": st.sampled_from("aaabcd"),
        "airline": st.sampled_from(["", None]),
        "code_share": st.sampled_from(["", None]),
        "stops": st.integers(0, 1),
    }
)


def test_failed_write_exposes_no_partial_data(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.write("1", make_df(spark, [{"key": "a", "value": 1}], KEY_VALUE_SCHEMA))
    value = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("lost")))
    with pytest.raises(SparkRuntimeException):
        table.write(
            "2", spark.range(8).select(F.lit("b").alias("key"), value.alias("value"))
        )
    assert table.loads() == ["1"]
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 1


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_updates=2)
    expected_states = [{}]
    for load_id, keys in enumerate(["abc", "a", "", "ad", "b", "b"]):
        rows = [{"key": key, "value": load_id} for key in keys]
        table.write(str(load_id), make_df(spark, rows, KEY_VALUE_SCHEMA))
        expected_states.append(expected_states[-1] | dict.fromkeys(keys, load_id))
    assert table.snapshots.loads() == ["2", "4"]
    lookup_keys_df = make_df(spark, [{"key": key} for key in "aadz"], KEY_VALUE_SCHEMA)
    for load_id, state in enumerate(expected_states):
        assert sorted(table.read(before=str(load_id)).collect()) == sorted(
            state.items()
        )
        matched_rows = table.lookup(lookup_keys_df, before=str(load_id)).collect()
        assert sorted(matched_rows) == [
            (key, state[key]) for key in "ad" if key in state
        ]


@pytest.mark.usefixtures("as_if_huge")
def test_bucketed_snapshot_is_not_shuffled_on_join(spark, tmp_path, capsys):
    def make_key_value_df(num_rows, value):
        return make_df(
            spark,
            [{"key": f"k{key}", "value": value} for key in range(num_rows)],
            KEY_VALUE_SCHEMA,
        )

    table = KeyedTable(
        spark, str(tmp_path / "it's 100% odd"), KEY_VALUE_SCHEMA, ["key"], max_updates=2
    )
    table.snapshots.write("0", make_key_value_df(0, 0))
    table.write("1", make_key_value_df(100, 1))
    table.write("2", make_key_value_df(50, 2))
    matched_df = table.lookup(make_key_value_df(70, 3), before="3")
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Bucketed: true" in plan
    assert to_multiset(matched_df.select("value")) == {(2,): 50, (1,): 20}

    table.write("3", make_key_value_df(10, 3))
    assert to_multiset(table.read().select("value")) == {(3,): 10, (2,): 40, (1,): 50}
    assert not spark.catalog.listTables()


def test_small_loads_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    def make_key_value_df(start, end, value):
        key = F.sha1(F.col("id").cast("string")).alias("key")
        return spark.range(start, end, 1, 1).select(
            key, F.lit(value).cast("long").alias("value")
        )

    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_updates=8)
    table.snapshots.write("00", make_key_value_df(0, 50_000, 0))
    for load_id in range(1, 36):
        table.write(
            f"{load_id:02d}",
            make_key_value_df(load_id, 3000 if load_id == 1 else load_id + 2, load_id),
        )
    assert table.snapshots.loads() == ["00"]
    assert table.merged.loads() == ["08~01", "16~09", "24~09", "32~09"]
    assert table.superseded_folders() == [
        f"{tmp_path}/merged/load={n}~09" for n in (16, 24)
    ]
    for last_load_id in (20, 35):
        matched_df = table.lookup(
            make_key_value_df(0, last_load_id + 3, 0), before=str(last_load_id + 1)
        )
        assert sorted(row.value for row in matched_df.collect()) == sorted(
            [*range(last_load_id + 1), last_load_id, 1]
        )

    for load_id in range(36, 41):
        table.write(str(load_id), make_key_value_df(0, 5000, load_id))
    assert table.snapshots.loads() == ["00", "40"]
    assert to_multiset(table.read().select("value")) == {(40,): 5000, (0,): 45_000}


def test_failed_write_can_be_retried(spark, tmp_path):
    with pytest.raises(SparkRuntimeException):
        write_table(
            spark.range(3).where(F.raise_error(F.lit("lost")).isNull()), f"{tmp_path}/t"
        )
    assert write_table(spark.range(3), f"{tmp_path}/t").count() == 3


def test_existing_outputs_are_never_overwritten(spark, tmp_path):
    written_df = write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), str(tmp_path / "table"))
    assert written_df.count() == 3
