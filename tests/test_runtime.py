"""Tests for intermediate output locations and independence from executor-local state."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from routeloom import runtime
from routeloom.operators.intake import build_route_records
from routeloom.schemas import EVENTS
from tests.support import make_event_rows, make_df, make_payload


def mock_session_without_shared_dir(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = runtime.truncate_lineage(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 5
    assert Path(runtime.resolve_output_dir(spark)).parent == checkpoint_dir
    assert runtime.resolve_output_dir(spark) != runtime.resolve_output_dir(spark)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_session_without_shared_dir(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = mock_session_without_shared_dir("local[2]")
    shared_dir = runtime.get_shared_dir(spark)
    assert Path(shared_dir).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_route_ids_are_locale_independent(spark):
    events_df = make_df(spark, make_event_rows(make_payload(source="zürich")), EVENTS)
    expected = build_route_records(events_df).first()["id"]
    java_locale = spark._jvm.java.util.Locale
    original_locale = java_locale.getDefault()
    java_locale.setDefault(java_locale.forLanguageTag("tr-TR"))
    try:
        assert build_route_records(events_df).first()["id"] == expected
    finally:
        java_locale.setDefault(original_locale)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
