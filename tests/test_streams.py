"""Tests that streams match batch results across micro-batch boundaries, restarts and replays."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from routeloom.plans import get_jobs
from routeloom.sources.broker import TopicFeedSink
from routeloom.sources.endpoint import event_file_source
from routeloom.streaming.relay import land_events
from tests.support import (
    add_rows,
    collect_rows,
    read_table_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends input rows and reruns a job with the same output directory."""

    def append_and_run(job_name, **tables):
        data_dir = add_rows(tmp_path / "data", **tables)
        return get_jobs()[job_name](
            spark, data_dir, output_dir=str(tmp_path / "output")
        )

    return append_and_run


def test_landing_ingests_each_file_once_and_preserves_values(spark, odd_dir, tmp_path):
    events = sorted(
        read_table_rows(odd_dir, "route_events"), key=lambda event: event["seq"]
    )
    input_dir = tmp_path / "incoming"
    table_dir = tmp_path / "landed"
    input_dir.mkdir()
    for name, batch in (("early", events[:400]), ("late", events[400:]), ("empty", [])):
        lines = (
            json.dumps(event, default=lambda dt: dt.isoformat()) for event in batch
        )
        (input_dir / f"{name}.json").write_text("\n".join(lines))
        source = event_file_source(str(input_dir), "json")
        landed_df = land_events(
            spark, source, str(table_dir), str(tmp_path / "checkpoint")
        )
    expected = [
        event | {"arrival_date": event["arrived_at"].date()} for event in events
    ]
    assert collect_rows(landed_df, "seq") == expected
    assert (table_dir / "arrival_date=2025-03-09").is_dir()


def test_landing_fails_on_malformed_record(spark, tmp_path):
    # The truncated JSON line is synthetic.
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "events.json").write_text('{"seq": 1, "msg_val')
    source = event_file_source(str(tmp_path / "incoming"), "json")
    with pytest.raises(StreamingQueryException, match="events.json"):
        land_events(
            spark, source, str(tmp_path / "landed"), str(tmp_path / "checkpoint")
        )
