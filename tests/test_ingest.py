"""Tests for the ingest service, from raw events to all sinks. Invalid payloads are synthetic."""

import json
from datetime import time

import pytest
from routeloom.schemas import EVENTS, IMPORTS
from routeloom.sources import broker
from tests.support import (
    settings,
)


class FailingSink:
    def write(self, load_id, df):
        raise ConnectionError("the sink is down")


def test_kafka_defaults_are_durable_and_repr_hides_credentials():
    # The password is a dummy value.
    sink = broker.topic_sink(
        "host:9092", **{"kafka.sasl.jaas.config": "password=not-a-secret"}
    )
    assert sink.options["kafka.acks"] == "all"
    assert "not-a-secret" not in repr(sink)
    assert broker.topic_source("host:9092").options["startingOffsets"] == "earliest"
    assert "maxOffsetsPerTrigger" in broker.topic_source("host:9092").options
