"""Broadcast a model of bounded size to the executors."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def broadcast(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast ``model`` with its class definition and return a loader for tasks to call."""
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast_var.value)
