"""Handing fitted models to the executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def shared(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """A function that returns ``model`` inside tasks.

    The model is broadcast once and unpacked once a task. Meant for models of a fixed size, never
    for data that grows with the input.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    unpacked: list[Model] = []

    def get() -> Model:
        if not unpacked:
            unpacked.append(pickle.loads(packed.value))
        return unpacked[0]

    return get
