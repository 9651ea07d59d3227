"""Broadcast instances of this package's classes to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledByValue:
    """Unpickles as the wrapped value. Spark broadcasts use standard pickle, which stores classes only by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value`. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
