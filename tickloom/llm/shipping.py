"""Broadcast bounded-size models and indexes to executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class definition, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
