"""Broadcast this package's objects to executors that don't have the package installed."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class CachedBroadcast[T]:
    """A broadcast value of bounded size, serialized with its class and deserialized once per Python worker."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = pickle.loads(cache.pop("pickled"))
        return cache["loaded"]
