"""Broadcast a model or tokenizer to the executors."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class BroadcastObject(Generic[Value]):
    """Broadcast wrapper that serialises a fixed-size object and its class with cloudpickle.

    Each Python worker deserialises the object once and reuses it, including any cached state,
    across tasks.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._slot = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Value:
        cache = self._slot.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache["packed"])
        return cache["unpacked"]
