"""Send models, indexes and rows to executor Python workers, which do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pagetrail.session import bind_to_session, clone_session

BATCH_BYTES = 4 * 2**20


def with_arrow_batch_bytes(df: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Bind ``df`` to a cloned session that limits Arrow batches for Python workers to about ``batch_bytes``.

    Each batch is held both in JVM off-heap memory and in the worker, and Spark's default limit is much larger.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    return bind_to_session(clone_session(df.sparkSession, settings), df)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle and unpickles as the value itself.

    Broadcasts use plain pickle, which would store only a reference to the value's class.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
