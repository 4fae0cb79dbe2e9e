"""Helpers to limit executor off-heap memory held by Arrow buffers and idle Python workers."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 2**21

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES` for jobs run in this context.

    Each batch is copied several times in transit, and both the JVM and the Python worker retain
    the buffers allocated for their largest batch.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def release_unused() -> None:
    """Return freed Arrow and NumPy memory to the OS. Call within a task, as workers are reused."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
