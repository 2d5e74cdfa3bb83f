"""Helpers for mapping Python functions over Arrow batches when both input and output are large."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import with_defaults

Batches = Iterable[pa.RecordBatch]

_BYTES_IN_MEMORY = 32 << 20
_IDLE_SETTINGS = {
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "120",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like ``mapInArrow``, but buffer each task's output until ``func`` has consumed its input.

    Input and output share one socket between the executor and its Python worker. A worker that writes a lot of output
    while input is still pending can fill the socket buffers in both directions and deadlock.
    """
    return df.mapInArrow(lambda batches: buffer_batches(func(batches)), schema)


def buffer_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding them, spilling to a temporary file above the memory limit."""
    with tempfile.SpooledTemporaryFile(_BYTES_IN_MEMORY) as buffer:
        batch_metadata = [
            (buffer.write(batch.serialize()), batch.schema) for batch in batches
        ]
        buffer.seek(0)
        for size, schema in batch_metadata:
            yield pa.ipc.read_record_batch(pa.py_buffer(buffer.read(size)), schema)


def worker_idle_timeout(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable the Python worker idle timeout, so that stalled tasks fail and Spark retries them.

    Use only for steps with bounded work per batch. Settings already configured on the session are not overridden.
    """
    return with_defaults(spark, _IDLE_SETTINGS)
