"""Tests that Python workers do not block indefinitely on their executor connection."""

import time

import pyarrow as pa
import pytest

from shelfcast.operators import batches


@pytest.mark.parametrize("in_memory", [100, 1 << 20])
def test_output_is_buffered_until_input_is_exhausted(monkeypatch, in_memory):
    monkeypatch.setattr(batches, "_BYTES_IN_MEMORY", in_memory)
    batch = pa.record_batch(
        {"id": [1, None, 3], "parts": [[b"a", b""], None, [b"c" * 500]]}
    )
    input_batches = [batch, batch.slice(1), batch.slice(0, 0)]
    input_iter = iter(input_batches)
    output_iter = batches.buffer_batches(input_iter)
    first_batch = next(output_iter)
    assert list(input_iter) == [] and [first_batch, *output_iter] == input_batches


def test_idle_timeout_fails_stalled_task_and_restores_config(spark):
    def stall_worker(input_batches):
        time.sleep(40)
        yield from input_batches

    timeout_key, kill_key = batches._IDLE_SETTINGS
    spark.conf.set(timeout_key, "2")
    try:
        with batches.worker_idle_timeout(spark), pytest.raises(
            Exception, match="idle timeout|exited unexpectedly"
        ):
            batches.map_batches(
                spark.range(1, numPartitions=1), stall_worker, "id long"
            ).collect()
        assert (spark.conf.get(timeout_key, None), spark.conf.get(kill_key, None)) == (
            "2",
            None,
        )
    finally:
        spark.conf.unset(timeout_key)
