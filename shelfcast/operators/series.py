"""Apply vectorized functions to each product's daily time series."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.series import SeriesBatch
from shelfcast.operators.batches import map_batches
from shelfcast.operators.partitions import repartition_by_product, estimate_task_count

# Rows a task buffers before grouping series by length, and rows per function call (sized to fit the CPU cache).
_MAX_BUFFERED_ROWS = 200_000
_ROWS_PER_CALL = 8192


def partition_and_sort_series(
    daily_sales: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Repartition daily sales by product and sort each partition by product and date."""
    return repartition_by_product(daily_sales, n_partitions).sortWithinPartitions(
        "product_id", "date"
    )


def map_series(
    daily_sales: DataFrame,
    func: Callable[[SeriesBatch], Mapping[str, Any]],
    schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply ``func``, which returns the output columns, to batches of complete series of at least ``min_rows`` rows.

    Rows are partitioned by product, sorted and streamed through each task. Each call processes many
    series of similar length, which avoids the per-group overhead of ``applyInPandas``.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for complete_series in _iter_complete_series(batches):
            for series in _batch_by_length(complete_series, min_rows):
                yield pa.RecordBatch.from_pydict(dict(func(series)))

    sorted_df = partition_and_sort_series(daily_sales, estimate_task_count(daily_sales))
    input_df = sorted_df.select(
        "product_id", F.unix_date("date").alias("day"), F.col("sales").cast("bigint")
    )
    return map_batches(input_df, process_partition, schema)


def as_dates(epoch_days: np.ndarray) -> pa.Array:
    """Convert days since the Unix epoch to an Arrow date array."""
    return pa.array(epoch_days.astype(np.int32), pa.date32())


def _iter_complete_series(batches: Iterable[pa.RecordBatch]) -> Iterator[SeriesBatch]:
    """Rebatch sorted rows on series boundaries, carrying the last, possibly incomplete series into the next batch."""
    buffer: list[pa.RecordBatch] = []
    rows_since_flush = 0
    for batch in batches:
        buffer.append(batch)
        rows_since_flush += batch.num_rows
        if rows_since_flush >= _MAX_BUFFERED_ROWS:
            table = pa.Table.from_batches(buffer)
            series = _to_series_batch(table)
            yield series.take(np.arange(len(series.lengths) - 1))
            buffer, rows_since_flush = table.slice(series.starts[-1]).to_batches(), 0
    if any(batch.num_rows for batch in buffer):
        yield _to_series_batch(pa.Table.from_batches(buffer))


def _to_series_batch(table: pa.Table) -> SeriesBatch:
    runs = pc.run_end_encode(table["product_id"].combine_chunks())
    lengths = np.diff(runs.run_ends.to_numpy().astype(np.int64), prepend=0)
    return SeriesBatch(
        runs.values, lengths, table["day"].to_numpy(), table["sales"].to_numpy()
    )


def _batch_by_length(series: SeriesBatch, min_rows: int) -> Iterator[SeriesBatch]:
    sorted_indices = np.argsort(series.lengths, kind="stable")
    sorted_indices = sorted_indices[series.lengths[sorted_indices] >= min_rows]
    if len(sorted_indices):
        batch_ids = series.lengths[sorted_indices].cumsum() // _ROWS_PER_CALL
        for product_indices in np.split(
            sorted_indices, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            yield series.take(product_indices)
