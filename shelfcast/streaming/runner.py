"""Parquet file stream sources and the exactly-once sink shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources import paths
from shelfcast.sources.layouts import INBOX_SCHEMA, LEDGER_SCHEMA
from shelfcast.sources.paths import Location
from shelfcast.sources.store import TableStore

# Callback that takes the store, a micro-batch and a label. It must commit its changes as one load under that label.
BatchUpdate = Callable[[TableStore, DataFrame, str], None]


def _read_file_stream(
    spark: SparkSession, folder: Location, schema: str, files_per_batch: int | None
) -> DataFrame:
    # By default Spark skips files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(paths.require_exists(spark, folder))


def ledger_stream(
    spark: SparkSession, folder: Location, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw ledger rows that arrive in a folder, oldest file first."""
    return _read_file_stream(spark, folder, LEDGER_SCHEMA, files_per_batch)


def inbox_stream(
    spark: SparkSession, folder: Location, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the inbox rows that arrive in a folder, one row per delivered CSV file."""
    return _read_file_stream(spark, folder, INBOX_SCHEMA, files_per_batch)


def start(
    stream: DataFrame,
    update_fn: BatchUpdate,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``update_fn`` to each micro-batch, at a trigger interval such as ``"1 minute"`` or until caught up.

    Committed batches that Spark replays after a restart are skipped by batch ID. Batch IDs are scoped to the stream's
    checkpoint, which is therefore kept inside the store; use a separate store for each stream.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not store.has_load(label):
            update_fn(store, batch, label)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = paths.join(store.folder, "_stream")
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
