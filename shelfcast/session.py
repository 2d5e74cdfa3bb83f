"""Spark session setup, shared storage for intermediate results, and job execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, cluster and resource settings come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("shelfcast")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the Python call site of every expression dominates the time to build wide projections.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Daily sales compress about 10x in a shuffle, so Spark's default 64 MB partitions would spill during aggregation.
    defaults = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    if _is_local(spark):
        defaults[_PARTITIONS_SETTING] = str(spark.sparkContext.defaultParallelism)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def materialize(table: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared folder as compressed Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and provides size statistics for join planning.
    """
    spark = table.sparkSession
    folder = new_work_folder(spark, prefix)
    table.write.parquet(folder, compression="zstd")
    return spark.read.schema(table.schema).parquet(folder)


def materialize_with_metrics(
    table: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call ``materialize`` and return the result with the values of the named aggregate metrics."""
    result_df = materialize(table, prefix)
    return (
        result_df,
        result_df.agg(*[metric.alias(name) for name, metric in metrics.items()])
        .first()
        .asDict(),
    )


@contextmanager
def cached(table: DataFrame, keep_partitions: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    Small partitions are coalesced to avoid writing thousands of small files. Set ``keep_partitions`` if downstream
    steps rely on the existing partitioning. A DataFrame that is already cached stays cached on exit.
    """
    if table.is_cached:
        yield table
        return
    conf = table.sparkSession.conf
    previous = conf.get(_COALESCE_CACHED_SETTING)
    conf.set(_COALESCE_CACHED_SETTING, not keep_partitions)
    try:
        table.persist()
    finally:
        conf.set(_COALESCE_CACHED_SETTING, previous)
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def repartition_for_explode(table: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before an explode, using an explicit partition count so that AQE doesn't coalesce by size."""
    return table.repartition(shuffle_partitions(table.sparkSession), *partition_cols)


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
