"""Partition sizing that scales the partition count with the ledger to keep partition size bounded.

Spark coalesces partitions by shuffle size. Daily sales are compact in a shuffle but expand considerably after sorting,
adding columns or gap filling, so default-sized partitions make tasks slow and memory-intensive.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import with_defaults
from shelfcast.sources import paths

# Just under a million ledger rows when stored as Parquet.
FILE_BYTES_PER_TASK = 4 << 20
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def estimate_task_count(df: DataFrame, size_multiplier: int = 1) -> int | None:
    """Estimate the task count that limits input per task to ``size_multiplier * FILE_BYTES_PER_TASK`` bytes.

    The count is rounded up to a multiple of the default parallelism. Returns ``None``, leaving the choice to Spark,
    if one task is enough or the DataFrame isn't file-backed.
    """
    required_tasks = paths.estimated_bytes(df) / (size_multiplier * FILE_BYTES_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(required_tasks / cores) if required_tasks > 1 else None


def repartition_by_product(df: DataFrame, n_partitions: int | None) -> DataFrame:
    """Repartition by product into ``n_partitions`` partitions, or let Spark choose the count if it is ``None``."""
    return (
        df.repartition(n_partitions, "product_id")
        if n_partitions
        else df.repartition("product_id")
    )


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily shrink scan and shuffle partitions to fit in memory, unless the session sets their size itself."""
    return with_defaults(spark, _SMALL_PARTITION_CONF)
