"""Approximate aggregations with known error bounds, for ledgers where an exact result needs too costly a shuffle."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_index
from shelfcast.session import checkpoint

_PRUNE_INTERVAL_ROWS = 500_000
_COUNTS_SCHEMA = pa.schema(
    {"month": pa.int32(), "product_id": pa.string(), "units": pa.int64()}
)


def _month() -> Column:
    return F.trunc(F.col("date").cast("date"), "month").alias("month")


def approx_active_products(sales: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the count of distinct products sold per ledger category, by month and over the trailing 12 months.

    Both counts use one HyperLogLog sketch per category and month. Its standard error is 0.8% at 14 bits.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("product_id"), precision_bits)
    grouped_sales = sales.filter(F.col("sales") > 0).groupBy("category", _month())
    trailing_window = (
        Window.partitionBy("category")
        .orderBy(month_index("month"))
        .rangeBetween(-11, 0)
    )
    return grouped_sales.agg(
        F.sum("sales").alias("units"), sketch.alias("sketch")
    ).select(
        "category",
        "month",
        "units",
        F.hll_sketch_estimate("sketch").alias("n_products"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "n_products_12m"
        ),
    )


def approx_demand_quantiles(
    products: DataFrame, daily_sales: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of per-product daily sales in each catalogue category."""
    percentiles = F.percentile_approx(
        "sales", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        daily_sales.join(products, "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_product_days"),
            F.max("sales").alias("max_sales"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )


def approx_best_sellers(
    sales: DataFrame, min_share: float = 0.001, max_error: float = 0.0004
) -> DataFrame:
    """Find each month's heavy hitters by units sold.

    Returns every product with at least ``min_share`` of the month's units, and none below ``min_share - max_error``.
    Each task emits at most ``1 / max_error`` products per month, as a Misra-Gries summary (Agarwal et al. 2012,
    "Mergeable Summaries"). ``units`` undercounts by at most ``max_error`` times the exact ``month_units``.
    """
    capacity = math.ceil(1 / max_error)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, rows_since_prune = [], 0
        for batch in batches:
            buffer.append(batch.cast(_COUNTS_SCHEMA))
            rows_since_prune += batch.num_rows
            if rows_since_prune >= _PRUNE_INTERVAL_ROWS:
                retained_counts, pruned_totals = _prune_counts(buffer, capacity)
                buffer, rows_since_prune = [retained_counts], 0
                yield pruned_totals
        if buffer:
            yield from _prune_counts(buffer, capacity)

    input_df = sales.select(
        F.unix_date(_month()).alias("month"),
        "product_id",
        F.col("sales").cast("bigint").alias("units"),
    )
    counts = checkpoint(
        input_df.mapInArrow(
            summarize_partition, "month int, product_id string, units bigint"
        )
        .groupBy(F.date_from_unix_date("month").alias("month"), "product_id")
        .agg(F.sum("units").alias("units"))
    )
    # Safe to broadcast: the range of parseable dates limits this table to about 7,000 months.
    monthly_totals = F.broadcast(
        counts.groupBy("month").agg(F.sum("units").alias("month_units"))
    )
    candidates = counts.filter(F.col("product_id").isNotNull()).join(
        monthly_totals, "month"
    )
    return candidates.filter(
        F.col("units") >= (min_share - max_error) * F.col("month_units")
    )


def _prune_counts(
    batches: list[pa.RecordBatch], capacity: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Decrement each month's counters until at most ``capacity`` remain.

    Returns the retained counts and each month's total decrement, the latter under a null product id.
    """
    counts = pa.Table.from_batches(batches).group_by(
        ["month", "product_id"], use_threads=False
    )
    counts = counts.aggregate([("units", "sum")]).sort_by(
        [("month", "ascending"), ("units_sum", "descending")]
    )
    month, product_id, units = (
        counts[name].combine_chunks() for name in ("month", "product_id", "units_sum")
    )
    units = units.to_numpy()
    months, starts, sizes = np.unique(
        month.to_numpy(), return_index=True, return_counts=True
    )
    thresholds = np.where(
        sizes > capacity, units[starts + np.minimum(capacity, sizes - 1)], 0
    )
    decrements = np.minimum(units, np.repeat(thresholds, sizes))
    retained_counts = pa.record_batch(
        [month, product_id, units - decrements], schema=_COUNTS_SCHEMA
    ).filter(units > decrements)
    null_ids = pa.nulls(len(months), product_id.type)
    return retained_counts, pa.record_batch(
        [months, null_ids, np.add.reduceat(decrements, starts)], schema=_COUNTS_SCHEMA
    )
