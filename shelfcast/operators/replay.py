"""Backtest the reorder policy on historical sales to measure its orders, stock levels and lost sales."""

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_to_non_negative
from shelfcast.operators.forecast import HORIZON, MIN_DAILY_ROWS
from shelfcast.operators.reorder import SAFETY_FACTOR

_SCHEMA = (
    "product_id string, demand_units bigint, lost_units bigint, short_days bigint, n_orders bigint,"
    " ordered_units bigint, mean_stock double, end_stock bigint"
)
_CELLS_PER_CALL = 1 << 21


def replay_reorder_policy(
    products: DataFrame,
    daily_sales: DataFrame,
    end_date: dt.date,
    safety_factor: float = SAFETY_FACTOR,
    horizon: int = HORIZON,
) -> DataFrame:
    """Simulate daily inventory for each product in a cleaned catalogue, from its first sale through ``end_date``.

    Each day, due orders arrive, demand is fulfilled or lost, and new orders are placed from the last-value forecast,
    with open orders counted as stock. Expiry is ignored. Each day depends on the previous one, so tasks iterate over
    days sequentially and vectorize across products.
    """
    history = daily_sales.filter(F.col("date") <= end_date).select(
        "product_id",
        F.struct(F.datediff(F.lit(end_date), "date").alias("ago"), "sales").alias(
            "day"
        ),
    )
    series = history.groupBy("product_id").agg(
        F.collect_list("day").alias("days"), (F.max("day.ago") + 1).alias("span")
    )
    policy_params = products.select(
        "product_id",
        F.greatest("lead_time", F.lit(1)).alias("lead_time"),
        "reorder_level",
        clip_to_non_negative("initial_stock").alias("stock"),
    )

    def replay_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("span", "descending")])
            while batch.num_rows:
                chunk_size = min(
                    batch.num_rows, max(1, _CELLS_PER_CALL // batch["span"][0].as_py())
                )
                yield _replay_batch(batch.slice(0, chunk_size), safety_factor, horizon)
                batch = batch.slice(chunk_size)

    return series.join(policy_params, "product_id").mapInArrow(
        replay_partition, _SCHEMA
    )


def _replay_batch(
    batch: pa.RecordBatch, safety_factor: float, horizon: int
) -> pa.RecordBatch:
    span, lead_time, reorder_level, stock = (
        batch[name].to_numpy()
        for name in ("span", "lead_time", "reorder_level", "stock")
    )
    n_days = int(span.max())
    product_indices = np.arange(batch.num_rows)
    history = batch["days"].flatten()
    # Both arrays are indexed by [day, product]. In sales, -1 marks a day with no record. The extra row in deliveries
    # collects orders due after the simulation ends.
    sales = np.full((n_days, len(product_indices)), -1)
    deliveries = np.zeros((n_days + 1, len(product_indices)), np.int64)
    record_product_indices = np.repeat(product_indices, batch["days"].value_lengths())
    sales[n_days - 1 - history.field("ago").to_numpy(), record_product_indices] = (
        history.field("sales")
    )
    (
        rows_seen,
        last_sales,
        on_order,
        lost_units,
        stockout_days,
        n_orders,
        ordered_units,
    ) = np.zeros((7, len(product_indices)), np.int64)
    stock_sum = np.zeros(len(product_indices))
    for day, day_sales in enumerate(sales):
        stock = stock + deliveries[day] - np.maximum(day_sales, 0)
        on_order = on_order - deliveries[day]
        lost_units = lost_units - np.minimum(stock, 0)
        stockout_days = stockout_days + (stock < 0)
        stock = np.maximum(stock, 0)
        rows_seen = rows_seen + (day_sales >= 0)
        last_sales = np.where(day_sales >= 0, day_sales, last_sales)
        stock_sum += np.where(rows_seen > 0, stock, 0)
        demand = last_sales * np.minimum(lead_time, float(horizon))
        inventory_position = stock + on_order.astype(float)
        needs_reorder = (rows_seen >= MIN_DAILY_ROWS) & (
            inventory_position - demand < reorder_level
        )
        quantity = np.maximum(
            np.rint(demand * safety_factor - inventory_position) * needs_reorder, 0
        ).astype(np.int64)
        deliveries[
            day + np.minimum(lead_time, n_days - day), product_indices
        ] += quantity
        on_order = on_order + quantity
        n_orders = n_orders + (quantity > 0)
        ordered_units = ordered_units + quantity
    metrics = [
        np.maximum(sales, 0).sum(axis=0),
        lost_units,
        stockout_days,
        n_orders,
        ordered_units,
        stock_sum / span,
        stock,
    ]
    return pa.record_batch(
        [batch["product_id"], *metrics],
        [field.split()[0] for field in _SCHEMA.split(",")],
    )
