"""Purchase order validation, supplier lead-time metrics and delivery-aware reorder recommendations.

``orders`` is the output of :func:`parse_orders`. To avoid skew, orders are always pre-aggregated before a join or
window, so a high-volume product or supplier contributes no more rows than it has distinct lead times.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_export_day
from shelfcast.functions.numbers import (
    clip_to_non_negative,
    finite_or_null,
    null_to_zero,
    truncate_to_bigint,
)
from shelfcast.functions.text import is_blank
from shelfcast.operators.cleaning import as_number
from shelfcast.operators.demand import lifetime_sales
from shelfcast.operators.forecast import pack_paths
from shelfcast.operators.reorder import ADVICE_COLUMNS, SAFETY_FACTOR, with_advice
from shelfcast.sources.layouts import ORDER_COLUMNS, require_columns

VALID_OUTCOMES = ("received", "open")


def _with_outcome(raw_df: DataFrame, today: dt.date) -> DataFrame:
    require_columns(raw_df, ORDER_COLUMNS, "table of purchase orders")

    def parse_date(name: str) -> Column:
        return (
            parse_export_day(F.col(name))
            if dict(raw_df.dtypes)[name] == "string"
            else F.col(name).cast("date")
        )

    price = finite_or_null(as_number(raw_df, "unit_price"))
    order_date = F.col("order_date")
    received_date = F.col("received_date")
    typed_df = raw_df.select(
        F.col("order_id").cast("bigint"),
        *[F.col(name).cast("string") for name in ("product_id", "supplier_id")],
        *[parse_date(name).alias(name) for name in ("order_date", "received_date")],
        truncate_to_bigint(as_number(raw_df, "quantity")).alias("quantity"),
        F.when(price >= 0, price).alias("unit_price"),
        (~is_blank(received_date.cast("string"))).alias("dated"),
        F.struct("*").alias("raw"),
    )
    outcome = (
        F.when(F.col("product_id").isNull(), "missing_id")
        .when(order_date.isNull() | (order_date > today), "bad_order_date")
        .when(null_to_zero("quantity") < 1, "bad_quantity")
        .when(
            F.col("dated") & (received_date.isNull() | (received_date < order_date)),
            "bad_received_date",
        )
        .when(received_date.isNull() | (received_date > today), "open")
        .otherwise("received")
    )
    return typed_df.withColumn("outcome", outcome)


def parse_orders(raw_df: DataFrame, today: dt.date) -> DataFrame:
    """Parse raw orders into typed columns, adding ``outcome`` and, for received orders, ``lead_days``.

    The outcome is the first match among ``missing_id``, ``bad_order_date``, ``bad_quantity``,
    ``bad_received_date``, ``open`` (not delivered by today) and ``received``. Missing columns raise ``ValueError``.
    """
    lead_days = F.when(
        F.col("outcome") == "received", F.datediff("received_date", "order_date")
    ).alias("lead_days")
    # The generator blocks predicate pushdown, so dates are parsed once instead of for every filter on the outcome.
    return _with_outcome(raw_df, today).select(
        F.inline(F.array(F.struct(*ORDER_COLUMNS, "outcome", lead_days)))
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return the received and open orders."""
    return orders.filter(F.col("outcome").isin(*VALID_OUTCOMES))


def rejected_orders(raw_df: DataFrame, today: dt.date) -> DataFrame:
    """Return the orders that fail validation, with their raw values and a rejection ``reason``."""
    rejected_df = _with_outcome(raw_df.drop("reason"), today).filter(
        ~F.col("outcome").isin(*VALID_OUTCOMES)
    )
    return rejected_df.select("raw.*", F.col("outcome").alias("reason"))


def _with_cumulative_counts(histogram: DataFrame, partition_key: str) -> DataFrame:
    """Add each key's running sum of ``n_received`` by ``lead_days`` (``this_fast``) and its total (``of_all``)."""
    window = Window.partitionBy(partition_key)
    received_count = F.sum("n_received")
    return histogram.withColumns(
        {
            "this_fast": received_count.over(window.orderBy("lead_days")),
            "of_all": received_count.over(window),
        }
    )


def _min_lead_days_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("lead_days")))


def supplier_lead_times(
    products: DataFrame, orders: DataFrame, today: dt.date
) -> DataFrame:
    """Compute each supplier's exact lead-time statistics and on-time performance against a cleaned catalogue.

    Orders for products missing from the catalogue have no due date, so they are excluded from the on-time metrics.
    """
    age = F.when(
        F.col("outcome") == "open", F.datediff(F.lit(today), "order_date")
    ).alias("age")
    order_counts = (
        valid_orders(orders)
        .groupBy("supplier_id", "product_id", "lead_days", age)
        .count()
    )
    expected_lead_times = products.select(
        "product_id", F.greatest("lead_time", F.lit(1)).alias("allowed")
    )
    count = F.col("count")
    lead_days = F.col("lead_days")
    delay = F.col("lead_days") - F.col("allowed")

    def count_orders_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    histogram = (
        order_counts.join(expected_lead_times, "product_id", "left")
        .groupBy("supplier_id", "lead_days")
        .agg(
            count_orders_where(lead_days.isNotNull()).alias("n_received"),
            count_orders_where(lead_days.isNull()).alias("n_open"),
            count_orders_where(F.col("age") > F.col("allowed")).alias("n_overdue"),
            count_orders_where(delay.isNotNull()).alias("n_due"),
            count_orders_where(delay <= 0).alias("n_on_time"),
            F.sum(delay.cast("double") * count).alias("delay"),
        )
    )
    percentiles = [
        _min_lead_days_where(
            100 * F.col("this_fast") >= percent * F.col("of_all")
        ).alias(f"p{percent}_lead_days")
        for percent in (50, 90)
    ]
    return (
        _with_cumulative_counts(histogram, "supplier_id")
        .groupBy("supplier_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_received", "n_open", "n_overdue")
            ],
            F.try_divide(
                F.sum(lead_days * F.col("n_received")), F.sum("n_received")
            ).alias("mean_lead_days"),
            *percentiles,
            F.try_divide(F.sum("n_on_time"), F.sum("n_due")).alias("on_time_share"),
            F.try_divide(F.sum("delay"), F.sum("n_due")).alias("mean_delay_days"),
        )
    )


def supply_totals(orders: DataFrame) -> DataFrame:
    """Compute ``received_units``, units ``on_order`` and ``measured_lead`` (the median, rounded up) per product."""
    histogram = valid_orders(orders).groupBy("product_id", "lead_days")
    histogram = histogram.agg(
        F.count("lead_days").alias("n_received"), F.sum("quantity").alias("units")
    )
    is_received = F.col("lead_days").isNotNull()
    twice_cumulative = 2 * F.col("this_fast")
    total_count = F.col("of_all")
    return (
        _with_cumulative_counts(histogram, "product_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.when(is_received, F.col("units"))).alias("received_units"),
            F.sum(F.when(~is_received, F.col("units"))).alias("on_order"),
            F.ceil(
                (
                    _min_lead_days_where(twice_cumulative >= total_count)
                    + _min_lead_days_where(twice_cumulative > total_count)
                )
                / 2
            ).alias("measured_lead"),
        )
    )


def compute_advice_with_deliveries(
    inventory: DataFrame,
    orders: DataFrame,
    today: dt.date,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Compute reorder recommendations for a cleaned catalogue with lifetime ``sales``, ``last_date`` and ``forecast``.

    Stock includes deliveries, open orders count as stock for ordering, and measured lead times replace assumed ones.
    """
    received_units = null_to_zero("received_units")
    updated_inventory = inventory.join(
        supply_totals(orders), "product_id", "left"
    ).withColumns(
        {
            "received_units": received_units,
            "on_order": null_to_zero("on_order"),
            "lead_time": F.coalesce("measured_lead", "lead_time"),
            "current_stock": clip_to_non_negative(
                F.col("initial_stock").cast("decimal(19, 0)")
                + received_units
                - null_to_zero("sales")
            ),
        }
    )
    advice = with_advice(updated_inventory, today, safety_factor, on_order="on_order")
    return advice.select(
        *ADVICE_COLUMNS[:2], "received_units", "on_order", *ADVICE_COLUMNS[2:]
    )


def recommend_with_deliveries(
    products: DataFrame,
    sales: DataFrame,
    orders: DataFrame,
    forecasts: DataFrame,
    today: dt.date,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Compute delivery-aware recommendations from a cleaned catalogue and ledger.

    Only products in ``forecasts`` are included. The forecasts can come from any model.
    """
    inventory = products.drop("sales").join(pack_paths(forecasts), "product_id")
    return compute_advice_with_deliveries(
        inventory.join(lifetime_sales(sales), "product_id", "left"),
        orders,
        today,
        safety_factor,
    )
