"""Book inventory from receipts and sales: monthly roll-forward and FIFO lot valuation.

``products`` is a cleaned catalogue, ``sales`` a cleaned ledger, ``daily`` its daily sales,
and ``orders`` typed purchase orders.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_to_non_negative, null_to_zero
from shelfcast.operators.demand import daily_sales, product_history_window
from shelfcast.operators.hot_keys import skew_join_by_product
from shelfcast.operators.ordering import with_running_total
from shelfcast.session import materialize


def _filter_received(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("outcome") == "received")


def roll_forward(
    products: DataFrame, sales: DataFrame, orders: DataFrame, today: dt.date
) -> DataFrame:
    """Roll each product's stock forward over every complete month from its first movement, including inactive ones.

    Balances may be negative. They are constant between movements, so intervals aren't exploded to a row per day.
    """
    end_date = today.replace(day=1) - dt.timedelta(days=1)
    history_window = product_history_window()
    receipts = _filter_received(orders).select(
        "product_id", "received_date", F.lit(0), "quantity"
    )
    movements = sales.select(
        "product_id", F.col("date").cast("date"), "sales", F.lit(0).alias("received")
    ).union(receipts)
    movements = daily_sales(
        movements.filter(F.col("date") <= end_date), F.sum("received").alias("received")
    )
    net_change = F.sum(F.col("received") - F.col("sales")).over(
        history_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals = movements.join(
        products.select("product_id", "initial_stock"), "product_id"
    ).withColumns(
        {
            "balance": F.col("initial_stock") + net_change,
            "until": F.coalesce(
                F.date_sub(F.lead("date").over(history_window), 1), F.lit(end_date)
            ),
        }
    )
    months = F.sequence(
        F.trunc("date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH")
    )
    overlap_days = (
        F.datediff(F.least("until", F.last_day("month")), F.greatest("date", "month"))
        + 1
    )

    def sum_in_month(name: str) -> Column:
        return F.sum(F.when(F.col("date") >= F.col("month"), F.col(name)).otherwise(0))

    closing_stock = F.max_by("balance", "date")
    mean_stock = F.sum(
        clip_to_non_negative("balance").cast("double") * overlap_days
    ) / F.sum(overlap_days)
    return (
        _add_opening_intervals(intervals)
        .withColumn("month", F.explode(months))
        .groupBy("product_id", "month")
        .agg(
            (closing_stock - sum_in_month("received") + sum_in_month("sales")).alias(
                "opening_stock"
            ),
            sum_in_month("received").alias("received_units"),
            sum_in_month("sales").alias("sold_units"),
            closing_stock.alias("closing_stock"),
            F.sum(F.when(F.col("balance") <= 0, overlap_days).otherwise(0))
            .cast("int")
            .alias("stockout_days"),
            mean_stock.alias("mean_stock"),
            F.try_divide(sum_in_month("sales"), mean_stock).alias("turnover"),
        )
    )


def _add_opening_intervals(intervals: DataFrame) -> DataFrame:
    """Add an opening-stock interval from the start of the month to the day before each product's first movement."""
    zero = F.lit(0).cast("bigint")
    names = ("date", "until", "sales", "received", "balance")
    values = (
        F.trunc("date", "month"),
        F.date_sub("date", 1),
        zero,
        zero,
        F.col("initial_stock"),
    )
    opening = F.struct(*[value.alias(name) for name, value in zip(names, values)])
    current = F.struct(*names)
    flagged = intervals.withColumn(
        "opens",
        F.lag("date").over(product_history_window()).isNull()
        & (F.dayofmonth("date") > 1),
    )
    return flagged.select(
        "product_id",
        F.inline(
            F.when(F.col("opens"), F.array(opening, current)).otherwise(
                F.array(current)
            )
        ),
    )


def fifo_valuation(
    products: DataFrame, daily: DataFrame, orders: DataFrame, today: dt.date
) -> DataFrame:
    """Allocate sales to each product's opening stock and receipts in FIFO order, and value each lot's remaining units.

    Sales are matched to lots by a binned range join on cumulative units, with as many bins as the product has days
    with sales, so each lot is compared only with the few days in its bin. To handle skew, a product with a large
    share of all orders is spread over many tasks.
    """
    product_attrs = products.select("product_id", "initial_stock", "unit_cost")
    receipts = _filter_received(orders).select(
        "product_id", "order_id", "received_date", "quantity", "unit_price"
    )
    opening_lots = product_attrs.filter(F.col("initial_stock") > 0).select(
        "product_id", F.col("initial_stock").alias("quantity")
    )
    lots = materialize(
        receipts.unionByName(opening_lots, allowMissingColumns=True), "lots"
    )
    cumulative_sales = materialize(_cumulative_daily_sales(daily), "cumulative-sales")
    sales_totals = cumulative_sales.groupBy("product_id", "bin_width").agg(
        F.max("through").alias("sold")
    )
    product_lookup = (
        lots.groupBy("product_id")
        .agg(F.count("*").alias("n_rows"))
        .join(product_attrs, "product_id")
        .join(sales_totals, "product_id", "left")
    )
    fifo_lots = with_running_total(
        lots, "quantity", ["received_date", "order_id"], by=["product_id"]
    )
    fifo_lots = skew_join_by_product(fifo_lots, product_lookup).filter(
        F.col("n_rows").isNotNull()
    )

    cumulative_quantity = F.col("running_total")
    units_left = F.col("units_left")
    bins = F.sequence(
        _bin_index(F.col("through") - F.col("sales") + 1), _bin_index(F.col("through"))
    )
    binned_sales = cumulative_sales.withColumn("bin", F.explode(bins)).groupBy(
        "product_id", "bin"
    )
    binned_sales = binned_sales.agg(
        F.collect_list(F.struct("date", "through")).alias("days")
    )
    depletion_date = F.array_min(
        F.filter("days", lambda day: day["through"] >= cumulative_quantity)["date"]
    )
    return (
        fifo_lots.withColumn("bin", _bin_index(cumulative_quantity))
        .join(binned_sales, ["product_id", "bin"], "left")
        .withColumns(
            {
                "unit_price": F.coalesce("unit_price", "unit_cost"),
                "units_left": F.least(
                    "quantity",
                    clip_to_non_negative(cumulative_quantity - null_to_zero("sold")),
                ),
                "sold_out_date": F.when(
                    depletion_date.isNotNull(),
                    F.greatest(depletion_date, "received_date"),
                ),
            }
        )
        .select(
            *receipts.columns,
            units_left,
            (units_left * F.col("unit_price") + 0.0).alias("value_left"),
            "sold_out_date",
            F.datediff(
                F.coalesce("sold_out_date", F.lit(today)), "received_date"
            ).alias("days_held"),
        )
    )


def _cumulative_daily_sales(daily: DataFrame) -> DataFrame:
    running_window = product_history_window().rowsBetween(Window.unboundedPreceding, 0)
    bin_width = F.ceil(F.avg("sales").over(Window.partitionBy("product_id")))
    return daily.filter(F.col("sales") > 0).withColumns(
        {"through": F.sum("sales").over(running_window), "bin_width": bin_width}
    )


def _bin_index(units: Column) -> Column:
    return F.call_function("div", units, F.coalesce("bin_width", F.lit(1)))
