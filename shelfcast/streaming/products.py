"""Incrementally update per-product velocity labels, reorder advice and stock alerts.

Each stored row holds a compact summary of the product's sales, so a batch never rescans the ledger's history.
"""

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_to_non_negative, null_to_zero
from shelfcast.operators.cleaning import clean_transactions
from shelfcast.operators.demand import (
    VELOCITY_WINDOW,
    daily_sales,
    lifetime_sales,
    with_velocity,
)
from shelfcast.operators.forecast import HORIZON, with_last_value_path
from shelfcast.operators.reorder import SAFETY_FACTOR, with_advice
from shelfcast.operators.stock import current_stock
from shelfcast.session import cached
from shelfcast.sources.store import Table, TableStore

# ``recent`` holds the latest daily totals. An evicted day can never re-enter it, so older days are needed only to tell
# whether a late row adds a distinct sale day: ``days`` is a bitmap of sale days, stored in 64-bit words.
SALES_HISTORY = Table(
    "history",
    "product_id string, sales bigint, days map<int, bigint>, recent map<date, bigint>",
    ("product_id",),
)
VELOCITY = Table(
    "velocity",
    "product_id string, n_days bigint, last_date date, speed_ratio double, velocity_label string",
    ("product_id",),
)
ADVICE = Table(
    "advice",
    "product_id string, lead_time bigint, current_stock double, projected_demand_lead_time double,"
    " reorder_level double, recommended_reorder_qty bigint, needs_reorder boolean, next_order_date date,"
    " waste_estimate double",
    ("product_id",),
)
# ``sold`` stops accumulating after the alert's load date, so the stock at the time of the alert can be derived from it.
STOCK_ALERT_STATE = Table(
    "stock_watch",
    "product_id string, sold bigint, last_load_date date, alert_date date, stock_at_alert bigint, reorder_level bigint",
    ("product_id",),
)
# Only read for products that receive a row loaded before their ``last_load_date`` in ``STOCK_ALERT_STATE``.
LOAD_TOTALS = Table("load_totals", "product_id string, load_date date, sales bigint")


def update_velocity(store: TableStore, batch: DataFrame, label: str) -> None:
    """Upsert the fast/slow label into ``VELOCITY`` for every product with sales in the batch."""
    with _merge_batch_history(store, batch) as history_df:
        store.load(
            label,
            {
                SALES_HISTORY: history_df,
                VELOCITY: with_velocity(_summarize_demand(history_df)),
            },
        )


def update_advice(
    store: TableStore,
    batch: DataFrame,
    label: str,
    *,
    products: DataFrame,
    today: dt.date | None = None,
    horizon: int = HORIZON,
    safety_factor: float = SAFETY_FACTOR,
) -> None:
    """Upsert reorder advice into ``ADVICE`` for products in a cleaned catalogue that have sales in the batch.

    Advice uses a last-value forecast. If ``today`` is not set, it is as of the day the product's latest sale arrived.
    """
    with _merge_batch_history(store, batch) as history_df:
        inventory_df = with_last_value_path(
            current_stock(products, _summarize_demand(history_df)), horizon
        )
        store.load(
            label,
            {
                SALES_HISTORY: history_df,
                ADVICE: with_advice(
                    inventory_df, today or dt.date.today(), safety_factor
                ),
            },
        )


def update_stock_alerts(
    store: TableStore, batch: DataFrame, label: str, *, products: DataFrame
) -> None:
    """Record in ``STOCK_ALERT_STATE`` each product's first load date with book stock at or below its reorder level.

    The result is independent of batch boundaries and order. Rows in ``load_date`` order only add to a product's running
    total. An out-of-order row causes its product to be recomputed from ``LOAD_TOTALS``, which can move the alert earlier.
    """
    sales_df = clean_transactions(batch, keep_time=False)
    with (
        cached(
            sales_df.groupBy("product_id", "load_date").agg(
                F.sum("sales").alias("sales")
            )
        ) as totals_df,
        cached(
            store.lookup(STOCK_ALERT_STATE, totals_df.select("product_id"))
        ) as state_df,
    ):
        prior_totals_df = state_df.select("product_id", "last_load_date", "sold")
        late_keys_df = (
            totals_df.join(state_df, "product_id")
            .filter(F.col("load_date") < F.col("last_load_date"))
            .select("product_id")
        )
        if not late_keys_df.isEmpty():
            replayed_df = store.read(LOAD_TOTALS).join(
                late_keys_df, "product_id", "left_semi"
            )
            prior_totals_df = prior_totals_df.join(
                late_keys_df, "product_id", "left_anti"
            ).union(replayed_df)
        store.load(
            label,
            {
                STOCK_ALERT_STATE: _compute_alert_state(
                    totals_df.union(prior_totals_df), products
                ),
                LOAD_TOTALS: totals_df,
            },
        )


def _compute_alert_state(totals_df: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each catalogue product's alert state from its running stock balance, up to its first alert."""
    product_window = Window.partitionBy("product_id")
    load_date = F.col("load_date")
    alert_date = F.col("alert_date")
    balance = F.col("initial_stock").cast("decimal(19, 0)") - F.col("sold")
    return (
        totals_df.join(
            products.select("product_id", "initial_stock", "reorder_level"),
            "product_id",
        )
        .withColumn("sold", F.sum("sales").over(product_window.orderBy("load_date")))
        .withColumn(
            "alert_date",
            F.min(F.when(balance <= F.col("reorder_level"), load_date)).over(
                product_window
            ),
        )
        .filter(alert_date.isNull() | (load_date <= alert_date))
        .groupBy("product_id", "initial_stock", "reorder_level", "alert_date")
        .agg(F.max("sold").alias("sold"), F.max("load_date").alias("last_load_date"))
        .withColumn(
            "stock_at_alert",
            F.when(alert_date.isNotNull(), clip_to_non_negative(balance)),
        )
    )


def get_stock_alerts(store: TableStore) -> DataFrame:
    """Return the alerts raised so far, at most one per product."""
    alerts_df = store.read(STOCK_ALERT_STATE).filter(F.col("alert_date").isNotNull())
    return alerts_df.select(
        "product_id", "alert_date", "stock_at_alert", "reorder_level"
    )


def _get_recent_daily_totals(totals: Column) -> Column:
    return F.map_from_entries(
        F.slice(F.sort_array(totals, asc=False), 1, VELOCITY_WINDOW)
    )


def _build_batch_history(batch: DataFrame) -> DataFrame:
    """Build ``SALES_HISTORY`` rows from a single batch, ignoring stored history."""
    epoch_day = F.unix_date("date")
    bitmap_words_df = (
        daily_sales(clean_transactions(batch, keep_time=False))
        .repartition("product_id")
        .groupBy("product_id", F.shiftright(epoch_day, 6).alias("word"))
        .agg(
            F.sum("sales").alias("sales"),
            F.bit_or(
                F.call_function(
                    "shiftleft", F.lit(1).cast("bigint"), epoch_day.bitwiseAND(63)
                )
            ).alias("bits"),
            F.collect_list(F.struct("date", "sales")).alias("totals"),
        )
    )
    return lifetime_sales(
        bitmap_words_df,
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("days"),
        _get_recent_daily_totals(F.flatten(F.collect_list("totals"))).alias("recent"),
    )


@contextmanager
def _merge_batch_history(store: TableStore, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch merged with its products' ``SALES_HISTORY`` rows, cached until the context exits."""

    def merge_maps(name: str, merge_fn: Callable[[Column, Column], Column]) -> Column:
        merged = F.map_zip_with(
            name,
            f"known.{name}",
            lambda _, new, old: merge_fn(null_to_zero(new), null_to_zero(old)),
        )
        return F.coalesce(merged, name)

    with cached(_build_batch_history(batch)) as incoming_df:
        if not store.has_table(SALES_HISTORY):
            yield incoming_df
            return
        stored_df = store.lookup(SALES_HISTORY, incoming_df.select("product_id"))
        stored_df = stored_df.select(
            "product_id", F.struct("sales", "days", "recent").alias("known")
        )
        merged_df = incoming_df.join(stored_df, "product_id", "left").select(
            "product_id",
            (F.col("sales") + null_to_zero("known.sales")).alias("sales"),
            merge_maps("days", lambda new, old: new.bitwiseOR(old)).alias("days"),
            _get_recent_daily_totals(
                F.map_entries(merge_maps("recent", lambda new, old: new + old))
            ).alias("recent"),
        )
        with cached(merged_df):
            yield merged_df


def _summarize_demand(history_df: DataFrame) -> DataFrame:
    """Return the same columns as the batch demand summary, so the batch logic can be reused unchanged."""
    zero = F.lit(0).cast("bigint")
    last_date = F.array_max(F.map_keys("recent"))
    return history_df.select(
        "product_id",
        "sales",
        F.aggregate(
            F.map_values("days"), zero, lambda acc, bits: acc + F.bit_count(bits)
        ).alias("n_days"),
        last_date.alias("last_date"),
        F.col("recent")[last_date].alias("last_sales"),
        F.aggregate(F.map_values("recent"), zero, lambda acc, sales: acc + sales).alias(
            "recent_sales"
        ),
        F.size("recent").alias("recent_days"),
    )
