"""Incrementally update the cleaned ledger and its daily and weekly totals. Rows are never dropped for arriving late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_day
from shelfcast.operators.cleaning import clean_transactions, rejected_transactions
from shelfcast.operators.demand import daily_sales
from shelfcast.sources.layouts import LEDGER_SCHEMA
from shelfcast.sources.store import Table, TableStore

CLEAN_LEDGER = Table(
    "clean_ledger",
    "date timestamp_ntz, product_id string, category string, sales bigint, load_date date",
)
QUARANTINED_ROWS = Table("quarantined_rows", f"{LEDGER_SCHEMA}, reason string")
DAILY_TOTALS = Table(
    "daily_totals",
    "product_id string, date date, sales bigint, n_rows bigint",
    ("product_id", "date"),
    summed=True,
)
CATEGORY_DEMAND = Table(
    "category_demand",
    "category string, last_day date, n_rows bigint, units bigint, revenue double",
    ("category", "last_day"),
    summed=True,
    null_keys=True,
)

MOVING_WINDOW_DAYS = 7


def ingest_ledger(store: TableStore, batch: DataFrame, label: str) -> None:
    """Append valid rows to ``CLEAN_LEDGER`` and raw rejected rows, with a reason, to ``QUARANTINED_ROWS``."""
    store.load(
        label,
        {
            CLEAN_LEDGER: clean_transactions(batch),
            QUARANTINED_ROWS: rejected_transactions(batch),
        },
    )


def count_ingested_rows(store: TableStore) -> DataFrame:
    """Count ingested rows by outcome and month of sale, and sum the units of the valid rows."""
    valid_df = store.read(CLEAN_LEDGER).select(
        F.lit("kept").alias("outcome"), F.col("date").cast("date"), "sales"
    )
    rejected_df = store.read(QUARANTINED_ROWS)
    rejected_df = rejected_df.select(
        F.col("reason").alias("outcome"), parse_iso_day(F.col("date")).alias("date")
    )
    return (
        valid_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("outcome", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("n_rows"), F.sum("sales").alias("units"))
    )


def _compute_daily_totals(batch: DataFrame) -> DataFrame:
    return daily_sales(
        clean_transactions(batch, keep_time=False), F.count("*").alias("n_rows")
    )


def update_daily_totals(store: TableStore, batch: DataFrame, label: str) -> None:
    """Add a batch's totals to new or existing days in ``DAILY_TOTALS`` without reading the table."""
    store.load(label, {DAILY_TOTALS: _compute_daily_totals(batch)})


def update_category_demand(
    store: TableStore, batch: DataFrame, label: str, *, products: DataFrame
) -> None:
    """Add a batch to the seven-day totals in ``CATEGORY_DEMAND``, using unit costs from a cleaned catalogue.

    Sales are pre-aggregated by category and day before being exploded into their seven sliding windows.
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("n_rows", "units", "revenue")]
    window_totals_df = (
        _compute_daily_totals(batch)
        .join(products.select("product_id", "category", "unit_cost"), "product_id")
        .withColumns(
            {"units": F.col("sales"), "revenue": F.col("sales") * F.col("unit_cost")}
        )
        .groupBy("category", "date")
        .agg(*agg_exprs)
        .withColumn(
            "last_day",
            F.explode(F.sequence("date", F.date_add("date", MOVING_WINDOW_DAYS - 1))),
        )
        .groupBy("category", "last_day")
        .agg(*agg_exprs)
    )
    store.load(label, {CATEGORY_DEMAND: window_totals_df})
