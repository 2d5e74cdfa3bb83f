"""Load raw and cleaned input tables from a data directory."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_products, clean_transactions
from shelfcast.operators.demand import daily_sales, lifetime_sales
from shelfcast.operators.snapshot import repair_snapshot, parse_snapshot
from shelfcast.sources import paths
from shelfcast.sources.tables import read_parquet

# Queries read their as-of date from this session config, falling back to the tables' extraction date.
TODAY_SETTING = "spark.shelfcast.today"
TODAY = dt.date(2025, 4, 1)


def today(spark: SparkSession) -> dt.date:
    """Return the as-of date that queries treat as today."""
    return dt.date.fromisoformat(spark.conf.get(TODAY_SETTING, TODAY.isoformat()))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table, such as ``products``, ``sales_ledger``, ``stock_snapshot`` or ``purchase_orders``."""
    return read_parquet(spark, paths.join(data_dir, f"{table_name}.parquet"))


def catalogue(
    spark: SparkSession, data_dir: str, table_name: str = "products"
) -> DataFrame:
    """Read and clean a catalogue table, dropping the long free-text description."""
    return clean_products(read_table(spark, data_dir, table_name)).drop("description")


def sales(
    spark: SparkSession, data_dir: str, product_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return cleaned ledger rows with their sale date. The optional product filter is pushed down to the scan."""
    ledger_df = read_table(spark, data_dir, "sales_ledger")
    if product_ids is not None:
        ledger_df = ledger_df.filter(F.col("product_id").isin(list(product_ids)))
    return clean_transactions(ledger_df, keep_time=False)


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per product."""
    return daily_sales(sales(spark, data_dir))


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime sales per product."""
    return lifetime_sales(sales(spark, data_dir))


def typed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the stock snapshot without applying the cleaning rules."""
    return parse_snapshot(read_table(spark, data_dir, "stock_snapshot"))


def repaired_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, parse and clean the stock snapshot."""
    return repair_snapshot(typed_snapshot(spark, data_dir))


def split_weekly_loads(
    df: DataFrame, load_date_column: str, num_runs: int
) -> dict[dt.date, DataFrame]:
    """Split ``df`` into batches for the last ``num_runs`` weekly runs, keyed by run date.

    The first batch includes the backlog, and the last includes all remaining rows.
    """
    run_dates = [
        today(df.sparkSession) - dt.timedelta(weeks=weeks)
        for weeks in reversed(range(num_runs))
    ]
    batches = {}
    for run_date in run_dates[:-1]:
        in_batch = F.col(load_date_column).cast("date") <= run_date
        batches[run_date], df = df.filter(in_batch), df.filter(~in_batch)
    return batches | {run_dates[-1]: df}
