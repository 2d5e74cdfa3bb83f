"""Queries on the exported grocery stock snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import bootstrap, conversion, snapshot, snapshot_reports
from shelfcast.queries import inputs

logger = logging.getLogger(__name__)

_LINE_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "warehouse_location",
    "status",
    "stock_quantity",
)


def _log_row_count(df: DataFrame, description: str) -> DataFrame:
    """Log the row count and return ``df``. Counting triggers an extra scan, so it only runs if INFO is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%d lines %s", df.count(), description)
    return df


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw snapshot's columns to the library's canonical names."""
    return snapshot.normalize_headers(
        inputs.read_table(spark, data_dir, "stock_snapshot")
    )


def type_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the snapshot's strings into prices, percentages, integers and dates without dropping rows."""
    return inputs.typed_snapshot(spark, data_dir)


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute blank categories in the typed snapshot from the product name."""
    return snapshot.fill_category(inputs.typed_snapshot(spark, data_dir))


def clamp_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative quantities in the typed snapshot to 0 and percentages to the allowed range."""
    return snapshot.clamp_ranges(inputs.typed_snapshot(spark, data_dir))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each status in the typed snapshot to one of the three known values."""
    return snapshot.normalize_status(inputs.typed_snapshot(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule applies to."""
    return snapshot.audit_repairs(inputs.typed_snapshot(spark, data_dir))


def snapshot_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate product IDs that prevent using the snapshot as a catalogue."""
    return snapshot.check_keys(inputs.read_table(spark, data_dir, "stock_snapshot"))


def snapshot_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the snapshot to the eight-column catalogue schema."""
    return conversion.snapshot_to_products(inputs.typed_snapshot(spark, data_dir))


def disaggregate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate the snapshot's sales volumes into daily ledger rows, weighting weekends higher."""
    return conversion.disaggregate_sales(
        inputs.typed_snapshot(spark, data_dir), inputs.today(spark)
    )


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows at or below their reorder level and log the count."""
    low_stock_df = snapshot_reports.low_stock(inputs.repaired_snapshot(spark, data_dir))
    return _log_row_count(
        low_stock_df.select(*_LINE_COLUMNS, "reorder_level", "reorder_quantity"),
        "are at or below their reorder level",
    )


def expiring_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose stock has expired or expires within 30 days and log the count."""
    expiring_df = snapshot_reports.expiring_soon(
        inputs.repaired_snapshot(spark, data_dir), inputs.today(spark)
    )
    return _log_row_count(
        expiring_df.select(*_LINE_COLUMNS, "expiration_date"),
        "have expired or will soon",
    )


def top_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by stock quantity."""
    return snapshot_reports.top_stock(inputs.repaired_snapshot(spark, data_dir))


def category_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by mean unit price."""
    return snapshot_reports.category_price(inputs.repaired_snapshot(spark, data_dir))


def category_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean stock quantity by category, with a normal-approximation 95% confidence interval."""
    return snapshot_reports.category_stock(inputs.repaired_snapshot(spark, data_dir))


def category_stock_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean stock quantity by category, with a bootstrap 95% confidence interval."""
    return bootstrap.category_stock_bootstrap(inputs.repaired_snapshot(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column in the cleaned snapshot."""
    return snapshot_reports.profile_columns(inputs.repaired_snapshot(spark, data_dir))


def supplier_reorder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-stock and backordered rows per supplier, with the cost of reordering the low-stock items."""
    return snapshot_reports.supplier_reorder_summary(
        inputs.repaired_snapshot(spark, data_dir)
    )


def warehouse_expiry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock value by warehouse and expiry band."""
    return snapshot_reports.warehouse_expiry_exposure(
        inputs.repaired_snapshot(spark, data_dir), inputs.today(spark)
    )
