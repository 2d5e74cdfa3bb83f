"""Input schemas and validation checks."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Required catalogue, ledger and order columns. Optional catalogue columns change the business rules when present.
CATALOGUE_COLUMNS = (
    "product_id",
    "category",
    "lead_time",
    "reorder_level",
    "initial_stock",
    "unit_cost",
)
LEDGER_COLUMNS = ("date", "product_id", "category", "sales")
OPTIONAL_CATALOGUE_COLUMNS = ("expiration_date", "current_stock")
ORDER_COLUMNS = (
    "order_id",
    "product_id",
    "supplier_id",
    "order_date",
    "received_date",
    "quantity",
    "unit_price",
)

# Headers of a grocery stock export; the library lowercases them internally.
EXPORT_HEADERS = (
    "Product_Name",
    "Category",
    "Supplier_Name",
    "Warehouse_Location",
    "Status",
    "Product_ID",
    "Supplier_ID",
    "Date_Received",
    "Last_Order_Date",
    "Expiration_Date",
    "Stock_Quantity",
    "Reorder_Level",
    "Reorder_Quantity",
    "Unit_Price",
    "Sales_Volume",
    "Inventory_Turnover_Rate",
    "percentage",
    "Lead_Time",
)
REQUIRED_EXPORT_HEADERS = (
    "Product_ID",
    "Date_Received",
    "Last_Order_Date",
    "Expiration_Date",
    "Unit_Price",
)
MISSPELT_CATEGORY = "Catagory"

# Explicit schemas for streaming sources.
LEDGER_SCHEMA = (
    "date string, product_id string, category string, sales double, load_date date"
)
INBOX_SCHEMA = "file_id bigint, kind string, received_at timestamp_ntz, content string"

_MAX_ERROR_EXAMPLES = 5


def quoted_column(df: DataFrame, name: str) -> Column:
    """Return a column by its literal name, which may contain dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` if any required columns are missing, listing them in sorted order."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"The {table_name} lacks required columns: {missing}")


def require_unique_ids(catalogue_df: DataFrame, allow_null: bool = False) -> None:
    """Raise ``ValueError`` if a ``product_id`` is duplicated, or is null when ``allow_null`` is false."""
    is_invalid = F.col("count") > 1
    if not allow_null:
        is_invalid |= F.col("product_id").isNull()
    examples = (
        catalogue_df.groupBy("product_id")
        .count()
        .filter(is_invalid)
        .orderBy("product_id")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        ids = [row.product_id for row in examples]
        raise ValueError(
            f"The catalogue has null or repeated product ids, such as {ids}"
        )
