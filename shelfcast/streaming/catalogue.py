"""Incrementally update the product catalogue, including current stock, from incoming grocery export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.conversion import snapshot_to_products
from shelfcast.operators.reorder import DEFAULT_LEAD_TIME
from shelfcast.operators.snapshot import DEFAULT_CATEGORY, parse_snapshot
from shelfcast.session import cached
from shelfcast.sources.inbox import QUARANTINED_FILES, read_records, rejected_files
from shelfcast.sources.store import Table, TableStore

LIVE_CATALOGUE = Table(
    "live_catalogue",
    "product_id string, category string, lead_time bigint, reorder_level bigint, initial_stock bigint,"
    " unit_cost double, expiration_date date, current_stock bigint, file_id bigint, received_at timestamp_ntz,"
    " record_no bigint",
    ("product_id",),
)

_EXPORT_HEADERS = (
    "Product_ID",
    "Category",
    "Lead_Time",
    "Reorder_Level",
    "Stock_Quantity",
    "Unit_Price",
    "Expiration_Date",
)
_RECENCY_COLUMNS = ("received_at", "file_id", "record_no")


def update_live_catalogue(
    store: TableStore,
    batch: DataFrame,
    label: str,
    *,
    default_lead_time: int = DEFAULT_LEAD_TIME
) -> None:
    """Upsert each product's latest record into ``LIVE_CATALOGUE`` and quarantine exports with missing columns.

    Records are ranked by ``received_at``, ``file_id`` and ``record_no``, so the result is independent of read order.
    """
    defaults = {"category": DEFAULT_CATEGORY, "lead_time": str(default_lead_time)}
    records_df = read_records(batch, "snapshot", _EXPORT_HEADERS).filter(
        F.col("product_id").isNotNull()
    )
    records_df = records_df.withColumns(
        {
            name: F.when(F.col("file_has")[name], F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )
    with cached(
        _get_latest_records(
            snapshot_to_products(parse_snapshot(records_df), keep=_RECENCY_COLUMNS)
        )
    ) as incoming_df:
        stored_df = store.lookup(LIVE_CATALOGUE, incoming_df.select("product_id"))
        changes = {
            LIVE_CATALOGUE: _get_latest_records(stored_df.unionByName(incoming_df)),
            QUARANTINED_FILES: rejected_files(batch, "snapshot", with_content=True),
        }
        store.load(label, changes)


def _get_latest_records(df: DataFrame) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in ("product_id", *_RECENCY_COLUMNS)
    ]
    latest_df = df.groupBy("product_id").agg(
        F.max(F.struct(*_RECENCY_COLUMNS, *value_columns)).alias("record")
    )
    return latest_df.select("product_id", "record.*")
