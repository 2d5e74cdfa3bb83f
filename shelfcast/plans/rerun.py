"""Periodic refresh job that appends new sales to the stored ledger and rebuilds every report from the full history."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import as_number
from shelfcast.plans.reports import (
    InventoryReports,
    ReportSettings,
    write_inventory_reports,
)
from shelfcast.sources.layouts import LEDGER_COLUMNS, require_columns
from shelfcast.sources.paths import Location
from shelfcast.sources.store import Table, TableStore

LEDGER = Table(
    "ledger", "date string, product_id string, category string, sales double"
)


def append_sales(
    store: TableStore, batch: DataFrame, load_date: dt.date, load_id: str | None = None
) -> None:
    """Idempotently append a batch of raw rows to the stored ledger.

    ``load_id`` identifies the batch; reusing an id with different rows raises ``ValueError``. The default id combines
    ``load_date`` with an order-independent hash of the rows, so distinct batches on the same date are all appended.
    """
    require_columns(batch, LEDGER_COLUMNS, "ledger")
    batch = LEDGER.conform(batch.withColumn("sales", as_number(batch, "sales")))
    row_hash = F.xxhash64(*batch.columns, *[F.isnull(name) for name in batch.columns])
    row_count, hash_sum = batch.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))
    ).first()
    digest = f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
    store.load(load_id or f"sales-{load_date}-{digest}", {LEDGER: batch}, digest)


def rerun_reports(
    store: TableStore,
    products: DataFrame,
    output_dir: Location,
    settings: ReportSettings,
    new_sales: DataFrame | None = None,
    load_id: str | None = None,
) -> InventoryReports:
    """Append any new sales with :func:`append_sales`, and publish new reports from the full ledger.

    Raises ``FileNotFoundError`` if the store has no ledger.
    """
    if new_sales is not None:
        append_sales(store, new_sales, settings.today, load_id)
    if not store.has_table(LEDGER):
        raise FileNotFoundError(f"There is no stored ledger in {store.folder}")
    return write_inventory_reports(products, store.read(LEDGER), output_dir, settings)
