"""Initial load and upserts for the stored catalogue. Rows stay uncleaned so imputed medians are always recomputed."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import FILLED_COLUMNS, as_number
from shelfcast.sources.layouts import (
    CATALOGUE_COLUMNS,
    require_columns,
    require_unique_ids,
)
from shelfcast.sources.store import Table, TableStore

CATALOGUE = Table(
    "catalogue",
    "product_id string, category string, lead_time double, reorder_level double, initial_stock double,"
    " unit_cost double, expiration_date string, description string",
    ("product_id",),
)

# Columns that an upsert overwrites.
_ATTRIBUTE_COLUMNS = (
    "category",
    "lead_time",
    "reorder_level",
    "initial_stock",
    "unit_cost",
    "expiration_date",
)


def _validate_and_conform(products: DataFrame) -> DataFrame:
    require_columns(products, CATALOGUE_COLUMNS, "catalogue")
    require_unique_ids(products)
    numeric_columns = {name: as_number(products, name) for name in FILLED_COLUMNS}
    missing_columns = {
        name: F.lit(None)
        for name in ("expiration_date", "description")
        if name not in products.columns
    }
    return CATALOGUE.conform(products.withColumns(numeric_columns | missing_columns))


def init_catalogue(store: TableStore, products: DataFrame) -> None:
    """Populate ``CATALOGUE`` if the table does not exist yet."""
    if not store.has_table(CATALOGUE):
        store.load("start-catalogue", {CATALOGUE: _validate_and_conform(products)})


def upsert_catalogue(store: TableStore, updates: DataFrame) -> DataFrame:
    """Update existing products, insert new ones and keep the rest. Descriptions in ``updates`` are ignored.

    Returns the whole catalogue with each product's ``outcome``: inserted, updated or unchanged. Null or duplicate
    ids raise ``ValueError`` and leave the store unchanged.
    """
    incoming = _validate_and_conform(updates).select(
        "product_id", F.struct(*_ATTRIBUTE_COLUMNS).alias("offered")
    )
    before = store.read(CATALOGUE).select(
        "product_id", F.struct(*_ATTRIBUTE_COLUMNS).alias("before"), "description"
    )
    changed = incoming.join(before, "product_id", "left").filter(
        ~F.col("offered").eqNullSafe(F.col("before"))
    )
    store.load(
        f"revision-{uuid.uuid4().hex}",
        {CATALOGUE: changed.select("product_id", "offered.*", "description")},
    )

    after = store.read(CATALOGUE)
    is_unchanged = F.struct(*_ATTRIBUTE_COLUMNS) == F.col("before")
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return after.join(before.drop("description"), "product_id", "left").select(
        *after.columns, outcome.alias("outcome")
    )
