"""Data preparation job that turns catalogue and ledger files into base tables for analysis and modelling."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import null_to_zero
from shelfcast.operators.cleaning import (
    clean_products,
    clean_transactions,
    rejected_transactions,
)
from shelfcast.operators.demand import (
    ROLLING_WINDOWS,
    daily_sales,
    demand_features,
    lifetime_sales,
)
from shelfcast.operators.stock import current_stock
from shelfcast.session import run_together
from shelfcast.sources import paths
from shelfcast.sources.formats import InputFormat
from shelfcast.sources.paths import Location
from shelfcast.sources.tables import read_table, write_parquet


@dataclass(frozen=True)
class PreparedDatasets:
    """The cleaned catalogue, the daily demand features and the inventory."""

    products: DataFrame
    features: DataFrame
    inventory: DataFrame

    def latest_position(self) -> DataFrame:
        """Return each catalogue product's stock, history length and latest rolling means."""
        rolling_columns = [f"rolling_{window_size}" for window_size in ROLLING_WINDOWS]
        latest_features = self.features.groupBy("product_id").agg(
            F.count("*").alias("n_days"),
            F.max("date").alias("last_date"),
            *[F.max_by(name, "date").alias(name) for name in rolling_columns],
        )
        return self.inventory.join(latest_features, "product_id", "left").select(
            "product_id",
            "total_sales_to_date",
            "current_stock",
            null_to_zero("n_days").alias("n_days"),
            "last_date",
            *rolling_columns,
        )


@dataclass(frozen=True)
class LoadedTables:
    """A cleaned catalogue and ledger, plus the rejected ledger rows with their rejection reasons."""

    products: DataFrame
    transactions: DataFrame
    rejected: DataFrame

    def dropped_rows(self) -> dict[str, int]:
        """Count the dropped rows by reason."""
        return dict(self.rejected.groupBy("reason").count().collect())


def load_tables(
    spark: SparkSession,
    products_path: Location,
    ledger_path: Location,
    input_format: InputFormat = InputFormat(),
) -> LoadedTables:
    """Read and clean a catalogue and a ledger. A missing file or column raises before any cleaning starts."""
    products, ledger = (
        input_format.apply(read_table(spark, path))
        for path in (products_path, ledger_path)
    )
    transactions = clean_transactions(ledger)
    return LoadedTables(
        clean_products(products), transactions, rejected_transactions(ledger)
    )


def read_input(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read ``name.csv`` from ``data_dir``, falling back to ``name.parquet`` if only that exists."""
    csv_path, parquet_path = (
        paths.join(paths.escape_glob(data_dir), f"{name}.{suffix}")
        for suffix in ("csv", "parquet")
    )
    only_parquet = paths.exists(spark, parquet_path) and not paths.exists(
        spark, csv_path
    )
    return read_table(spark, parquet_path if only_parquet else csv_path)


def read_inputs(spark: SparkSession, data_dir: Location) -> list[DataFrame]:
    """Read the catalogue and ledger from ``data_dir``, validating their files concurrently."""
    return run_together(
        spark,
        *[
            partial(read_input, spark, data_dir, name)
            for name in ("products", "transactions")
        ],
    )


def prepare_datasets(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location,
    input_format: InputFormat = InputFormat(),
) -> PreparedDatasets:
    """Check and clean ``products.csv`` and ``transactions.csv``, and write three Parquet tables.

    They are ``clean_products``, ``demand_features`` and ``inventory``. The ledger is parsed only once.
    """
    raw_products, raw_ledger = map(input_format.apply, read_inputs(spark, data_dir))
    ledger = clean_transactions(raw_ledger, keep_time=False)
    catalogue = clean_products(raw_products)
    products, features = run_together(
        spark,
        lambda: write_parquet(catalogue, output_dir, "clean_products"),
        lambda: write_parquet(
            demand_features(daily_sales(ledger)), output_dir, "demand_features"
        ),
    )
    inventory = write_parquet(
        current_stock(products, lifetime_sales(features)), output_dir, "inventory"
    )
    return PreparedDatasets(products, features, inventory)
