"""Job that writes a synthetic dataset to a data directory."""

import datetime as dt

from pyspark.sql import SparkSession

from shelfcast.operators.synthetic import generate_products, generate_transactions
from shelfcast.session import run_together
from shelfcast.sources import paths
from shelfcast.sources.paths import Location
from shelfcast.sources.tables import write_csv


def generate_dataset(
    spark: SparkSession,
    data_dir: Location,
    products: int,
    start: dt.date,
    end: dt.date,
    seed: int = 42,
) -> None:
    """Write ``products.csv`` and ``transactions.csv``. Files that are already there may be real, and are kept."""
    if paths.exists(
        spark,
        paths.join(
            paths.escape_glob(data_dir), "{products,transactions}.{csv,parquet}"
        ),
    ):
        raise FileExistsError(f"{data_dir} already holds a catalogue or a ledger")
    catalogue = generate_products(spark, products, seed)
    ledger = generate_transactions(catalogue, start, end, seed)
    run_together(
        spark,
        lambda: write_csv(catalogue, data_dir, "products"),
        lambda: write_csv(ledger, data_dir, "transactions"),
    )
