"""Job that splits raw purchase orders into a clean table and a quarantine table."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.operators.orders import rejected_orders, parse_orders, valid_orders
from shelfcast.session import run_together
from shelfcast.sources.paths import Location
from shelfcast.sources.tables import write_parquet


@dataclass(frozen=True)
class CleanedOrders:
    """Parsed received and open orders, and rejected orders with raw values and reasons, read back from Parquet."""

    orders: DataFrame
    quarantine: DataFrame


def clean_orders(
    raw_orders: DataFrame, output_dir: Location, today: dt.date
) -> CleanedOrders:
    """Write ``clean_orders.parquet`` and ``rejected_orders.parquet``. Missing columns raise before any write."""
    valid = valid_orders(parse_orders(raw_orders, today))
    rejected = rejected_orders(raw_orders, today)
    return CleanedOrders(
        *run_together(
            raw_orders.sparkSession,
            lambda: write_parquet(valid, output_dir, "clean_orders"),
            lambda: write_parquet(rejected, output_dir, "rejected_orders"),
        )
    )
