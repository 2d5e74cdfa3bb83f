"""Parse files delivered to an inbox into DataFrames. Files that lack required columns contribute no rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_timestamp
from shelfcast.functions.numbers import finite_or_null, parse_number
from shelfcast.operators.cleaning import FILLED_COLUMNS, impute_products, cast_products
from shelfcast.sources.inbox import read_records
from shelfcast.sources.layouts import (
    CATALOGUE_COLUMNS,
    EXPORT_HEADERS,
    LEDGER_COLUMNS,
    OPTIONAL_CATALOGUE_COLUMNS,
)


def read_ledger_files(files: DataFrame) -> DataFrame:
    """Parse delivered ledger files without dropping any records; unparseable values become null."""
    records = read_records(files, "transactions", LEDGER_COLUMNS).select(
        "file_id", *LEDGER_COLUMNS
    )
    parsed = records.withColumns(
        {
            "date": parse_iso_timestamp(F.col("date")),
            "sales": parse_number(F.col("sales")),
        }
    )
    return parsed.withColumn("sales", finite_or_null(F.col("sales")))


def read_catalogue_files(files: DataFrame) -> DataFrame:
    """Clean each delivered catalogue file independently, imputing nulls with per-file medians.

    A column without any valid number in a file stays null, as does ``current_stock`` in files that lack it. Each
    window partition holds the records of one file, which was ingested as a single value and is thus bounded in size.
    """
    columns = (*CATALOGUE_COLUMNS, *OPTIONAL_CATALOGUE_COLUMNS)
    parsed = cast_products(read_records(files, "products", columns))
    parsed = parsed.withColumn(
        "current_stock", F.when(F.col("file_has.current_stock"), F.col("current_stock"))
    )
    medians = {
        name: F.median(name).over(Window.partitionBy("file_id"))
        for name in FILLED_COLUMNS
    }
    return impute_products(parsed.select("file_id", *columns), medians)


def read_snapshot_files(files: DataFrame) -> DataFrame:
    """Read delivered stock exports as strings with canonical column names, numbering the records within each file."""
    return read_records(files, "snapshot", EXPORT_HEADERS).drop(
        "received_at", "file_has"
    )
