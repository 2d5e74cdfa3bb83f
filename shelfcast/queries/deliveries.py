"""Queries that validate and read the incoming CSV files in the inbox."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import deliveries
from shelfcast.queries import inputs
from shelfcast.sources import inbox


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file has the required columns for its file type."""
    return inbox.validate_files(inputs.read_table(spark, data_dir, "inbox_files"))


def rejected_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files rejected by the three readers below, with their missing columns."""
    return inbox.rejected_files(inputs.read_table(spark, data_dir, "inbox_files"))


def read_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid ledger files into one typed DataFrame."""
    return deliveries.read_ledger_files(
        inputs.read_table(spark, data_dir, "inbox_files")
    )


def read_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid catalogue files, cleaning each file independently."""
    return deliveries.read_catalogue_files(
        inputs.read_table(spark, data_dir, "inbox_files")
    )


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid stock snapshot files into one DataFrame of string columns."""
    return deliveries.read_snapshot_files(
        inputs.read_table(spark, data_dir, "inbox_files")
    )
