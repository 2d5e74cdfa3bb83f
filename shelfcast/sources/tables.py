"""Read and write Parquet tables and CSV tables with headers. A table is a file, a folder of part files or a glob."""

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources import paths, published
from shelfcast.sources.csv_files import read_csv_text
from shelfcast.sources.paths import Location

# RFC 4180 quoting, with leading and trailing whitespace preserved on both read and write.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads a quoted empty field as null unless nullValue is non-empty, so use a Unicode noncharacter as a sentinel.
_CSV_KEEP_EMPTY_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\uffff"}

# Cap output CSV files at a size one task can handle, so they need no splitting when read back.
ROWS_PER_CSV_FILE = 2_000_000


def read_parquet(spark: SparkSession, path: Location) -> DataFrame:
    """Read a Parquet table, raising ``FileNotFoundError`` if it is missing."""
    return spark.read.parquet(paths.require_exists(spark, path))


def read_csv(
    spark: SparkSession, path: Location, keep_empty_text: bool = True
) -> DataFrame:
    """Read CSV with a header row into string columns, raising ``FileNotFoundError`` if it is missing.

    LF and CRLF line endings may be mixed. An empty field is null; a quoted empty field is an empty string if
    ``keep_empty_text`` is set. An unterminated quote or mismatched headers across part files raise ``ValueError``
    eagerly. Large files are split across tasks, even if they contain multiline values.
    """
    return read_csv_text(spark, paths.require_exists(spark, path), keep_empty_text)


def read_table(
    spark: SparkSession, path: Location, keep_empty_text: bool = True
) -> DataFrame:
    """Read Parquet if the path ends in ``.parquet``, otherwise read CSV with a header row into string columns."""
    if os.fspath(path).rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path)
    return read_csv(spark, path, keep_empty_text)


def read_export(spark: SparkSession, export: DataFrame | Location) -> DataFrame:
    """Read a grocery stock export from a path, or return a DataFrame as is. Empty CSV strings are read as null."""
    return (
        export
        if isinstance(export, DataFrame)
        else read_table(spark, export, keep_empty_text=False)
    )


def _write_output(
    spark: SparkSession, write_fn: Callable[[str], None], folder: Location, name: str
) -> str:
    """Write an output and return its path. Only part files may be replaced, never user-created files.

    The previous version stays in place until the new one is complete, then is renamed to ``_superseded-<time>-<name>``.
    """
    path = paths.join(folder, name)
    if not paths.exists(spark, paths.escape_glob(path)):
        write_fn(path)
        return path
    if paths.is_file(spark, path) or paths.count_names(spark, path) > paths.count_names(
        spark, path, "{part-,_,.}*"
    ):
        raise FileExistsError(
            f"{path} was not written by an earlier run, so it is not replaced"
        )
    staging_path = published.new_draft_name(folder)
    write_fn(staging_path)
    paths.rename(
        spark,
        path,
        paths.join(folder, f"_superseded-{dt.datetime.now():%Y%m%d_%H%M%S_%f}-{name}"),
    )
    paths.rename(spark, staging_path, path)
    return path


def write_csv(
    table: DataFrame,
    folder: Location,
    name: str,
    rows_per_file: int = ROWS_PER_CSV_FILE,
) -> DataFrame:
    """Write ``folder/name.csv``, replacing any previous version, and return a DataFrame that reads it back.

    Quotes, line breaks and surrounding whitespace survive the round trip, and an empty table keeps its header.
    """
    writer = table.write.options(
        **_CSV_OPTIONS, header=True, maxRecordsPerFile=rows_per_file
    )
    path = _write_output(table.sparkSession, writer.csv, folder, f"{name}.csv")
    return read_typed_csv(table.sparkSession, path, table.schema)


def read_typed_csv(
    spark: SparkSession, path: Location, schema: StructType
) -> DataFrame:
    """Read a table written by :func:`write_csv` using the given schema."""
    return spark.read.options(**_CSV_KEEP_EMPTY_OPTIONS).csv(
        paths.escape_glob(path), schema, header=True, multiLine=True
    )


def write_parquet(table: DataFrame, folder: Location, name: str) -> DataFrame:
    """Write ``folder/name.parquet``, replacing any previous version, and return a DataFrame that reads it back."""
    path = _write_output(
        table.sparkSession, table.write.parquet, folder, f"{name}.parquet"
    )
    return table.sparkSession.read.schema(table.schema).parquet(paths.escape_glob(path))
