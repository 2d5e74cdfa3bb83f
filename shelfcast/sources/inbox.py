"""Validation and parsing of incoming CSV files whose schemas vary by file.

An inbox is a table with one row per file: ``file_id``, ``kind``, ``received_at`` and the full ``content``.
Spark's CSV reader applies one header to an entire folder; this module validates and parses each file against its
own header. All parsing runs in the task that scans the file, without a shuffle or Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import ends_inside_quotes, split_fields, split_records
from shelfcast.functions.text import trimmed
from shelfcast.sources import paths
from shelfcast.sources.layouts import (
    CATALOGUE_COLUMNS,
    LEDGER_COLUMNS,
    MISSPELT_CATEGORY,
    REQUIRED_EXPORT_HEADERS,
)
from shelfcast.sources.paths import Location
from shelfcast.sources.store import Table

REQUIRED_HEADERS = {
    "products": CATALOGUE_COLUMNS,
    "transactions": LEDGER_COLUMNS,
    "snapshot": REQUIRED_EXPORT_HEADERS,
}

# Field values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Rejected files are stored with their full content so that they can be corrected and resubmitted.
QUARANTINED_FILES = Table(
    "quarantined_files", "file_id bigint, missing_columns array<string>, content string"
)


def read_inbox_folder(spark: SparkSession, folder: Location, kind: str) -> DataFrame:
    """Read a folder of CSV files of one kind as an inbox, with an additional ``file_name`` column.

    ``file_id`` is a hash of the file's full path and content. A redelivered file therefore keeps its ID, while a
    file with the same name in another folder, or with different content, gets a new one.
    """
    binary_df = spark.read.format("binaryFile").load(
        paths.require_exists(spark, folder)
    )

    def normalize_path(uri_col: str) -> Column:
        single_slash_uri = F.regexp_replace(uri_col, r"^(\w+):/+", "$1:/")
        return F.url_decode(
            F.replace(single_slash_uri, F.lit("+"), F.lit("%2B"))
        ).alias("path")

    non_empty_df = binary_df.select(
        normalize_path("_metadata.file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").cast("string").alias("content"),
    )
    # Spark lists zero-byte files but doesn't scan them. Add them back so that they are reported as rejected.
    zero_byte_df = (
        paths.listed_files(binary_df)
        .select(normalize_path("value"))
        .join(non_empty_df, "path", "left_anti")
    )
    return non_empty_df.unionByName(
        zero_byte_df.withColumn("content", F.lit("")), allowMissingColumns=True
    ).select(
        F.xxhash64("path", "content").alias("file_id"),
        F.lit(kind).alias("kind"),
        "received_at",
        "content",
        F.substring_index("path", "/", -1).alias("file_name"),
    )


def _parse_files(inbox_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` names, data ``records``, ``missing_columns`` and ``accepted`` flag.

    Callers select files inside a generator, because a pushed-down filter would repeat the split for every reference.
    """
    empty_array = F.array().cast("array<string>")
    lines, kind = F.col("lines"), F.col("kind")
    header_names = split_fields(F.get(lines, 0))
    header_names = F.when(
        kind == "snapshot", F.transform(header_names, trimmed)
    ).otherwise(header_names)
    required = F.coalesce(
        *[
            F.when(kind == name, F.lit(sorted(headers)))
            for name, headers in REQUIRED_HEADERS.items()
        ],
        empty_array,
    )
    return (
        inbox_df.withColumn("lines", split_records(F.col("content")))
        .withColumn("complete", ~ends_inside_quotes(F.try_element_at(lines, F.lit(-1))))
        .withColumns(
            {
                "header": F.when(F.col("complete"), header_names).otherwise(
                    empty_array
                ),
                "records": F.when(
                    F.col("complete"), F.slice(lines, 2, F.size(lines))
                ).otherwise(empty_array),
            }
        )
        .withColumn("missing_columns", F.array_except(required, F.col("header")))
        .withColumn(
            "accepted", kind.isin(*REQUIRED_HEADERS) & (F.size("missing_columns") == 0)
        )
    )


def validate_files(inbox_df: DataFrame, with_content: bool = False) -> DataFrame:
    """Return each file's data record count, missing columns and ``accepted`` flag.

    A file with an unclosed quote is considered truncated and treated as empty. Unknown kinds are always rejected.
    """
    validation_df = _parse_files(inbox_df).select(
        *[
            name
            for name in ("file_id", "file_name", "kind")
            if name in inbox_df.columns
        ],
        F.size("records").cast("bigint").alias("n_records"),
        "missing_columns",
        "accepted",
        "content",
    )
    return validation_df if with_content else validation_df.drop("content")


def rejected_files(
    inbox_df: DataFrame, kind: str | None = None, with_content: bool = False
) -> DataFrame:
    """Return the files that fail validation and their missing columns, optionally filtered by kind."""
    filtered_df = inbox_df if kind is None else inbox_df.filter(F.col("kind") == kind)
    rejected = F.when(~F.col("accepted"), F.array(F.struct("*")))
    return (
        validate_files(filtered_df, with_content)
        .select(F.inline(rejected))
        .drop("accepted")
    )


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the first header matching ``name``, or -1 if there is none."""
    use_misspelling = (name == "Category") & ~F.array_contains("header", name)
    return (
        F.array_position(
            "header", F.when(use_misspelling, MISSPELT_CATEGORY).otherwise(name)
        )
        - 1
    ).cast("int")


def read_records(inbox_df: DataFrame, kind: str, headers: Sequence[str]) -> DataFrame:
    """Return one row per data record in the accepted files of a kind, with the requested columns as strings.

    The output columns are ``file_id``, ``received_at``, ``record_no`` (one-based), the lowercased headers, and a
    ``file_has`` struct that flags which of the requested columns are present in the source file.
    """

    def get_field(position: Column) -> Column:
        value = F.get("fields", position)
        return F.when(~value.isin(*NULL_MARKERS), value)

    metadata_cols = ("file_id", "received_at")
    output_cols = [header.lower() for header in headers]
    records = F.posexplode(F.when(F.col("accepted"), F.col("records")))
    file_has = F.struct(
        *[
            (F.col("positions")[index] >= 0).alias(name)
            for index, name in enumerate(output_cols)
        ]
    )
    return (
        _parse_files(inbox_df.filter(F.col("kind") == kind))
        .withColumn("positions", F.transform(F.lit(list(headers)), _header_index))
        .select(*metadata_cols, "positions", records.alias("index", "record"))
        .withColumn("fields", split_fields(F.col("record")))
        # The single-element explode is an optimizer barrier: each record is split once, not per column and filter.
        .withColumn("values", F.explode(F.array(F.transform("positions", get_field))))
        .select(
            *metadata_cols,
            (F.col("index") + 1).cast("bigint").alias("record_no"),
            *[
                F.col("values")[index].alias(name)
                for index, name in enumerate(output_cols)
            ],
            file_has.alias("file_has"),
        )
    )
