"""Tests for inbox CSV parsing against a character-by-character reference parser. Malformed files are synthetic."""

import itertools
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import ends_inside_quotes, split_fields, split_records
from shelfcast.operators.deliveries import (
    read_catalogue_files,
    read_ledger_files,
    read_snapshot_files,
)
from shelfcast.queries import deliveries
from shelfcast.sources.inbox import read_inbox_folder, rejected_files
from shelfcast.sources.layouts import EXPORT_HEADERS, INBOX_SCHEMA
from tests import plain
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def files(data_dir):
    return pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()


def test_csv_splitting_matches_reference_parser_for_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    texts += [f"\ufeff{text}" for text in texts[:800]] + ["\ufeff\ufeffa\n\ufeffb"]
    records = split_records(F.col("text"))
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(
        "text",
        F.transform(records, split_fields),
        ends_inside_quotes(F.try_element_at(records, F.lit(-1))),
    )
    for text, fields, has_unclosed_quote in parsed_df.collect():
        assert ([] if has_unclosed_quote else fields) == plain.parse_csv_records(
            text
        ), repr(text)


def test_large_fields_and_files_are_not_truncated(spark):
    long_id = 'say ""hi"",\r\n' * 200_000
    content = (
        f'date,product_id,category,sales\n2025-01-01,"{long_id}",x,1{"," * 100_000}\n'
    )
    content += "2025-01-02,a,x,2\n" * 200_000
    records_df = read_ledger_files(
        spark.createDataFrame([(1, "transactions", None, content)], INBOX_SCHEMA)
    )
    assert_rows_equal(
        records_df.groupBy(F.length("product_id"), "sales").count(),
        [(11 * 200_000, 1.0, 1), (1, 2.0, 200_000)],
    )


def test_input_file_validation(spark, data_dir, files):
    expected = []
    for file in files:
        missing, records = plain.parse_inbox_file(file)
        expected.append(
            (
                file["file_id"],
                file["kind"],
                len(records),
                missing,
                file["kind"] in plain.REQUIRED_COLUMNS and not missing,
            )
        )
    assert_rows_equal(deliveries.validate_input_files(spark, data_dir), expected)
    assert_rows_equal(
        deliveries.rejected_input_files(spark, data_dir),
        [row[:-1] for row in expected if not row[-1]],
    )


def test_read_ledger_files(spark, data_dir, files):
    expected = [
        (
            file["file_id"],
            plain.parse_timestamp(record["date"]),
            record["product_id"],
            record["category"],
            plain.parse_float(record["sales"]),
        )
        for file, records in plain.get_accepted_files(files, "transactions")
        for record in records
    ]
    assert_rows_equal(deliveries.read_ledger_files(spark, data_dir), expected)


def test_read_catalogue_files_imputes_per_file_medians(spark, data_dir, files):
    def impute_median(record, records, column, cast):
        valid_values = [
            value
            for other in records
            if (value := plain.parse_bounded_float(other[column])) is not None
        ]
        value = plain.parse_bounded_float(record[column])
        return (
            cast(statistics.median(valid_values) if value is None else value)
            if valid_values
            else None
        )

    expected = [
        (
            file["file_id"],
            record["product_id"],
            record["category"],
            *[
                impute_median(record, records, column, int)
                for column in ("lead_time", "reorder_level", "initial_stock")
            ],
            impute_median(record, records, "unit_cost", float),
            (expiry := plain.parse_timestamp(record.get("expiration_date")))
            and expiry.date(),
            (
                (plain.parse_int(record["current_stock"]) or 0)
                if "current_stock" in record
                else None
            ),
        )
        for file, records in plain.get_accepted_files(files, "products")
        for record in records
    ]
    assert_rows_equal(deliveries.read_catalogue_files(spark, data_dir), expected)


def test_read_snapshot_files(spark, data_dir, files):
    expected = [
        (file["file_id"], row_number, *map(record.get, EXPORT_HEADERS))
        for file, records in plain.get_accepted_files(files, "snapshot")
        for row_number, record in enumerate(records, 1)
    ]
    assert_rows_equal(deliveries.read_snapshot_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    "kind, read",
    [
        ("transactions", read_ledger_files),
        ("products", read_catalogue_files),
        ("snapshot", read_snapshot_files),
    ],
)
def test_inbox_folder_matches_inbox_table(spark, awkward_dir, tmp_path, kind, read):
    table_df = spark.read.parquet(f"{awkward_dir}/inbox_files.parquet").filter(
        F.col("kind") == kind
    )
    for file in table_df.collect():
        (tmp_path / f"store #{file.file_id} (50%).csv").write_bytes(
            file.content.encode()
        )
    folder_df = read_inbox_folder(spark, tmp_path, kind)
    assert {row.file_name for row in folder_df.collect()} == {
        path.name for path in tmp_path.iterdir()
    }
    assert_rows_equal(
        read(folder_df).drop("file_id"),
        collect_sorted_rows(read(table_df).drop("file_id")),
    )
    assert_rows_equal(
        rejected_files(folder_df).drop("file_id", "file_name"),
        collect_sorted_rows(rejected_files(table_df, kind).drop("file_id")),
    )
