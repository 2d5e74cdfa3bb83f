import datetime as dt
from collections import Counter

import numpy as np

from shelfcast.operators import snapshot
from shelfcast.operators.hot_keys import skew_join_by_product
from shelfcast.queries import exports, inputs
from shelfcast.queries.exports_sql import TYPE_SNAPSHOT
from shelfcast.queries.inputs import TODAY
from tests.support import assert_rows_equal, day, collect_sorted_rows

LINE_SCHEMA = (
    "product_id string, date_received date, last_order_date date, sales_volume long"
)


def create_string_df(spark, headers, *records):
    schema = ", ".join(f"c{index} string" for index in range(len(headers)))
    return spark.createDataFrame(list(records), schema).toDF(*headers)


def test_normalize_headers_trims_whitespace_and_prefers_correct_spelling(spark):
    def get_normalized_columns(*headers):
        return snapshot.normalize_headers(create_string_df(spark, headers)).columns

    assert get_normalized_columns(" Product_ID\xa0", "Catagory ", " Shelf.No ") == [
        "product_id",
        "category",
        "Shelf.No",
    ]
    assert get_normalized_columns("Catagory", "Category", "Status", " Status") == [
        "Catagory",
        "category",
        "status",
        "status_3",
    ]


def test_repair_rules_skip_missing_columns(spark):
    parsed_df = snapshot.parse_snapshot(
        create_string_df(
            spark, ["Category", "Stock_Quantity", "a.note"], (" ", "-3.9", " x")
        )
    )
    assert_rows_equal(snapshot.repair_snapshot(parsed_df), [(" ", 0, " x")])
    assert_rows_equal(
        snapshot.audit_repairs(parsed_df), [("neg_stock_quantity_to_zero", 1)]
    )
    assert_rows_equal(snapshot.audit_repairs(parsed_df.drop("stock_quantity")), [])


def test_snapshot_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = inputs.repaired_snapshot(spark, awkward_dir)
    assert_rows_equal(
        snapshot.repair_snapshot(snapshot.parse_snapshot(cleaned_df)),
        collect_sorted_rows(cleaned_df),
    )


def test_logs_low_stock_and_expiring_row_counts(spark, awkward_dir, caplog):
    with caplog.at_level("INFO", exports.logger.name):
        low_stock_df = exports.low_stock(spark, awkward_dir)
        expiring_df = exports.expiring_soon(spark, awkward_dir)
    assert [int(message.split()[0]) for message in caplog.messages] == [
        low_stock_df.count(),
        expiring_df.count(),
    ]


def test_skew_join_result_is_independent_of_hot_key_limit(spark):
    lines_df = spark.createDataFrame(
        [
            (product_id,)
            for product_id in ["hot"] * 5 + [None] * 2 + ["rare", "unknown"]
        ],
        "product_id string",
    )
    counts_df = spark.createDataFrame(
        [("hot", 5), (None, 2), ("rare", 1)], "product_id string, n_rows long"
    )
    for max_hot_keys in (0, 1, 2, 9):
        assert_rows_equal(
            skew_join_by_product(lines_df, counts_df, max_hot_keys),
            [("hot", 5)] * 5 + [(None, 2)] * 2 + [("rare", 1), ("unknown", None)],
        )


def assert_sales_allocation(ledger_rows, snapshot_rows):
    """Assert that each day gets at least its floored share, sales stay within their date ranges, and totals match."""
    min_sales, expected_totals = {}, Counter()
    for product_id, category, date_received, last_order_date, volume in snapshot_rows:
        if volume > 0:
            start_date, end_date = sorted(
                [date_received or day("2025-01-01"), last_order_date or TODAY]
            )
            dates = [
                start_date + dt.timedelta(offset)
                for offset in range((end_date - start_date).days + 1)
            ]
            weights = [13 if date.weekday() >= 5 else 10 for date in dates]
            total_weight = sum(weights)
            expected_totals[product_id, category] += volume
            for date, weight in zip(dates, weights):
                min_sales[date, product_id, category] = (
                    min_sales.get((date, product_id, category), 0)
                    + volume * weight // total_weight
                )
    actual_sales, actual_totals = Counter(), Counter()
    for date, product_id, category, sales in ledger_rows:
        assert sales > 0
        actual_sales[date, product_id, category] += sales
        actual_totals[product_id, category] += sales
    assert actual_totals == expected_totals and actual_sales.keys() <= min_sales.keys()
    assert all(actual_sales[key] >= share for key, share in min_sales.items())
