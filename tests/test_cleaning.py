import datetime as dt

import numpy as np
import pytest

from shelfcast.operators.cleaning import (
    clean_products,
    clean_transactions,
    rejected_transactions,
)
from shelfcast.operators.medians import exact_medians
from tests.support import RAW_PRODUCTS_SCHEMA, assert_rows_equal, collect_sorted_rows

LEDGER_SCHEMA = "date string, product_id string, category string, sales double"


def test_imputes_median_before_truncating_counts(spark):
    raw_rows = [
        ("a", "x", 5.0, 1.9, -1.9, 2.5),
        ("b", None, 10.0, 2.0, 0.0, 4.0),
        ("c", "x", None, float("nan"), 1e30, None),
    ]
    assert_rows_equal(
        clean_products(spark.createDataFrame(raw_rows, RAW_PRODUCTS_SCHEMA)),
        [
            ("a", "x", 5, 1, -1, 2.5),
            ("b", None, 10, 2, 0, 4.0),
            ("c", "x", 7, 1, 0, 3.25),
        ],
    )


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(ValueError, match=r"\['category', 'lead_time', 'unit_cost'\]"):
        clean_products(
            spark.createDataFrame([], RAW_PRODUCTS_SCHEMA).drop(
                "unit_cost", "lead_time", "category"
            )
        )
    with pytest.raises(ValueError, match=r"\['date', 'sales'\]"):
        clean_transactions(
            spark.createDataFrame([], LEDGER_SCHEMA).drop("sales", "date")
        )


def test_numeric_column_without_valid_values_raises(spark):
    products_df = spark.createDataFrame(
        [("a", "x", None, 1.0, 1.0, float("inf"))], RAW_PRODUCTS_SCHEMA
    )
    with pytest.raises(
        ValueError, match=r"only missing values in \['lead_time', 'unit_cost'\]"
    ):
        clean_products(products_df)


def test_ledger_rows_are_cleaned_or_rejected_with_first_validation_error(spark):
    ledger_df = spark.createDataFrame(
        [
            ("2024-01-01T08:30:00", "a", "x", 3.9),
            ("2024-01-01", "b", None, None),
            ("2024-01-01", "c", "x", -0.5),
            ("2024-01-01", "d", "x", -1.0),
            ("2024-01-01", None, "x", -1.0),
            ("junk", None, "x", -1.0),
        ],
        LEDGER_SCHEMA,
    )
    midnight = dt.datetime(2024, 1, 1)
    cleaned = clean_transactions(ledger_df)
    assert_rows_equal(
        cleaned,
        [
            (midnight.replace(hour=8, minute=30), "a", "x", 3),
            (midnight, "b", None, 0),
            (midnight, "c", "x", 0),
        ],
    )
    assert_rows_equal(clean_transactions(cleaned), collect_sorted_rows(cleaned))
    assert_rows_equal(
        rejected_transactions(ledger_df).select("date", "product_id", "reason"),
        [
            ("2024-01-01", "d", "negative_sales"),
            ("2024-01-01", None, "missing_id"),
            ("junk", None, "bad_date"),
        ],
    )


@pytest.mark.parametrize("count", [1, 2, 3000, 3001])
def test_medians_are_exact_regardless_of_distribution(spark, count):
    rng = np.random.default_rng(count)
    columns = {
        "spread": rng.normal(size=count) * 10.0 ** rng.integers(-300, 18, count),
        "crowded": 1e6 + rng.integers(0, 10**6, count) * 2.0**-32,
        "nested": 1 + 2.0 ** -rng.integers(12, 52, count),
        "tied": rng.integers(-1, 2, count).astype(float),
        "tiny": rng.integers(1, 50, count) * 1e-320,
    }
    records = [
        (*values, None)
        for values in zip(*[column.tolist() for column in columns.values()])
    ]
    df = spark.createDataFrame(
        records, ", ".join(f"{name} double" for name in [*columns, "absent"])
    )
    expected = {name: float(np.median(values)) for name, values in columns.items()}
    assert exact_medians(df, df.columns) == {**expected, "absent": None}
