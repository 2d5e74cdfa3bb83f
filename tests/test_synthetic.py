import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.synthetic import (
    CATEGORIES,
    generate_products,
    generate_transactions,
    seasonal_calendar,
)
from shelfcast.queries import catalogue
from tests.support import day, collect_sorted_rows


def test_synthetic_products_cover_expected_ranges(spark):
    products_pdf = generate_products(spark, 20_000).toPandas()
    assert products_pdf.product_id.is_unique and {"P0001", "P20000"} <= set(
        products_pdf.product_id
    )
    np.testing.assert_allclose(
        products_pdf.category.value_counts()[list(CATEGORIES)], 4000, atol=250
    )
    ranges_pdf = products_pdf[["lead_time", "reorder_level", "initial_stock"]].agg(
        ["min", "max"]
    )
    assert ranges_pdf.T.values.tolist() == [[2, 20], [20, 179], [100, 1499]]
    assert (
        products_pdf.unit_cost.between(3, 350).all()
        and (products_pdf.unit_cost == products_pdf.unit_cost.round(2)).all()
    )


def test_seasonal_factors_by_category_and_month(spark):
    categories_df = spark.createDataFrame(
        [(category,) for category in (*CATEGORIES, None)], "category string"
    )
    calendar_df = seasonal_calendar(
        categories_df, day("2024-01-01"), day("2024-12-31")
    ).where(F.dayofmonth("date") == 1)
    factors_df = calendar_df.groupBy("category").agg(
        F.sort_array(F.collect_list(F.struct("date", "seasonal_factor")))[
            "seasonal_factor"
        ]
    )
    assert dict(factors_df.collect()) == {
        "Electronics": [1.6] + [1.0] * 8 + [1.6] * 3,
        "Apparel": [1.0] * 2 + [1.4] * 3 + [1.0] * 7,
        "Grocery": [1.1] * 11 + [1.3],
        "Beauty": [1.0, 1.2] + [1.0] * 10,
        "Home": [1.0] * 12,
        None: [1.0] * 12,
    }
    with pytest.raises(ValueError, match="before it starts"):
        seasonal_calendar(categories_df, day("2024-01-02"), day("2024-01-01"))


def test_synthetic_demand_has_expected_level_seasonality_and_noise(spark):
    products_df = spark.range(500).selectExpr(
        "string(id) AS product_id", "'Beauty' AS category", "0.0D AS unit_cost"
    )
    ledger_df = generate_transactions(products_df, day("2024-02-01"), day("2024-02-28"))
    ledger_pdf = ledger_df.toPandas()
    noise = ledger_pdf.sales / (
        80
        * 1.2
        * (
            1
            + 0.2 * np.sin([2 * np.pi * (date.day - 1) / 7 for date in ledger_pdf.date])
        )
    )
    assert (noise.mean(), noise.std()) == pytest.approx((1, 0.2), abs=0.006)
    assert collect_sorted_rows(ledger_df) == collect_sorted_rows(
        generate_transactions(
            products_df.repartition(3), day("2024-02-01"), day("2024-02-28")
        )
    )


def test_generates_sales_for_every_catalogue_product(spark, data_dir, database):
    ledger_pdf = catalogue.generate_transactions(spark, data_dir).toPandas()
    assert set(ledger_pdf.product_id) == {
        product_id
        for (product_id,) in database.sql("SELECT product_id FROM products").fetchall()
    }
    assert (ledger_pdf.sales > 0).all() and not ledger_pdf.duplicated(
        ["product_id", "date"]
    ).any()
