import os

from shelfcast.operators import demand, partitions, stock
from shelfcast.queries import ledger
from tests.support import (
    DAILY_SCHEMA,
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_dir,
    build_daily_rows,
)


def test_rolling_means_use_row_based_windows(spark):
    daily_df = spark.createDataFrame(
        build_daily_rows("a", [4, 0, 8, 6], offsets=[0, 1, 4, 8]), DAILY_SCHEMA
    )
    features = demand.demand_features(daily_df, windows=[3]).select(
        "sales", "rolling_3", "cumulative", "lag_1"
    )
    assert_rows_equal(
        features,
        [(4, 4.0, 4, None), (0, 2.0, 4, 4), (8, 4.0, 12, 0), (6, 14 / 3, 18, 8)],
    )


def test_missing_dates_are_filled_with_zero_sales(spark):
    daily_df = spark.createDataFrame(
        build_daily_rows("a", [6, 3], offsets=[0, 3]), DAILY_SCHEMA
    )
    features = demand.demand_features(demand.fill_missing_dates(daily_df), windows=[3])
    assert_rows_equal(
        features.select("rolling_3", "observed"),
        [(6.0, True), (3.0, False), (2.0, False), (1.0, True)],
    )


def test_fast_velocity_threshold_is_inclusive(spark):
    series = {
        "rising": [1, 1, 1, 5, 7],
        "edge": [7, 7, 13, 13],
        "thirds": [2, 6, 7],
        "short": [3, 9],
        "idle": [0, 0, 0],
    }
    daily_df = spark.createDataFrame(
        [row for pid in series for row in build_daily_rows(pid, series[pid])],
        DAILY_SCHEMA,
    )
    assert_rows_equal(
        demand.velocity(daily_df, window=2),
        [
            ("rising", 2.0, "fast"),
            ("edge", 1.3, "fast"),
            ("thirds", 1.3, "fast"),
            ("short", 1.0, "slow"),
            ("idle", 0.0, "slow"),
        ],
    )


def test_current_stock_falls_back_to_book_stock_without_physical_count(spark):
    products_df = spark.createDataFrame(
        [("a", 100, 55), ("b", 100, None), ("c", 100, -3)],
        "product_id string, initial_stock long, current_stock long",
    )
    totals_df = spark.createDataFrame(
        [("a", 30), ("b", 130), ("stray", 1)], "product_id string, sales long"
    )
    columns = ("product_id", "total_sales_to_date", "current_stock")
    book_df, counted_df = (
        stock.current_stock(df, totals_df)
        for df in (products_df.drop("current_stock"), products_df)
    )
    assert_rows_equal(
        book_df.select(*columns), [("a", 30, 70), ("b", 130, 0), ("c", 0, 100)]
    )
    assert_rows_equal(
        counted_df.select(*columns), [("a", 30, 55), ("b", 130, 0), ("c", 0, 0)]
    )


def test_date_fill_partitions_scale_with_input_size_without_changing_results(
    spark, monkeypatch
):
    sample_dir = get_sample_dir("sf0.001")
    expected = collect_sorted_rows(ledger.calendar_demand_features(spark, sample_dir))
    monkeypatch.setattr(
        partitions,
        "FILE_BYTES_PER_TASK",
        os.path.getsize(f"{sample_dir}/sales_ledger.parquet") / 20,
    )
    features = ledger.calendar_demand_features(spark, sample_dir)
    assert (
        features.rdd.getNumPartitions() >= 20
        and collect_sorted_rows(features) == expected
    )
