import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models import stl
from shelfcast.operators.seasonality import seasonal_decomposition, seasonality_strength
from shelfcast.operators.series import map_series
from shelfcast.queries import ledger
from tests import plain
from tests.support import (
    DAILY_SCHEMA,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
    get_series_by_product,
    build_daily_rows,
)

WEEKLY_PATTERN = np.array([3, 1, 4, 1, 5, 9, 2])


def test_decomposition_and_strength_match_reference_implementation(spark, awkward_dir):
    components_pdf = (
        ledger.seasonal_decomposition(spark, awkward_dir).toPandas().sort_values("date")
    )
    strengths = dict(
        collect_sorted_rows(ledger.seasonality_strength(spark, awkward_dir))
    )
    series = get_series_by_product(connect_duckdb(awkward_dir))
    assert set(strengths) == set(series)
    for product_id, (dates, sales) in series.items():
        product_pdf = components_pdf[components_pdf.product_id == product_id]
        if len(sales) < 14:
            assert product_pdf.empty and strengths[product_id] == 0
            continue
        trend, seasonal = plain.weekly_stl(sales)
        assert (list(product_pdf.date), list(product_pdf.sales)) == (dates, sales)
        expected = np.column_stack(
            [trend, seasonal, np.subtract(sales, trend) - seasonal]
        )
        np.testing.assert_allclose(
            product_pdf[["trend", "seasonal", "remainder"]], expected, rtol=0, atol=1e-6
        )
        assert strengths[product_id] == pytest.approx(
            np.var(seasonal) / np.var(sales) if np.var(sales) else 0, abs=1e-8
        )


def test_strength_of_periodic_short_and_constant_series(spark):
    series = {
        "weekly": np.tile(WEEKLY_PATTERN, 5),
        "two weeks": np.tile(WEEKLY_PATTERN, 2),
        "short": np.tile(WEEKLY_PATTERN, 2)[:13],
        "flat": [4] * 30,
    }
    daily_df = spark.createDataFrame(
        [row for name in series for row in build_daily_rows(name, series[name])],
        DAILY_SCHEMA,
    )
    assert_rows_equal(
        seasonality_strength(daily_df),
        [("weekly", 1.0), ("two weeks", 1.0), ("short", 0.0), ("flat", 0.0)],
    )


def test_outlier_is_assigned_to_remainder(spark):
    sales = (
        10 * np.tile(WEEKLY_PATTERN, 12)
        + np.arange(84)
        + np.random.default_rng(0).integers(0, 3, 84)
    )
    sales[40] += 1000
    daily_df = spark.createDataFrame(build_daily_rows("a", sales), DAILY_SCHEMA)
    components_pdf = seasonal_decomposition(daily_df).orderBy("date").toPandas()
    np.testing.assert_allclose(
        components_pdf[["trend", "seasonal"]].T,
        plain.weekly_stl(sales.tolist()),
        rtol=0,
        atol=1e-6,
    )
    # An outlier this large also downweights its neighbours, so a small part of it leaks into the STL fit.
    assert components_pdf.remainder[40] == pytest.approx(1000, rel=0.05)


def test_strength_with_custom_period(spark):
    daily_df = spark.createDataFrame(
        build_daily_rows("a", [1, 8, 3, 0] * 6), DAILY_SCHEMA
    )
    assert_rows_equal(seasonality_strength(daily_df, period=4), [("a", 1.0)])
    with pytest.raises(ValueError, match="at least 2"):
        seasonality_strength(daily_df, period=1)


def test_strength_is_independent_of_dates_and_other_products(spark):
    rng = np.random.default_rng(1)
    sales = rng.poisson(3, 45)
    other_rows = [
        row
        for i in range(30)
        for row in build_daily_rows(f"b{i}", rng.poisson(9, 14 + i))
    ]
    single_product_df = spark.createDataFrame(
        build_daily_rows("a", sales), DAILY_SCHEMA
    )
    multi_product_df = spark.createDataFrame(
        build_daily_rows("a", sales, "1950-03-03", range(0, 135, 3)) + other_rows,
        DAILY_SCHEMA,
    )
    assert collect_sorted_rows(
        seasonality_strength(single_product_df)
    ) == collect_sorted_rows(
        seasonality_strength(multi_product_df).where("product_id = 'a'")
    )


def test_map_series_passes_complete_ordered_series(spark):
    """Use a single task with enough rows for several batches, including one series longer than a batch."""
    product_id = F.when(F.col("id") < 210_000, "m").otherwise(F.hex(F.col("id") % 1009))
    daily_df = spark.range(700_000).select(
        F.when(F.col("id") % 2 == 0, product_id)
        .otherwise(F.lower(product_id))
        .alias("product_id"),
        F.date_from_unix_date(F.col("id").cast("int")).alias("date"),
        F.col("id").alias("sales"),
    )

    def summarize_series(series):
        endpoints = {
            "first": series.sales[series.starts],
            "last": series.sales[series.lasts],
        }
        return {"product_id": series.product_ids, "n": series.lengths, **endpoints}

    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        summaries = collect_sorted_rows(
            map_series(
                daily_df,
                summarize_series,
                "product_id string, n long, first long, last long",
            )
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_rows_equal(
        daily_df.groupBy("product_id").agg(
            F.count("*"), F.min("sales"), F.max("sales")
        ),
        summaries,
    )


def test_batched_stl_matches_unbatched_and_reference_for_short_series():
    lengths = np.arange(14, 60)
    rng = np.random.default_rng(3)
    series = [rng.poisson(40, length).astype(float) for length in lengths]
    batched_components = np.split(
        np.array(stl.decompose(np.concatenate(series), lengths)),
        lengths.cumsum()[:-1],
        axis=1,
    )
    for sales, components in zip(series, batched_components):
        np.testing.assert_array_equal(
            components, stl.decompose(sales, np.array([len(sales)]))
        )
        np.testing.assert_allclose(
            components, plain.weekly_stl(sales.tolist()), rtol=0, atol=1e-6
        )


def test_loess_boundary_points_share_neighbour_window():
    ((_, neighbours, _),) = stl._Loess(np.arange(40, 72), 15).ends
    assert neighbours.size == 32 * 2 * 14
