"""Tests that approximate results stay within their documented error bounds of a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.bootstrap import category_stock_bootstrap
from shelfcast.operators.clusters import cluster_profiles
from shelfcast.operators.sketches import approx_active_products, approx_best_sellers
from shelfcast.queries import exports, ledger
from shelfcast.queries.exports_sql import CLEAN_SNAPSHOT
from shelfcast.queries.inputs_sql import CLEAN_TRANSACTIONS, DAILY_SALES
from shelfcast.queries.ledger_sql import MONTHLY_SALES
from tests.support import (
    assert_rows_equal,
    day,
    collect_sorted_rows,
    get_sample_dir,
    get_series_by_product,
)

PROFILE_SCHEMA = "product_id string, profile array<double>"


def test_approx_active_products_are_within_tolerance(spark, data_dir, database):
    monthly_rows = database.sql(
        "SELECT category, CAST(date_trunc('month', date) AS DATE), sum(sales), list(DISTINCT product_id)"
        f" FROM ({CLEAN_TRANSACTIONS}) WHERE sales > 0 GROUP BY 1, 2"
    ).fetchall()
    estimates = {
        (category, month): metrics
        for category, month, *metrics in collect_sorted_rows(
            ledger.approx_active_products(spark, data_dir)
        )
    }
    assert len(estimates) == len(monthly_rows)
    for category, month, units, month_ids in monthly_rows:
        trailing_year_ids = {
            pid
            for c, m, _, product_ids in monthly_rows
            if c == category and month.replace(year=month.year - 1) < m <= month
            for pid in product_ids
        }
        assert estimates[category, month] == [
            units,
            *[
                pytest.approx(len(ids), rel=0.05, abs=2)
                for ids in (month_ids, trailing_year_ids)
            ],
        ]


def test_approx_active_products_are_within_tolerance_at_high_cardinality(spark):
    sales_df = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("product_id"),
        F.add_months(
            F.lit(day("2024-01-05")), F.floor(F.col("id") / 150_000).cast("int")
        ).alias("date"),
        F.lit("all").alias("category"),
        F.lit(1).alias("sales"),
    )
    estimates = collect_sorted_rows(
        approx_active_products(sales_df).select("month", "n_products", "n_products_12m")
    )
    np.testing.assert_allclose(
        [row[1:] for row in estimates],
        [(150_000, 150_000), (150_000, 200_000)],
        rtol=0.05,
    )


def test_approx_demand_quantiles_are_within_rank_error(spark, data_dir, database):
    joined_sql = f"({DAILY_SALES}) JOIN products USING (product_id)"
    sales = dict(
        database.sql(
            f"SELECT category, list(sales ORDER BY sales) FROM {joined_sql} GROUP BY 1"
        ).fetchall()
    )
    estimates = collect_sorted_rows(ledger.approx_demand_quantiles(spark, data_dir))
    assert len(estimates) == len(sales)
    for category, count, max_sales, *percentiles in estimates:
        assert (count, max_sales, percentiles) == (
            len(sales[category]),
            sales[category][-1],
            sorted(percentiles),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            acceptable_values = [
                value
                for rank, value in enumerate(sales[category], 1)
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]
            assert estimate in acceptable_values


def assert_best_sellers(best_sellers, monthly_sales):
    totals = {}
    for _, month, units in monthly_sales:
        totals[month] = totals.get(month, 0) + units
    exact_units = {(month, pid): units for pid, month, units in monthly_sales}
    required_keys = {
        key
        for key, units in exact_units.items()
        if units and units >= 0.001 * totals[key[0]]
    }
    assert required_keys and required_keys <= {
        (month, pid) for month, pid, *_ in best_sellers
    }
    for month, pid, units, month_units in best_sellers:
        assert month_units == totals[month] > 0
        assert (
            exact_units[month, pid]
            >= 0.0005 * month_units
            >= abs(units - exact_units[month, pid])
        )


def test_approx_best_sellers_are_within_tolerance(spark, data_dir, database):
    assert_best_sellers(
        collect_sorted_rows(ledger.approx_best_sellers(spark, data_dir)),
        database.sql(MONTHLY_SALES).fetchall(),
    )


def test_approx_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    rank = F.floor(F.pow(50_000, F.pmod(F.xxhash64("id"), 10**6) / 10**6))
    sales_df = spark.range(1_200_000, numPartitions=2).select(
        rank.cast("string").alias("product_id"),
        F.add_months(F.lit(day("2024-01-01")), (F.col("id") % 2).cast("int")).alias(
            "date"
        ),
        (1 + rank % 9).alias("sales"),
    )
    assert_best_sellers(
        collect_sorted_rows(approx_best_sellers(sales_df)),
        collect_sorted_rows(sales_df.groupBy("product_id", "date").sum("sales")),
    )


def assert_bootstrap_intervals(intervals, stock_by_category):
    assert len(intervals) == len(stock_by_category)
    for category, count, mean, lower, upper in intervals:
        stock = stock_by_category[category]
        assert (count, mean) == (len(stock), pytest.approx(np.mean(stock)))
        assert min(stock) <= lower <= upper <= max(stock)
        if count >= 30:
            resampled_means = (
                np.random.default_rng(0).choice(stock, (20_000, count)).mean(axis=1)
            )
            bounds = np.percentile(resampled_means, [0.5, 6, 94, 99.5]) + [
                -1e-9,
                1e-9,
                -1e-9,
                1e-9,
            ]
            assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_bootstrap_intervals_are_within_tolerance(spark, data_dir, database):
    stock = dict(
        database.sql(
            f"SELECT category, list(stock_quantity) FROM ({CLEAN_SNAPSHOT}) GROUP BY 1"
        ).fetchall()
    )
    assert_bootstrap_intervals(
        collect_sorted_rows(exports.category_stock_bootstrap(spark, data_dir)), stock
    )


def test_bootstrap_with_many_blocks_is_accurate_and_deterministic(spark):
    stock = {
        "skewed": [units**3 for units in range(400)],
        "spike": [0] * 29 + [9999],
        "one": [7],
        "flat": [3] * 40,
    }
    stock_df = spark.createDataFrame(
        [(category, units) for category in stock for units in stock[category]],
        "category string, stock_quantity long",
    )
    intervals = collect_sorted_rows(
        category_stock_bootstrap(stock_df, values_per_block=20)
    )
    assert_bootstrap_intervals(intervals, stock)
    assert intervals == collect_sorted_rows(
        category_stock_bootstrap(stock_df.repartition(5), values_per_block=20)
    )


def assert_clusters(clustered_pdf, n_clusters):
    """Validate cluster assignments and return the ratio of within-cluster to total sum of squares."""
    points = np.stack(clustered_pdf.profile)
    labels = clustered_pdf.cluster.to_numpy()
    assert set(labels) == set(range(n_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(n_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clustered_pdf.distance, distances[np.arange(len(points)), labels], atol=1e-10
    )
    assert (clustered_pdf.distance <= distances.min(axis=1) + 1e-10).mean() >= 0.98
    assert len(set(zip(map(tuple, points), labels))) == len(set(map(tuple, points)))
    return (clustered_pdf.distance**2).sum() / max(
        ((points - points.mean(axis=0)) ** 2).sum(), 1e-12
    )


def test_weekly_pattern_clusters(spark, data_dir, database):
    clustered_df = ledger.weekly_pattern_clusters(spark, data_dir)
    expected_profiles = [
        (
            pid,
            list(
                np.bincount([date.weekday() for date in dates], sales, 7) / sum(sales)
            ),
        )
        for pid, (dates, sales) in get_series_by_product(database).items()
        if len(sales) >= 14 and sum(sales) > 0
    ]
    assert_rows_equal(clustered_df.select("product_id", "profile"), expected_profiles)
    unexplained_variance_ratio = assert_clusters(clustered_df.toPandas(), 4)
    assert unexplained_variance_ratio <= (
        0.75 if data_dir == get_sample_dir("sf0.01") else 1
    )


def test_clustering_is_deterministic_and_logs_non_convergence(spark, caplog):
    points = np.random.default_rng(0).dirichlet(np.ones(7), 6000).tolist()
    profiles_df = spark.createDataFrame(
        [(str(i), point) for i, point in enumerate(points)], PROFILE_SCHEMA
    )
    clustered_df = cluster_profiles(profiles_df)
    assert_clusters(clustered_df.toPandas(), 4)
    assert_rows_equal(
        cluster_profiles(profiles_df.repartition(3)), collect_sorted_rows(clustered_df)
    )
    assert "not settled" not in caplog.text
    cluster_profiles(profiles_df, max_passes=1)
    assert "not settled" in caplog.text


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_few_distinct_profiles_each_get_a_cluster(spark, distinct):
    points = np.eye(7)[[0] * 2000 + list(range(distinct))].tolist()
    profiles_df = spark.createDataFrame(
        [(str(i), point) for i, point in enumerate(points)], PROFILE_SCHEMA
    )
    assert assert_clusters(cluster_profiles(profiles_df).toPandas(), distinct) == 0
