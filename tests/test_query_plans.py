"""Tests for the physical plan properties that let queries scale to much larger ledgers."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.abc_classes import classify_abc
from shelfcast.queries import (
    catalogue,
    deliveries,
    exports,
    forecasting,
    inputs,
    ledger,
    replenishment,
    supply,
)
from shelfcast.sources.tables import read_csv
from tests.support import count_scanned_rows, get_sample_dir

# Maximum shuffles allowed per query when neither side of a join is small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    ledger.clean_transactions: 0,
    ledger.daily_sales: 1,
    ledger.calendar_demand_features: 2,
    ledger.velocity: 2,
    ledger.seasonality_strength: 2,
    catalogue.stock_vs_sales: 2,
    catalogue.stock_depletion: 3,
    forecasting.forecast_totals: 2,
    forecasting.forecast_additive: 2,
    forecasting.forecast_window_choice: 2,
    forecasting.backtest_naive: 2,
    replenishment.reorder_recommendations: 3,
    replenishment.largest_orders: 3,
    replenishment.stock_projection: 3,
    replenishment.reorder_level_review: 3,
    supply.reorder_with_deliveries: 5,
    supply.supplier_lead_times: 5,
    supply.stock_roll_forward: 3,
    supply.reorder_policy_replay: 3,
    exports.low_stock: 0,
    exports.top_stock: 0,
    exports.disaggregate_sales: 2,
    deliveries.read_ledger_files: 0,
    deliveries.read_snapshot_files: 0,
    deliveries.rejected_input_files: 0,
}
PYTHON_UDF_QUERIES = {
    ledger.seasonality_strength,
    forecasting.forecast_additive,
    supply.reorder_policy_replay,
}


def get_physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_shape(spark, many_partitions, capsys, query):
    plan = get_physical_plan(query(spark, get_sample_dir("sf0.001")), capsys)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") <= EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BroadcastExchange|EvalPython", plan
    )
    assert ("MapInArrow" in operators) == (query in PYTHON_UDF_QUERIES)
    scanned_tables = re.findall(r"^Location: .*/(\w+)\.parquet", plan, re.MULTILINE)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))


def test_scans_prune_unused_columns(spark, capsys):
    plan = get_physical_plan(
        replenishment.reorder_recommendations(spark, get_sample_dir("sf0.001")), capsys
    )
    assert "ReadSchema: struct<date:string,product_id:string,sales:double>" in plan
    assert "description" not in plan


def test_product_filter_is_pushed_down(spark, capsys):
    assert re.search(
        r"PushedFilters: .*In\(product_id",
        get_physical_plan(
            forecasting.forecast_demand(spark, get_sample_dir("sf0.001")), capsys
        ),
    )


@pytest.mark.parametrize(
    "query, name, scans",
    [
        (forecasting.model_performance, "sales_ledger", 1),
    ],
)
def test_jobs_avoid_redundant_input_scans(spark, query, name, scans):
    sample_dir = get_sample_dir("sf0.001")
    scanned_rows = count_scanned_rows(
        spark,
        lambda: query(spark, sample_dir).collect(),
        f"{sample_dir}/{name}.parquet",
    )
    assert (
        0 < scanned_rows <= scans * inputs.read_table(spark, sample_dir, name).count()
    )


def get_largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("task"), "*")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_classify_abc_avoids_skew_for_single_category_with_tied_revenues(
    spark, many_partitions
):
    products_df = spark.range(40_000).selectExpr(
        "string(id) AS product_id", "'all' AS category", "1.0D AS annual_revenue"
    )
    assert (
        get_largest_partition_share(
            classify_abc(products_df, by=["category"]).filter("cum_pct > 0")
        )
        < 0.5
    )


def test_read_csv_splits_records_once_and_unquotes_only_used_columns(
    spark, capsys, tmp_path
):
    (tmp_path / "sales.csv").write_text('a,b,c\n1,"x,y","z"\n2,,w\n')
    df = read_csv(spark, tmp_path / "sales.csv").filter("c = 'z'")
    pruned_plan = get_physical_plan(df.select("c"), capsys)
    full_plan = get_physical_plan(df, capsys)
    assert pruned_plan.count("regexp_extract_all(") == 1 and pruned_plan.count(
        "regexp_extract("
    ) < full_plan.count("regexp_extract(")
    assert df.collect() == [("1", "x,y", "z")]
