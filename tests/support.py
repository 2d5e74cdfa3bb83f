"""Helpers shared by the tests."""

import datetime as dt
import math
import os
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries.inputs_sql import DAILY_SALES
from shelfcast.session import build_session

TABLES = (
    "products",
    "counted_products",
    "sales_ledger",
    "stock_snapshot",
    "inbox_files",
    "purchase_orders",
)
DAILY_SCHEMA = "product_id string, date date, sales bigint"
RAW_PRODUCTS_SCHEMA = "product_id string, category string, lead_time double, reorder_level double, initial_stock double, unit_cost double"


def create_local_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the directory's Parquet tables registered as views."""
    database = duckdb.connect()
    for name in TABLES:
        database.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return database


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def build_daily_rows(
    product_id: str, sales, start: str = "2024-01-01", offsets=None
) -> list[tuple]:
    """Build daily sales rows for one product, on consecutive days unless day offsets from the start are given."""
    offsets = range(len(sales)) if offsets is None else offsets
    return [
        (product_id, day(start) + dt.timedelta(days=int(days)), int(units))
        for days, units in zip(offsets, sales)
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    arrow_table = df.toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point differences due to summation order."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, database: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, data types and rows match the result of a DuckDB query."""
    result = database.sql(sql)
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    assert df.dtypes == [
        (name, spark_types.get(str(dtype), str(dtype).lower()))
        for name, dtype in zip(result.columns, result.types)
    ]
    assert_rows_equal(df, result.fetchall())


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        # Sort by non-float columns first so that floating-point rounding errors can't change the order.
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            repr(exact_values),
            [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
            repr(row),
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def get_series_by_product(
    database: duckdb.DuckDBPyConnection,
) -> dict[str, tuple[list[dt.date], list[int]]]:
    """Return each product's dates and daily sales, ordered by date."""
    sql = f"SELECT product_id, list(date ORDER BY date), list(sales ORDER BY date) FROM ({DAILY_SALES}) GROUP BY 1"
    return {
        product_id: (dates, sales)
        for product_id, dates, sales in database.sql(sql).fetchall()
    }


def count_scanned_rows(
    spark: SparkSession, action: Callable[[], object], directory: Path | str
) -> int:
    """Run an action and return the total number of rows output by its Parquet scans of a directory."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            as_java(store.executionsList(max(store.executionsCount() - 50, 0), 50))
        )

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    rows_by_scan = {}
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        action()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for exec_id in {
        execution.executionId() for execution in get_recent_executions()
    } - previous_ids:
        metrics = {
            entry.getKey(): entry.getValue()
            for entry in as_java(store.executionMetrics(exec_id)).entrySet()
        }
        for node in as_java(store.planGraph(exec_id).allNodes()):
            if node.name().startswith("Scan parquet") and str(directory) in node.desc():
                (key,) = (
                    m.accumulatorId()
                    for m in as_java(node.metrics())
                    if m.name() == "number of output rows"
                )
                rows_by_scan[key] = max(
                    rows_by_scan.get(key, 0),
                    int(metrics.get(key, "0").replace(",", "")),
                )
    return sum(rows_by_scan.values())


@contextmanager
def stopping_before_commit():
    """Inject a failure after rows are written but before the commit marker, and expect the block to raise it."""
    with mock.patch(
        "shelfcast.sources.paths.create_marker", side_effect=OSError("power cut")
    ):
        with pytest.raises(Exception, match="power cut"):
            yield
