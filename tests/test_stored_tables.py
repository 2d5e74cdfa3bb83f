"""Tests that stored table updates apply each load exactly once, regardless of batching, retries or failures."""

from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import partitions
from shelfcast.operators.cleaning import clean_transactions
from shelfcast.operators.demand import daily_sales, demand_features
from shelfcast.plans import rerun, stored_sales
from shelfcast.plans.reports import ReportSettings
from shelfcast.plans.stored_catalogue import CATALOGUE, init_catalogue, upsert_catalogue
from shelfcast.queries import inputs, jobs_sql
from shelfcast.queries.inputs import TODAY
from shelfcast.queries.inputs_sql import DAILY_SALES
from shelfcast.sources import store as storing
from shelfcast.sources.inbox import QUARANTINED_FILES, read_inbox_folder
from shelfcast.sources.layouts import LEDGER_SCHEMA
from shelfcast.sources.store import TableStore
from shelfcast.streaming.ledger import update_daily_totals
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
    count_scanned_rows,
    stopping_before_commit,
)


def expected_daily_sales(data_dir):
    totals = {
        (product_id, date): sales
        for product_id, date, sales in connect_duckdb(data_dir)
        .sql(DAILY_SALES)
        .fetchall()
    }
    added_sales = Counter()
    for _, records in plain.get_accepted_files(
        pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist(), "transactions"
    ):
        for record in records:
            sold_at = plain.parse_timestamp(record["date"])
            units = plain.parse_int(record["sales"]) or 0
            if sold_at and record["product_id"] is not None and units >= 0:
                added_sales[record["product_id"], sold_at.date()] += units
    return [
        (*key, totals.get(key, 0) + added_sales[key], added_sales[key])
        for key in {*totals, *added_sales}
    ]


def test_each_file_is_ingested_exactly_once(spark, awkward_dir, tmp_path):
    store = TableStore(spark, tmp_path)
    files_df = inputs.read_table(spark, awkward_dir, "inbox_files")
    stored_sales.init_daily_sales(
        store, inputs.read_table(spark, awkward_dir, "sales_ledger")
    )
    stored_sales.append_ledger_files(store, files_df.filter("file_id > 500"))
    with stopping_before_commit():
        stored_sales.append_ledger_files(store, files_df)
    stored_sales.init_daily_sales(
        store, inputs.read_table(spark, awkward_dir, "sales_ledger")
    )
    stored_sales.append_ledger_files(store, files_df.union(files_df))
    stored_sales.append_ledger_files(store, files_df)

    assert_rows_equal(
        store.read(stored_sales.DAILY_SALES), expected_daily_sales(awkward_dir)
    )
    parsed_files = [
        (file, *plain.parse_inbox_file(file))
        for file in files_df.filter("kind = 'transactions'").toArrow().to_pylist()
    ]
    expected_seen = [
        (file["file_id"], len(records), not missing)
        for file, missing, records in parsed_files
    ]
    assert_rows_equal(store.read(stored_sales.SEEN_FILES), expected_seen)
    expected_quarantined = [
        (file["file_id"], missing, file["content"])
        for file, missing, _ in parsed_files
        if missing
    ]
    assert_rows_equal(store.read(QUARANTINED_FILES), expected_quarantined)


def test_incremental_features_handle_late_arriving_rows(spark, awkward_dir, tmp_path):
    store = TableStore(spark, tmp_path)
    ledger_df = inputs.read_table(spark, awkward_dir, "sales_ledger")
    loads = {
        f"load-{bucket}": ledger_df.filter(
            F.pmod(F.hash(*ledger_df.columns), 3) == bucket
        )
        for bucket in range(3)
    }
    stored_sales.update_demand_features(store, loads["load-2"], "load-2")
    with stopping_before_commit():
        stored_sales.update_demand_features(store, loads["load-1"], "load-1")
    for load_id, load_df in loads.items():
        stored_sales.update_demand_features(store, load_df, load_id)
    assert_matches_sql(
        store.read(stored_sales.DEMAND_FEATURES),
        connect_duckdb(awkward_dir),
        jobs_sql.DEMAND_FEATURES_INCREMENTAL,
    )


def test_catalogue_upsert_is_atomic(spark, awkward_dir, tmp_path):
    store = TableStore(spark, tmp_path)
    products_df, updates_df = (
        inputs.read_table(spark, awkward_dir, name)
        for name in ("products", "counted_products")
    )
    init_catalogue(store, products_df)
    for invalid_df in (
        updates_df.union(updates_df.limit(1)),
        updates_df.replace("new", None, "product_id"),
    ):
        with pytest.raises(ValueError, match="null or repeated product ids"):
            upsert_catalogue(store, invalid_df)
    with stopping_before_commit():
        upsert_catalogue(store, updates_df)
    assert_rows_equal(store.read(CATALOGUE), collect_sorted_rows(products_df))

    first_result_df = upsert_catalogue(store, updates_df)
    second_result_df = upsert_catalogue(store, updates_df)
    assert_rows_equal(
        second_result_df,
        [(*row[:-1], "unchanged") for row in collect_sorted_rows(first_result_df)],
    )


def test_rerun_is_idempotent_and_requires_stored_ledger(spark, awkward_dir, tmp_path):
    store = TableStore(spark, tmp_path / "ledger")
    settings = ReportSettings("naive", today=TODAY)
    products_df, ledger_df = (
        inputs.read_table(spark, awkward_dir, name)
        for name in ("products", "sales_ledger")
    )
    with stopping_before_commit():
        rerun.rerun_reports(store, products_df, tmp_path / "out", settings, ledger_df)
    with pytest.raises(FileNotFoundError, match="no stored ledger"):
        rerun.rerun_reports(store, products_df, tmp_path / "out", settings)
    for _ in range(2):
        reports = rerun.rerun_reports(
            store, products_df, tmp_path / "out", settings, ledger_df
        )
    assert store.read(rerun.LEDGER).count() == ledger_df.count()
    assert_matches_sql(
        reports.reorder_recommendations,
        connect_duckdb(awkward_dir),
        jobs_sql.FOCUS_REORDER_REPORT,
    )


def test_append_sales_keeps_distinct_same_day_loads_and_rejects_conflicting_load_id(
    spark, tmp_path
):
    def create_load_df(*quantities):
        return spark.createDataFrame(
            [
                ("2025-03-01", "a", None, float(quantity), TODAY)
                for quantity in quantities
            ],
            LEDGER_SCHEMA,
        )

    store = TableStore(spark, tmp_path)
    for load_df, load_id in [
        (create_load_df(1, 2), None),
        (create_load_df(4), None),
        (create_load_df(2, 1), None),
        *[(create_load_df(4), "till-2")] * 2,
    ]:
        rerun.append_sales(store, load_df, TODAY, load_id)
    with pytest.raises(ValueError, match="with other rows"):
        rerun.append_sales(store, create_load_df(5), TODAY, "till-2")
    assert_rows_equal(
        store.read(rerun.LEDGER).select("sales"), [(1.0,), (2.0,), (4.0,), (4.0,)]
    )


def test_files_are_deduplicated_by_path_and_content(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    totals = []
    for units_by_shop in ({"s1": 5, "s2": 7, "s3": 7}, {"s1": 100}, {}):
        for shop, units in units_by_shop.items():
            (tmp_path / shop).mkdir(exist_ok=True)
            (tmp_path / shop / "sales.csv").write_text(
                f"date,product_id,category,sales\n2025-03-01,a,x,{units}\n"
            )
        stored_sales.append_ledger_files(
            store, read_inbox_folder(spark, tmp_path / "s?", "transactions")
        )
        totals.append(store.read(stored_sales.DAILY_SALES).first().sales)
    assert totals == [19, 119, 119]


def test_weekly_load_scans_only_affected_month_partitions(spark, tmp_path):
    """Load the last week and a few late rows onto three years of sales for ten daily sellers and one slow mover."""
    ledger_df = spark.range(11 * 1096).selectExpr(
        "date_sub(date'2025-03-31', int(id div 11)) AS date",
        "string(id % 11) AS product_id",
        "'x' AS category",
        "id % 7 AS sales",
        "date'2025-04-01' AS load_date",
        "id div 11 < 7 OR id div 11 = 40 AS weekly",
    )
    ledger_df = ledger_df.filter("product_id > '0' OR dayofyear(date) % 30 = 0")
    store = TableStore(spark, tmp_path)
    backfill_df = ledger_df.filter("NOT weekly")
    weekly_df = ledger_df.filter("weekly")
    stored_sales.update_demand_features(store, backfill_df, "backlog")
    update_daily_totals(store, backfill_df, "backlog-totals")
    assert (
        count_scanned_rows(
            spark,
            lambda: update_daily_totals(store, weekly_df, "weekly-totals"),
            tmp_path,
        )
        == 0
    )
    scanned_rows = count_scanned_rows(
        spark,
        lambda: stored_sales.update_demand_features(store, weekly_df, "weekly"),
        tmp_path,
    )
    assert 0 < scanned_rows < 11 * 59
    expected_df = demand_features(daily_sales(clean_transactions(ledger_df)))
    assert_rows_equal(
        store.read(stored_sales.DEMAND_FEATURES).drop("last_load_date"),
        collect_sorted_rows(expected_df),
    )


def test_large_backfill_avoids_shuffle_by_month_and_full_table_join(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(partitions, "FILE_BYTES_PER_TASK", 500)
    spark.range(10 * 181, numPartitions=1).selectExpr(
        "date_add(date'2025-01-01', int(id div 10)) AS date",
        "string(id % 10) AS product_id",
        "'x' AS category",
        "id % 7 AS sales",
        "date'2025-07-01' AS load_date",
    ).write.parquet(str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    store = TableStore(spark, tmp_path / "store")
    stored_sales.update_demand_features(
        store, ledger_df.filter("date != '2025-06-20'"), "backlog"
    )
    assert (
        len(list(tmp_path.glob("store/demand_features/*/_month=2025-01-01/*.parquet")))
        > 1
    )
    stored_sales.update_demand_features(
        store, ledger_df.filter("date = '2025-06-20'"), "late"
    )
    with mock.patch.object(storing, "_matching", wraps=storing._matching) as join_spy:
        features_df = store.read(stored_sales.DEMAND_FEATURES)
    assert join_spy.call_args.args[1].count() == 10 * 29
    assert_rows_equal(
        features_df.drop("last_load_date"),
        collect_sorted_rows(
            demand_features(daily_sales(clean_transactions(ledger_df)))
        ),
    )
