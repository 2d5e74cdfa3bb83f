"""Streaming results match batch results regardless of micro-batch boundaries, ordering and restarts."""

import os
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.queries import inputs
from shelfcast.queries.inputs import TODAY
from shelfcast.queries.replenishment_sql import REORDER_RECOMMENDATIONS
from shelfcast.sources.inbox import QUARANTINED_FILES
from shelfcast.sources.layouts import LEDGER_SCHEMA
from shelfcast.sources.store import TableStore
from shelfcast.streaming import catalogue, ledger, products, results_sql, runner
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    day,
    stopping_before_commit,
)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Stream a table as three files plus an empty one, injecting one failure before a commit and one after."""

    def run_stream(
        process_batch, table_name="sales_ledger", read_stream=runner.ledger_stream
    ):
        landing_dir = tmp_path / "landing"
        store = TableStore(spark, tmp_path / "store")
        landing_dir.mkdir()
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        rows_per_file = len(source_table) // 3 + 1

        def write_input_file(index):
            pq.write_table(
                source_table.slice(index * rows_per_file, rows_per_file),
                landing_dir / f"{index}.parquet",
            )
            os.utime(landing_dir / f"{index}.parquet", (1e9 + index, 1e9 + index))

        def process_available_files(handler):
            runner.start(
                read_stream(spark, landing_dir, files_per_batch=1), handler, store
            ).awaitTermination()

        def fail_after_commit(*args):
            process_batch(*args)
            raise OSError("stopped after the commit")

        write_input_file(0)
        process_available_files(process_batch)
        for index in (1, 2, 3):
            write_input_file(index)
        with stopping_before_commit():
            process_available_files(process_batch)
        with pytest.raises(StreamingQueryException, match="stopped after the commit"):
            process_available_files(fail_after_commit)
        process_batch_spy = mock.Mock(side_effect=process_batch)
        process_available_files(process_batch_spy)
        assert process_batch_spy.call_count == 2
        return store

    return run_stream


@pytest.fixture
def database(awkward_dir):
    return connect_duckdb(awkward_dir)


@pytest.fixture
def cleaned(spark, awkward_dir):
    return inputs.catalogue(spark, awkward_dir)


def test_ingestion_matches_batch_sql(feed, database):
    store = feed(ledger.ingest_ledger)
    assert_matches_sql(
        ledger.count_ingested_rows(store), database, results_sql.INGEST_COUNTS
    )
    assert_matches_sql(
        store.read(ledger.CLEAN_LEDGER), database, results_sql.CLEAN_TRANSACTIONS
    )


def test_daily_totals_match_batch_sql(feed, database):
    assert_matches_sql(
        feed(ledger.update_daily_totals).read(ledger.DAILY_TOTALS),
        database,
        results_sql.DAILY_TOTALS,
    )


def test_ingests_file_with_old_modification_time(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    store = TableStore(spark, tmp_path / "store")
    landing_dir.mkdir()
    source_table = pq.read_table(f"{awkward_dir}/sales_ledger.parquet").slice(0, 10)
    for name, mtime in (("recent", 1.7e9), ("restored", 1e9)):
        pq.write_table(source_table, landing_dir / f"{name}.parquet")
        os.utime(landing_dir / f"{name}.parquet", (mtime, mtime))
        runner.start(
            runner.ledger_stream(spark, landing_dir), ledger.ingest_ledger, store
        ).awaitTermination()
    assert sum(row.n_rows for row in ledger.count_ingested_rows(store).collect()) == 20


def test_running_stream_processes_new_files(spark, awkward_dir, database, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store = TableStore(spark, tmp_path / "store")
    backlog_df, latest_df = inputs.split_weekly_loads(
        inputs.read_table(spark, awkward_dir, "sales_ledger"), "load_date", 2
    ).values()
    backlog_df.write.parquet(landing_dir)
    query = runner.start(
        runner.ledger_stream(spark, landing_dir),
        ledger.update_daily_totals,
        store,
        every="1 second",
    )
    try:
        query.processAllAvailable()
        latest_df.write.parquet(landing_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        store.read(ledger.DAILY_TOTALS), database, results_sql.DAILY_TOTALS
    )


def test_category_demand_matches_batch_sql(feed, database, cleaned):
    store = feed(partial(ledger.update_category_demand, products=cleaned))
    assert_matches_sql(
        store.read(ledger.CATEGORY_DEMAND), database, results_sql.CATEGORY_DEMAND
    )


def test_velocity_matches_batch_sql(feed, database):
    assert_matches_sql(
        feed(products.update_velocity).read(products.VELOCITY),
        database,
        results_sql.VELOCITY_LABELS,
    )


def test_reorder_recommendations_match_batch_sql(feed, database, cleaned):
    store = feed(partial(products.update_advice, products=cleaned, today=TODAY))
    assert_matches_sql(store.read(products.ADVICE), database, REORDER_RECOMMENDATIONS)


def test_stock_alerts_match_batch_sql(feed, database, cleaned):
    store = feed(partial(products.update_stock_alerts, products=cleaned))
    assert_matches_sql(
        products.get_stock_alerts(store), database, results_sql.STOCK_ALERTS
    )


def test_stock_alert_includes_full_load_date_and_excludes_later_dates(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    products_df = spark.createDataFrame(
        [("a", 100, 30)], "product_id string, initial_stock long, reorder_level long"
    )
    alerts = []
    for batch_id, (load_day, units) in enumerate(
        [(1, 60.0), (2, 10.0), (2, 5.0), (3, 20.0)]
    ):
        batch_df = spark.createDataFrame(
            [("2025-01-01", "a", None, units, day(f"2025-02-0{load_day}"))],
            LEDGER_SCHEMA,
        )
        products.update_stock_alerts(
            store, batch_df, f"batch-{batch_id}", products=products_df
        )
        alerts.append(
            [
                (alert.alert_date.day, alert.stock_at_alert)
                for alert in products.get_stock_alerts(store).collect()
            ]
        )
    assert alerts == [[], [(2, 30)], [(2, 25)], [(2, 25)]]


def test_live_catalogue_keeps_latest_records_and_quarantines_invalid_files(
    feed, awkward_dir
):
    store = feed(catalogue.update_live_catalogue, "inbox_files", runner.inbox_stream)
    files = pq.read_table(f"{awkward_dir}/inbox_files.parquet").to_pylist()
    assert_rows_equal(
        store.read(catalogue.LIVE_CATALOGUE).drop("record_no"),
        plain.get_latest_records(files),
    )
    rejected_ids = [
        (file["file_id"],)
        for file in files
        if file["kind"] == "snapshot" and plain.parse_inbox_file(file)[0]
    ]
    assert_rows_equal(store.read(QUARANTINED_FILES).select("file_id"), rejected_ids)
