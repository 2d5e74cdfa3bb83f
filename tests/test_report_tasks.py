"""Tests that the report job sets its own input split size, regardless of how the session was created."""

import pytest

from shelfcast.plans import reports
from shelfcast.queries import inputs

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_ledger_aggregation_uses_small_splits_and_restores_session_config(
    spark, awkward_dir, monkeypatch, tmp_path
):
    def raise_with_split_size(daily_df):
        raise InterruptedError(
            f"splits of {spark.conf.get(MAX_PARTITION_BYTES_KEY, None)}"
        )

    monkeypatch.setattr(reports, "lifetime_sales", raise_with_split_size)
    products_df, ledger_df = (
        inputs.read_table(spark, awkward_dir, name)
        for name in ("products", "sales_ledger")
    )
    with pytest.raises(InterruptedError, match="splits of 16m"):
        reports.write_inventory_reports(
            products_df, ledger_df, tmp_path, reports.ReportSettings("naive")
        )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
