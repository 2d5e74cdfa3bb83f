"""Tests for block-wise running totals against a single window per group."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators.ordering import descending_sort_key, with_running_total

COLUMN_EXPRESSIONS = (
    "id",
    "id % 7 AS amount",
    "if(id % 3 = 0, 'hot', nullif(concat('é\"', id % 40), 'é\"1')) AS label",
    "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('inf') WHEN 2 THEN double('-0.0') ELSE id % 11 / 3 END AS price",
    "date_add(date'2024-01-01', int(nullif(id % 30, 0))) AS day",
)


@pytest.mark.parametrize(
    "n_rows, by", [(0, []), (1, []), (5000, []), (5000, ["label"])]
)
def test_running_totals_match_window_function(spark, many_partitions, n_rows, by):
    df = spark.range(n_rows).selectExpr(*COLUMN_EXPRESSIONS)
    window = Window.partitionBy(*by)
    running_total = F.sum("amount").over(window.orderBy(F.desc("price"), "day", "id"))
    expected_df = df.select("*", running_total, F.sum("amount").over(window))
    actual_df = with_running_total(
        df, "amount", [descending_sort_key("price"), "day", "id"], by
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_rows_are_shuffled_once_with_constant_range_boundaries(
    spark, many_partitions, monkeypatch, capsys
):
    # Disable checkpointing so that a single plan shows the full lineage.
    monkeypatch.setattr("shelfcast.operators.ordering.checkpoint", lambda df: df)
    with_running_total(
        spark.range(5000).selectExpr(*COLUMN_EXPRESSIONS),
        "amount",
        [descending_sort_key("price"), "id"],
    ).explain("formatted")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    assert sum("label" in columns for columns in exchange_inputs) == 1
    assert "from_json" not in plan
