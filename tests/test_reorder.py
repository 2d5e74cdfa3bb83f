import pytest

from shelfcast.models.weekday_mean import weekday_mean
from shelfcast.operators.forecast import forecast_demand, pack_paths, unpack_paths
from shelfcast.operators.reorder import recommend_reorders
from shelfcast.queries import catalogue, forecasting, inputs, replenishment
from shelfcast.queries.catalogue_sql import CURRENT_STOCK
from shelfcast.queries.inputs import TODAY
from tests import plain
from tests.support import assert_rows_equal, day, collect_sorted_rows

INVENTORY_SCHEMA = "product_id string, current_stock long, lead_time long, expiration_date date, reorder_level long"

# Each case pairs inputs (stock, lead time, expiry) with expected outputs (demand, quantity, flag, order date, waste).
# Today is 2024-04-01, the reorder level is 30, and the forecast is 10 units per day for 14 days.
CASES = {
    "order later": ((100, 5, None), (50, 0, False, day("2024-04-02"), None)),
    "order now": ((40, 5, None), (50, 20, True, day("2024-04-01"), None)),
    "never reaches the level": ((500, 5, None), (50, 0, False, None, None)),
    "lands on the level": ((80, 5, None), (50, 0, False, day("2024-04-01"), None)),
    "reaches the level on the last day": (
        (170, 5, None),
        (50, 0, False, day("2024-04-09"), None),
    ),
    "flagged without a quantity": (
        (70, 5, None),
        (50, 0, True, day("2024-04-01"), None),
    ),
    "expires within the lead time": (
        (100, 5, day("2024-04-04")),
        (30, 0, False, day("2024-04-02"), 70),
    ),
    "expires today": (
        (100, 5, day("2024-04-01")),
        (0, 0, False, day("2024-04-02"), None),
    ),
    "already expired": (
        (100, 5, day("2024-03-30")),
        (0, 0, False, day("2024-04-02"), None),
    ),
    "expires after the horizon": (
        (500, 5, day("2024-05-31")),
        (50, 0, False, None, 360),
    ),
    "lead time beyond the horizon": (
        (100, 20, None),
        (140, 68, True, day("2024-04-01"), None),
    ),
    "lead time of 0 counts as 1": (
        (5, 0, None),
        (10, 7, True, day("2024-04-01"), None),
    ),
}


def create_forecasts_df(spark, product_ids, values=(10.0,) * 14):
    rows = [(product_id, day("2024-03-31"), list(values)) for product_id in product_ids]
    return unpack_paths(
        spark.createDataFrame(
            rows, "product_id string, last_date date, forecast array<double>"
        )
    )


def test_reorder_rule_boundary_cases(spark):
    inventory_df = spark.createDataFrame(
        [(name, *case_inputs, 30) for name, (case_inputs, _) in CASES.items()],
        INVENTORY_SCHEMA,
    )
    recommendations_df = recommend_reorders(
        inventory_df, create_forecasts_df(spark, CASES), day("2024-04-01")
    )
    actual = {
        name: tuple(rest)
        for name, *rest in collect_sorted_rows(
            recommendations_df.drop("lead_time", "current_stock", "reorder_level")
        )
    }
    assert actual == {name: expected for name, (_, expected) in CASES.items()}


@pytest.mark.parametrize("daily_demand, quantity", [(10.0, 12), (6.0, 8)])
def test_reorder_quantity_rounds_half_to_even(spark, daily_demand, quantity):
    inventory_df = spark.createDataFrame([("a", 0, 1, None, 30)], INVENTORY_SCHEMA)
    recommendations_df = recommend_reorders(
        inventory_df,
        create_forecasts_df(spark, ["a"], [daily_demand]),
        day("2024-04-01"),
        1.25,
    )
    assert recommendations_df.first().recommended_reorder_qty == quantity


def test_missing_columns_use_defaults_and_negative_forecasts_are_clipped_to_zero(spark):
    inventory_df = spark.createDataFrame(
        [("a",), ("no forecast",)], "product_id string"
    )
    recommendations_df = recommend_reorders(
        inventory_df,
        create_forecasts_df(spark, ["a", "no stock"], [5.0, -9.0] * 5),
        day("2024-04-01"),
    )
    assert_rows_equal(
        recommendations_df,
        [("a", 7, 0.0, 20.0, 0.0, 24, True, day("2024-04-01"), None)],
    )


def expected_recommendations(database, forecast_df):
    forecasts = {
        product_id: forecast
        for product_id, *forecast in collect_sorted_rows(pack_paths(forecast_df))
    }
    inventory_sql = f"SELECT product_id, lead_time, current_stock, reorder_level, expiration_date FROM ({CURRENT_STOCK})"
    for product_id, lead_time, stock, reorder_level, expiry in database.sql(
        inventory_sql
    ).fetchall():
        if product_id in forecasts:
            demand, *rest = plain.compute_reorder_recommendation(
                lead_time, stock, reorder_level, expiry, *forecasts[product_id], TODAY
            )
            yield product_id, max(lead_time, 1), float(stock), demand, float(
                reorder_level
            ), *rest, forecasts[product_id][1]


def test_additive_recommendations_use_additive_forecast(spark, data_dir, database):
    expected = expected_recommendations(
        database, forecasting.forecast_additive(spark, data_dir)
    )
    assert_rows_equal(replenishment.reorder_additive(spark, data_dir), expected)


def test_recommendations_use_custom_forecast_unchanged(spark, data_dir, database):
    forecast_df = forecast_demand(inputs.daily(spark, data_dir), model=weekday_mean)
    recommendations_df = recommend_reorders(
        catalogue.current_stock(spark, data_dir), forecast_df, TODAY
    )
    assert_rows_equal(
        recommendations_df,
        [row[:-1] for row in expected_recommendations(database, forecast_df)],
    )
