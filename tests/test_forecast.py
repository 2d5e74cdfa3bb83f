import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfcast.models import additive
from shelfcast.models.series import SeriesBatch
from shelfcast.operators import partitions
from shelfcast.operators.forecast import forecast_demand, forecast_totals
from shelfcast.operators.pooled_model import PooledModel, build_training_examples
from shelfcast.operators.sporadic import forecast_intermittent
from shelfcast.plans.evaluation import evaluate_pooled_model
from shelfcast.queries import forecasting, inputs
from shelfcast.queries.catalogue_sql import ABC_CLASSIFICATION, FOCUS_PRODUCTS
from shelfcast.queries.inputs_sql import CLEAN_TRANSACTIONS
from shelfcast.queries.ledger_sql import DEMAND_FEATURES
from tests.support import (
    DAILY_SCHEMA,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    day,
    collect_sorted_rows,
    get_sample_dir,
    get_series_by_product,
    build_daily_rows,
)

CUTOFF = day("2025-03-01")


def assert_additive_invariants(fit, dates, sales):
    """Assert that one product's date-ordered forecast rows satisfy the additive model's invariants."""
    days = np.array([date.toordinal() for date in dates])
    sales = np.array(sales, dtype=float)
    history = fit[: len(days)]
    future = fit[len(days) :]
    assert list(fit.ds) == dates + [
        dates[-1] + dt.timedelta(step) for step in range(1, 31)
    ]
    assert history.step.isna().all() and list(future.step) == list(range(1, 31))
    assert np.isfinite(fit[["yhat", "yhat_lower", "yhat_upper"]]).all(axis=None)
    assert (fit.yhat_lower < fit.yhat).all() and (fit.yhat < fit.yhat_upper).all()

    span_days = days[-1] - days[0]
    has_weekly_seasonality = span_days >= 14 and np.diff(days).min() < 7
    design_matrix = np.column_stack(
        [(days - days[0]) / span_days, np.eye(7)[days % 7 * has_weekly_seasonality]]
    )
    baseline_rmse = np.sqrt(
        np.mean((design_matrix @ np.linalg.lstsq(design_matrix, sales)[0] - sales) ** 2)
    )
    assert (
        np.sqrt(np.mean((history.yhat - sales) ** 2))
        <= baseline_rmse + 0.02 * sales.max() + 1e-9
    )
    if span_days < 730:
        period = 7 if has_weekly_seasonality else 1
        period_diffs = future.yhat.diff(period).dropna()
        assert np.ptp(period_diffs) <= 1e-7 * max(sales.max(), 1)


def test_additive_forecasts_satisfy_invariants(spark, data_dir, database):
    fits = dict(
        list(
            forecasting.forecast_additive(spark, data_dir)
            .toPandas()
            .sort_values("ds")
            .groupby("product_id")
        )
    )
    series_by_product = {
        pid: series
        for pid, series in get_series_by_product(database).items()
        if len(series[0]) >= 5
    }
    assert set(fits) == set(series_by_product)
    within_interval = []
    for pid, (dates, sales) in series_by_product.items():
        assert_additive_invariants(fits[pid], dates, sales)
        if len(sales) >= 60:
            history = fits[pid][: len(sales)]
            within_interval += list(
                (history.yhat_lower <= sales) & (sales <= history.yhat_upper)
            )
    assert 0.7 <= np.mean(within_interval) <= 0.95


def test_additive_invariants_hold_on_sparse_and_skewed_series(spark):
    rng = np.random.default_rng(2)
    rows_by_product = {}
    for i in range(400):
        n_obs = rng.integers(5, 14)
        offsets = rng.choice([1, 1, 2, 7, 7, 14, 365, 9000], n_obs).cumsum()
        rows_by_product[f"P{i}"] = build_daily_rows(
            f"P{i}",
            rng.choice([0, 1, 2, 10 ** rng.integers(1, 12)], n_obs),
            "1700-01-01",
            offsets,
        )
    daily_df = spark.createDataFrame(
        [row for rows in rows_by_product.values() for row in rows], DAILY_SCHEMA
    )
    for pid, fit in (
        forecast_demand(daily_df).toPandas().sort_values("ds").groupby("product_id")
    ):
        _, dates, sales = zip(*rows_by_product[pid])
        assert_additive_invariants(fit, list(dates), sales)


def test_additive_model_recovers_changepoint_and_both_seasonalities(spark):
    days = np.arange(930)
    signal = (
        200
        + 0.3 * days
        - 0.5 * np.maximum(days - 400, 0)
        + 30 * (days % 7 >= 5)
        + 40 * np.sin(days * 2 * np.pi / 365.25)
    )
    sales = np.rint(signal + np.random.default_rng(0).normal(0, 5, len(days)))[:900]
    future = forecast_demand(
        spark.createDataFrame(build_daily_rows("a", sales), DAILY_SCHEMA)
    ).where("step > 0")
    future = future.orderBy("step").toPandas()
    np.testing.assert_allclose(future.yhat, signal[900:], atol=4)
    np.testing.assert_allclose(future.yhat_upper - future.yhat, 1.28 * 5, rtol=0.15)


def test_sparse_series_forecasts_are_stable(spark):
    """Check for overfitting on eight rows fitted exactly by a line plus weekday effects, and nine over two years."""
    scattered_rows = build_daily_rows(
        "scattered",
        [3, 5, 4, 1, 4, 5, 1, 4],
        offsets=[0, 180, 181, 191, 219, 227, 302, 330],
    )
    rare_rows = build_daily_rows(
        "rare",
        [2, 5, 1, 4, 1, 3, 5, 1, 2],
        offsets=[0, 9, 20, 340, 352, 361, 370, 722, 735],
    )
    future_df = forecast_demand(
        spark.createDataFrame(scattered_rows + rare_rows, DAILY_SCHEMA)
    ).where("step > 0")
    means = dict(future_df.groupBy("product_id").agg(F.avg(F.abs("yhat"))).collect())
    assert means["scattered"] <= 2 * 5 and 1 <= means["rare"] <= 5


def test_prediction_interval_covers_most_holdout_days(spark):
    scored_pdf = forecasting.backtest_additive(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    assert (
        0.7
        <= scored_pdf.sales.between(scored_pdf.yhat_lower, scored_pdf.yhat_upper).mean()
        <= 0.9
    )


def test_components_sum_to_forecast_and_satisfy_invariants(spark, awkward_dir):
    components_df = forecasting.forecast_components(spark, awkward_dir)
    assert collect_sorted_rows(
        components_df.drop(*additive.COMPONENTS)
    ) == collect_sorted_rows(forecasting.forecast_additive(spark, awkward_dir))
    for _, fit in components_df.toPandas().sort_values("ds").groupby("product_id"):
        days = np.array([date.toordinal() for date in fit.ds])
        n_observed = fit.step.isna().sum()
        np.testing.assert_allclose(
            fit.trend + fit.weekly + fit.yearly, fit.yhat, atol=1e-6
        )
        by_weekday = fit.weekly.groupby(days % 7)
        assert (by_weekday.nunique() == 1).all() and abs(
            by_weekday.first().sum()
        ) < 1e-6
        assert (
            np.ptp((np.diff(fit.trend) / np.diff(days))[int(0.8 * n_observed) :]) < 1e-6
        )
        assert days[n_observed - 1] - days[0] >= 730 or (fit.yearly == 0).all()
    assert (
        forecasting.forecast_diagnostics(spark, awkward_dir)
        .where("NOT settled")
        .isEmpty()
    )


def test_additive_fit_warns_on_non_convergence(monkeypatch):
    monkeypatch.setattr(additive, "_MAX_ITERATIONS", 1)
    days = np.arange(100)
    with pytest.warns(UserWarning, match="not settled for .'bent'."):
        fit = additive.AdditiveFit(
            SeriesBatch(pa.array(["bent"]), np.array([100]), days, np.abs(days - 50))
        )
    assert not fit.settled[0]


def test_focus_product_forecasts_match_full_run(spark, data_dir, database):
    is_focus = F.col("product_id").isin(
        [row[1] for row in database.sql(FOCUS_PRODUCTS).fetchall()]
    )
    additive_rows = [
        ("additive", *row)
        for row in collect_sorted_rows(
            forecasting.forecast_additive(spark, data_dir).where(is_focus)
        )
    ]
    naive_rows = [
        ("naive", *row, None, None)
        for row in collect_sorted_rows(
            forecasting.forecast_naive(spark, data_dir).where(is_focus)
        )
    ]
    assert set(collect_sorted_rows(forecasting.forecast_demand(spark, data_dir))) == {
        *additive_rows,
        *naive_rows,
    }


def test_forecast_requires_at_least_five_observations(spark):
    rows = build_daily_rows(
        "five", [1, 2, 3, 4, 6], offsets=[0, 1, 2, 3, 8]
    ) + build_daily_rows("four", [1, 2, 3, 4])
    forecasts_df = forecast_demand(
        spark.createDataFrame(rows, DAILY_SCHEMA),
        ["five", "four", "unknown"],
        "naive",
        3,
    )
    assert_rows_equal(
        forecast_totals(forecasts_df),
        [("five", day("2024-01-10"), day("2024-01-12"), 18.0)],
    )


def test_totals_exclude_fitted_history_and_include_negative_values(spark):
    daily_df = spark.createDataFrame(
        build_daily_rows("a", [50, 40, 30, 20, 10]), DAILY_SCHEMA
    )
    assert forecast_totals(
        forecast_demand(daily_df, horizon=3)
    ).first().total_demand == pytest.approx(-30, abs=0.01)


@pytest.mark.parametrize(
    "options, message",
    [({"model": "crystal ball"}, "Unknown model"), ({"horizon": 0}, "horizon")],
)
def test_invalid_options_fail_fast(options, message):
    with pytest.raises(ValueError, match=message):
        forecast_demand(None, **options)


def test_custom_model_receives_one_sorted_series_and_must_cover_horizon(spark):
    daily_df = spark.createDataFrame(
        build_daily_rows("a", [1, 2, 3, 4, 9])[::-1] + build_daily_rows("b", [7] * 6),
        DAILY_SCHEMA,
    )

    def predict_growth(history, future):
        return history.iloc[-1] * (future - history.index[0]).days

    forecasts_df = forecast_demand(daily_df, model=predict_growth, horizon=2).select(
        "product_id", "step", "yhat"
    )
    assert_rows_equal(
        forecasts_df, [("a", 1, 45.0), ("a", 2, 54.0), ("b", 1, 42.0), ("b", 2, 49.0)]
    )
    with pytest.raises(PythonException, match="must give 30 finite values"):
        forecast_demand(daily_df, model=lambda history, future: [1.0]).collect()


def test_backtest_matches_forecast_made_at_cutoff(spark, data_dir, database):
    backtest_df = forecasting.backtest_additive(spark, data_dir)
    expected = []
    for pid, (dates, sales) in get_series_by_product(database).items():
        train_sales = [units for date, units in zip(dates, sales) if date <= CUTOFF]
        if len(train_sales) >= 5:
            expected += [
                (pid, date, units, float(train_sales[-1]))
                for date, units in zip(dates, sales)
                if 0 < (date - CUTOFF).days <= 30
            ]
    assert_rows_equal(
        backtest_df.select("product_id", "date", "sales", "yhat_naive"), expected
    )

    forecasts_df = forecast_demand(
        inputs.daily(spark, data_dir).where(F.col("date") <= CUTOFF)
    )
    forecast_by_key = {
        (pid, date): values
        for pid, date, _, *values in collect_sorted_rows(
            forecasts_df.where(F.col("ds") > CUTOFF)
        )
    }
    backtest_by_key = {
        (pid, date): values
        for pid, date, _, _, *values in collect_sorted_rows(backtest_df)
    }
    assert forecast_by_key.keys() & backtest_by_key.keys()
    assert all(
        forecast_by_key[key] == backtest_by_key[key]
        for key in forecast_by_key.keys() & backtest_by_key.keys()
    )


def test_additive_model_beats_naive_baseline_for_most_products(spark):
    scored_pdf = forecasting.backtest_additive(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    errors = (
        scored_pdf[["yhat", "yhat_naive"]]
        .sub(scored_pdf.sales, axis=0)
        .groupby(scored_pdf.product_id)
    )
    metrics_pdf = (
        forecasting.backtest_errors(spark, get_sample_dir("sf0.01"))
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        metrics_pdf[["mae_additive", "mae_naive"]],
        errors.agg(lambda error: error.abs().mean()),
    )
    np.testing.assert_allclose(
        metrics_pdf[["rmse_additive", "rmse_naive"]],
        errors.agg(lambda error: (error**2).mean() ** 0.5),
    )
    assert (metrics_pdf.mae_additive < metrics_pdf.mae_naive).mean() > 0.5


def test_model_performance_aggregates_product_errors_by_abc_class_at_cutoff(
    spark, awkward_dir
):
    as_of_sql = ABC_CLASSIFICATION.replace(
        CLEAN_TRANSACTIONS, f"{CLEAN_TRANSACTIONS} AND date::DATE <= '{CUTOFF}'"
    )
    with connect_duckdb(awkward_dir) as database:
        classified_rows = database.sql(
            f"SELECT product_id, abc_class FROM ({as_of_sql})"
        ).fetchall()
    classes_df = spark.createDataFrame(
        classified_rows, "product_id string, abc_class string"
    )
    product_errors_df = forecasting.backtest_errors(spark, awkward_dir).join(
        classes_df, "product_id"
    )
    metric_exprs = [
        F.expr(template.format(model))
        for model in ("additive", "naive")
        for template in (
            "sum(n_days * mae_{}) / sum(n_days)",
            "sqrt(sum(n_days * pow(rmse_{}, 2)) / sum(n_days))",
        )
    ]
    expected = collect_sorted_rows(
        product_errors_df.groupBy("abc_class").agg(F.sum("n_days"), *metric_exprs)
    )
    assert_rows_equal(forecasting.model_performance(spark, awkward_dir), expected)


def test_forecast_band_includes_actual_sales(spark, awkward_dir):
    sales = {
        (pid, date): units
        for pid, date, units in collect_sorted_rows(inputs.daily(spark, awkward_dir))
    }
    fitted = collect_sorted_rows(
        forecasting.forecast_demand(spark, awkward_dir)
        .where("model = 'additive'")
        .drop("model")
    )
    assert_rows_equal(
        forecasting.forecast_band(spark, awkward_dir),
        [(*row, sales.get(row[:2])) for row in fitted],
    )


def test_intermittent_forecast_halves_naive_error_on_holdout_month(spark):
    daily_df = inputs.daily(spark, get_sample_dir("sf0.01"))
    actual_df = (
        daily_df.where(F.col("date") > CUTOFF)
        .groupBy("product_id")
        .agg(F.sum("sales").alias("actual"))
    )
    naive_df = forecast_totals(
        forecast_demand(daily_df.where(F.col("date") <= CUTOFF), model="naive")
    )
    intermittent_df = forecast_intermittent(daily_df, CUTOFF + dt.timedelta(1))
    pdf = (
        intermittent_df.join(naive_df, "product_id")
        .join(actual_df, "product_id", "left")
        .fillna(0)
        .toPandas()
    )
    assert (30 * pdf.yhat - pdf.actual).abs().mean() < 0.5 * (
        pdf.total_demand - pdf.actual
    ).abs().mean()


def test_pooled_model_beats_naive_baseline_for_most_products(spark):
    scored_pdf = forecasting.forecast_from_features(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    mae = (
        scored_pdf[["yhat", "lag_1"]]
        .sub(scored_pdf.sales, axis=0)
        .abs()
        .groupby(scored_pdf.product_id)
        .mean()
    )
    assert (mae.yhat < mae.lag_1).mean() > 0.5


def test_pooled_model_is_persisted_and_has_no_target_leakage(
    spark, data_dir, database, tmp_path
):
    daily_df = inputs.daily(spark, data_dir)
    first_run = evaluate_pooled_model(daily_df, tmp_path / "first", CUTOFF)
    holdout_filter = f"date > '{CUTOFF}' AND lag_1 IS NOT NULL"
    holdout_sql = f"SELECT product_id, date, sales, lag_1 FROM ({DEMAND_FEATURES}) WHERE {holdout_filter}"
    assert_matches_sql(first_run.predictions.drop("yhat"), database, holdout_sql)
    scored_pdf = first_run.predictions.toPandas()
    assert np.isfinite(scored_pdf.yhat).all() and (scored_pdf.yhat >= 0).all()
    assert first_run.errors.first().mae_pooled == pytest.approx(
        (scored_pdf.yhat - scored_pdf.sales).abs().mean()
    )

    rescored_df = PooledModel.load(spark, tmp_path / "first").predict(
        build_training_examples(daily_df).where(F.col("date") > CUTOFF)
    )
    assert collect_sorted_rows(
        rescored_df.select(*first_run.predictions.columns)
    ) == collect_sorted_rows(first_run.predictions)

    change_date = F.lit(day("2025-03-15"))
    perturbed_df = daily_df.withColumn(
        "sales", F.col("sales") + F.when(F.col("date") >= change_date, 500).otherwise(0)
    )
    second_run = evaluate_pooled_model(
        perturbed_df.repartition(3), tmp_path / "second", CUTOFF
    )
    before, after = (
        collect_sorted_rows(
            run.predictions.where(F.col("date") <= change_date).drop("sales")
        )
        for run in (first_run, second_run)
    )
    assert before == after


@pytest.mark.parametrize("known", [[], [4], [4, 6], [0, 0, 0], [5] * 9], ids=str)
def test_pooled_model_handles_minimal_training_data(spark, tmp_path, known):
    rows = build_daily_rows("old", known, "2025-01-01") + build_daily_rows(
        "new", [3, 8, 2], "2025-03-10"
    )
    scored_pdf = evaluate_pooled_model(
        spark.createDataFrame(rows, DAILY_SCHEMA), tmp_path, CUTOFF
    ).predictions.toPandas()
    assert (
        len(scored_pdf) == 2
        and np.isfinite(scored_pdf.yhat).all()
        and (scored_pdf.yhat >= 0).all()
    )
    if len(known) < 2:
        assert (scored_pdf.yhat == scored_pdf.lag_1).all()


def test_forecast_partitions_scale_with_input_size_without_changing_results(
    spark, monkeypatch
):
    daily_df = inputs.daily(spark, get_sample_dir("sf0.001"))
    expected = collect_sorted_rows(forecast_demand(daily_df))
    monkeypatch.setattr(
        partitions,
        "FILE_BYTES_PER_TASK",
        partitions.paths.estimated_bytes(daily_df) / 20,
    )
    forecasts_df = forecast_demand(daily_df)
    assert (
        forecasts_df.rdd.getNumPartitions() >= 20
        and collect_sorted_rows(forecasts_df) == expected
    )
