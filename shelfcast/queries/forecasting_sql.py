"""DuckDB SQL equivalents of the forecasting queries that require no model fitting."""

from shelfcast.queries.inputs_sql import DAILY_SALES
from shelfcast.queries.values_sql import TODAY

FORECAST_NAIVE = f"""
SELECT product_id, last_date + step AS ds, step, yhat
FROM (SELECT product_id, max(date) AS last_date, CAST(arg_max(sales, date) AS DOUBLE) AS yhat,
             CAST(unnest(range(1, 31)) AS INTEGER) AS step
      FROM ({DAILY_SALES}) GROUP BY product_id HAVING count(*) >= 5)"""

FORECAST_TOTALS = f"""
SELECT product_id, min(ds) AS first_ds, max(ds) AS last_ds, sum(yhat) AS total_demand
FROM ({FORECAST_NAIVE}) GROUP BY product_id"""

FORECAST_WEEKDAY_MEAN = f"""
WITH daily AS ({DAILY_SALES}),
overall AS (SELECT product_id, avg(sales) AS mean FROM daily GROUP BY product_id),
by_weekday AS (
    SELECT product_id, isodow(date) AS weekday, list_avg(list(sales ORDER BY date DESC)[1:4]) AS mean
    FROM daily GROUP BY 1, 2)
SELECT f.product_id, ds, step, coalesce(w.mean, overall.mean) AS yhat
FROM ({FORECAST_NAIVE}) f JOIN overall USING (product_id)
LEFT JOIN by_weekday w ON w.product_id = f.product_id AND w.weekday = isodow(ds)"""

FORECAST_WINDOW_CHOICE = f"""
WITH trials AS (SELECT *, unnest([1, 7, 14, 30]) AS size FROM ({DAILY_SALES})),
predicted AS (
    SELECT *, avg(sales) OVER (history ROWS BETWEEN size PRECEDING AND 1 PRECEDING) AS prediction,
           avg(sales) OVER (history ROWS size - 1 PRECEDING) AS next_prediction
    FROM trials WINDOW history AS (PARTITION BY product_id, size ORDER BY date)),
scored AS (
    SELECT product_id, size, avg(abs(prediction - sales)) AS mae, arg_max(next_prediction, date) AS yhat
    FROM predicted GROUP BY product_id, size HAVING count(*) >= 5),
near_best AS (
    SELECT *, arg_min(mae, size) OVER (PARTITION BY product_id) AS mae_naive
    FROM scored QUALIFY mae <= min(mae) OVER (PARTITION BY product_id) + 1e-9)
SELECT product_id, size AS best_window, mae, mae_naive, yhat
FROM near_best QUALIFY size = min(size) OVER (PARTITION BY product_id)"""

FORECAST_INTERMITTENT = f"""
WITH sold AS (
    SELECT *, pow(0.95, row_number() OVER (PARTITION BY product_id ORDER BY date DESC)) AS weight
    FROM ({DAILY_SALES}) WHERE sales > 0 AND date < {TODAY}),
calendar AS (
    SELECT product_id, CAST(unnest(range(min(date), {TODAY}, INTERVAL 1 DAY)) AS DATE) AS date FROM sold GROUP BY 1)
SELECT product_id, weighted_avg(if(sales IS NULL, 0, 1), pow(0.95, {TODAY} - date)) AS sale_probability,
       sum(weight * sales) / sum(weight) AS sale_size, sale_probability * sale_size AS yhat
FROM calendar LEFT JOIN sold USING (product_id, date) GROUP BY product_id"""

BACKTEST_NAIVE = f"""
WITH trials AS (
    SELECT *, unnest([DATE '2024-12-31', DATE '2025-01-30', DATE '2025-03-01']) AS cutoff FROM ({DAILY_SALES})),
forecasts AS (
    SELECT product_id, cutoff, CAST(arg_max(sales, date) AS DOUBLE) AS yhat
    FROM trials WHERE date <= cutoff GROUP BY product_id, cutoff HAVING count(*) >= 5)
SELECT product_id, cutoff, count(*) AS n_days, yhat, avg(abs(yhat - sales)) AS mae,
       sqrt(avg(pow(yhat - sales, 2))) AS rmse, avg(yhat - sales) AS bias
FROM forecasts JOIN trials USING (product_id, cutoff)
WHERE date - cutoff BETWEEN 1 AND 30 GROUP BY product_id, cutoff, yhat"""
