"""Reorder recommendations: how much to order and when, accounting for lead time, safety stock and expiry.

The rules operate on one row per product, with the forecast in an array column, so they add no shuffle.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_to_non_negative
from shelfcast.operators.forecast import pack_paths

SAFETY_FACTOR = 1.2
DEFAULT_LEAD_TIME = 7

ADVICE_COLUMNS = (
    "product_id",
    "lead_time",
    "current_stock",
    "projected_demand_lead_time",
    "reorder_level",
    "recommended_reorder_qty",
    "needs_reorder",
    "next_order_date",
    "waste_estimate",
)


def sum_forecast_demand(forecast: Column, days: Column) -> Column:
    """Sum the first ``days`` steps of a forecast, or all steps if it is shorter. Negative values count as 0."""
    steps = F.slice(forecast, 1, F.least(days, F.size(forecast)).cast("int"))
    return F.aggregate(
        steps, F.lit(0.0), lambda acc, yhat: acc + clip_to_non_negative(yhat)
    )


def lead_time_demand(forecast: Column, lead_time: Column, shelf_life: Column) -> Column:
    """Return demand over the lead time or the remaining shelf life, whichever is shorter; 0 if expired."""
    return sum_forecast_demand(
        forecast, clip_to_non_negative(F.least(lead_time, shelf_life))
    )


def order_quantity(target_stock: Column, stock: Column) -> Column:
    """Return the whole units needed to reach ``target_stock``, rounding half to even."""
    return clip_to_non_negative(F.rint(target_stock - stock)).cast("bigint")


def waste_estimate(forecast: Column, stock: Column, shelf_life: Column) -> Column:
    """Estimate the stock left unsold at expiry; null if the product is non-perishable or already expired."""
    return F.when(
        shelf_life > 0,
        clip_to_non_negative(stock - sum_forecast_demand(forecast, shelf_life)),
    )


def next_order_date(due_date: Column, lead_time: Column, today: dt.date) -> Column:
    """Return the delivery ``due_date`` minus the lead time, no earlier than today; null if ``due_date`` is null."""
    days_until_order = clip_to_non_negative(
        F.datediff(due_date, F.lit(today)) - lead_time
    )
    return F.when(
        due_date.isNotNull(), F.date_add(F.lit(today), days_until_order.cast("int"))
    )


def first_step_at_level(
    forecast: Column, stock: Column, reorder_level: Column
) -> Column:
    """Find the first forecast step that leaves stock at or below ``reorder_level``; null if there is none."""

    def accumulate(acc: Column, yhat: Column) -> Column:
        demand = acc["demand"] + clip_to_non_negative(yhat)
        return F.struct(
            demand.alias("demand"),
            (acc["step"] + (stock - demand > reorder_level).cast("int")).alias("step"),
        )

    initial = F.struct(F.lit(0.0).alias("demand"), F.lit(1).alias("step"))
    return F.aggregate(
        forecast,
        initial,
        accumulate,
        lambda acc: F.when(acc["step"] <= F.size(forecast), acc["step"]),
    )


def with_advice(
    inventory: DataFrame,
    today: dt.date,
    safety_factor: float = SAFETY_FACTOR,
    on_order: str | None = None,
) -> DataFrame:
    """Add reorder recommendation columns to an inventory with each product's ``last_date`` and ``forecast`` array.

    - ``projected_demand_lead_time``: demand over the lead time (at least one day), or the shelf life if shorter.
    - ``recommended_reorder_qty``: projected demand times the safety factor, minus stock.
    - ``needs_reorder``: stock minus projected demand is strictly below the reorder level. The quantity may still be 0.
    - ``next_order_date``: one lead time before stock reaches the reorder level, but no earlier than today.
    - ``waste_estimate``: stock left unsold at expiry; null if the product is non-perishable or already expired.

    Demand beyond the horizon counts as 0, so a horizon shorter than lead time or shelf life understates demand
    and overstates waste. Missing columns default to a lead time of 7 days, no stock, reorder level 0 and no expiry.
    Units in the column named by ``on_order`` count toward the inventory position but not the waste estimate.
    """
    defaults = {
        "lead_time": F.lit(DEFAULT_LEAD_TIME),
        "current_stock": F.lit(0),
        "reorder_level": F.lit(0),
        "expiration_date": F.lit(None).cast("date"),
    }
    inputs = {
        name: F.col(name) if name in inventory.columns else default
        for name, default in defaults.items()
    }
    lead_time = F.greatest(inputs["lead_time"], F.lit(1)).cast("bigint")
    stock = inputs["current_stock"].cast("double")
    reorder_level = inputs["reorder_level"].cast("double")
    inventory_position = stock + F.col(on_order) if on_order else stock
    shelf_life = F.datediff(inputs["expiration_date"], F.lit(today))
    forecast = F.col("forecast")
    demand = F.col("projected_demand_lead_time")
    projected_df = inventory.withColumns(
        {
            "projected_demand_lead_time": lead_time_demand(
                forecast, lead_time, shelf_life
            ),
            "_level_date": F.date_add(
                "last_date",
                first_step_at_level(forecast, inventory_position, reorder_level),
            ),
        }
    )
    return projected_df.withColumns(
        {
            "lead_time": lead_time,
            "current_stock": stock,
            "reorder_level": reorder_level,
            "recommended_reorder_qty": order_quantity(
                demand * safety_factor, inventory_position
            ),
            "needs_reorder": inventory_position - demand < reorder_level,
            "next_order_date": next_order_date(F.col("_level_date"), lead_time, today),
            "waste_estimate": waste_estimate(forecast, stock, shelf_life),
        }
    ).drop("_level_date")


def recommend_reorders(
    inventory: DataFrame,
    forecasts: DataFrame,
    today: dt.date,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Return the :func:`with_advice` recommendations for each inventory product in any model's forecast table."""
    joined_df = inventory.join(pack_paths(forecasts), "product_id")
    return with_advice(joined_df, today, safety_factor).select(*ADVICE_COLUMNS)


def project_stock(inventory: DataFrame) -> DataFrame:
    """Project each product's stock over its ``forecast`` without replenishment. Negative stock is unmet demand."""

    def append_running_total(acc: Column, yhat: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + clip_to_non_negative(yhat))

    running_totals = F.aggregate("forecast", F.array(F.lit(0.0)), append_running_total)
    projected_stock = F.col("current_stock") - F.col("cumulative_demand")
    return (
        inventory.select(
            "*", F.posexplode(running_totals).alias("step", "cumulative_demand")
        )
        .filter(F.col("step") > 0)
        .select(
            "product_id",
            F.date_add("last_date", "step").alias("ds"),
            "step",
            "cumulative_demand",
            projected_stock.alias("projected_stock"),
            (projected_stock <= F.col("reorder_level")).alias("at_reorder_level"),
        )
    )
