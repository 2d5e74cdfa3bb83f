"""Cleaning of the product catalogue and the sales ledger. Columns may be typed or strings; extra ones pass through."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfcast.functions.dates import cast_iso_day, cast_iso_timestamp, parse_iso_day
from shelfcast.functions.numbers import (
    null_to_zero,
    parse_number,
    truncate_to_bigint,
    bigint_range_or_null,
)
from shelfcast.operators.medians import exact_medians
from shelfcast.sources.layouts import CATALOGUE_COLUMNS, LEDGER_COLUMNS, require_columns

# Catalogue columns whose nulls are imputed with the median; all but unit_cost are then truncated to integers.
FILLED_COLUMNS = ("lead_time", "reorder_level", "initial_stock", "unit_cost")


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def as_number(df: DataFrame, name: str) -> Column:
    """Convert a numeric or string column to double."""
    return (
        parse_number(F.col(name))
        if _is_string_column(df, name)
        else F.col(name).cast("double")
    )


def _as_date(df: DataFrame, name: str) -> Column:
    return (
        parse_iso_day(F.col(name))
        if _is_string_column(df, name)
        else F.col(name).cast("date")
    )


def cast_products(products: DataFrame) -> DataFrame:
    """Cast a raw catalogue without imputing. Invalid numbers and dates become null (0 for ``current_stock``)."""
    require_columns(products, CATALOGUE_COLUMNS, "catalogue")
    casts = {
        name: bigint_range_or_null(as_number(products, name)) for name in FILLED_COLUMNS
    }
    casts["product_id"] = F.col("product_id").cast("string")
    if "expiration_date" in products.columns:
        casts["expiration_date"] = _as_date(products, "expiration_date")
    if "current_stock" in products.columns:
        casts["current_stock"] = null_to_zero(
            truncate_to_bigint(as_number(products, "current_stock"))
        )
    return products.withColumns(casts)


def impute_products(
    typed_products: DataFrame, medians: Mapping[str, Column]
) -> DataFrame:
    """Impute nulls in a typed catalogue with the given medians, then truncate the count columns toward zero."""
    imputed = {name: F.coalesce(name, medians[name]) for name in FILLED_COLUMNS}
    return typed_products.withColumns(
        {
            name: value if name == "unit_cost" else value.cast("bigint")
            for name, value in imputed.items()
        }
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Clean a catalogue: impute missing numbers with exact column medians, truncate counts, parse expiry dates.

    The medians are computed eagerly. Raises ``ValueError`` for missing columns and for a column without any
    valid number. An unparseable ``expiration_date`` becomes null, which means not perishable.
    """
    typed_products = cast_products(products)
    medians = exact_medians(typed_products, FILLED_COLUMNS)
    null_columns = sorted(name for name, median in medians.items() if median is None)
    if null_columns and not products.isEmpty():
        raise ValueError(
            f"The catalogue has only missing values in {null_columns}, so there is no median to fill with"
        )
    return impute_products(
        typed_products, {name: F.lit(median) for name, median in medians.items()}
    )


def _sales_units(ledger: DataFrame) -> Column:
    return null_to_zero(truncate_to_bigint(as_number(ledger, "sales")))


def _rejection_rules(ledger: DataFrame) -> dict[str, Column]:
    """Map each rejection reason to its condition, in order of reporting precedence."""
    return {
        "bad_date": _as_date(ledger, "date").isNull(),
        "missing_id": F.col("product_id").isNull(),
        "negative_sales": _sales_units(ledger) < 0,
    }


def _first_rejection_reason(ledger: DataFrame) -> Column:
    return F.coalesce(
        *[
            F.when(condition, reason)
            for reason, condition in _rejection_rules(ledger).items()
        ]
    )


def clean_transactions(ledger: DataFrame, keep_time: bool = True) -> DataFrame:
    """Clean a ledger: drop returns and rows without a valid date or an id, and truncate sales to integers.

    Missing sales count as 0, and truncation precedes filtering, so -0.5 is kept as 0. ``date`` becomes a
    timestamp without time zone or, with ``keep_time=False``, a date, which is cheaper to parse.
    """
    require_columns(ledger, LEDGER_COLUMNS, "ledger")
    valid = ledger
    for condition in _rejection_rules(ledger).values():
        valid = valid.filter(~condition)
    if _is_string_column(ledger, "date"):
        date = (cast_iso_timestamp if keep_time else cast_iso_day)(F.col("date"))
    else:
        date = F.col("date").cast("timestamp_ntz" if keep_time else "date")
    return valid.withColumns(
        {
            "date": date,
            "product_id": F.col("product_id").cast("string"),
            "sales": _sales_units(ledger),
        }
    )


def rejected_transactions(ledger: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean_transactions` drops, with their raw values and first matching ``reason``."""
    require_columns(ledger, LEDGER_COLUMNS, "ledger")
    return ledger.withColumn("reason", _first_rejection_reason(ledger)).filter(
        F.col("reason").isNotNull()
    )


def daily_sales_with_rejections(ledger: DataFrame) -> DataFrame:
    """Aggregate a raw ledger in one pass into daily sales (null ``reason``) and one row per rejection reason.

    Rejection rows have a null product and date, and their ``sales`` is the number of rejected ledger rows.
    """
    require_columns(ledger, LEDGER_COLUMNS, "ledger")
    typed_ledger = ledger.select(
        F.col("product_id").cast("string"),
        _as_date(ledger, "date").alias("date"),
        _sales_units(ledger).alias("sales"),
    )
    is_valid = F.col("reason").isNull()
    return (
        typed_ledger.withColumn("reason", _first_rejection_reason(typed_ledger))
        .groupBy(
            *[
                F.when(is_valid, F.col(name)).alias(name)
                for name in ("product_id", "date")
            ],
            "reason",
        )
        .agg(F.sum(F.when(is_valid, F.col("sales")).otherwise(1)).alias("sales"))
    )


def audit_ledger(ledger: DataFrame) -> DataFrame:
    """Count rejected, valid, imputed and late-arriving rows (over a day late) per ``load_date``."""
    require_columns(ledger, (*LEDGER_COLUMNS, "load_date"), "ledger")
    validated = ledger.withColumns(
        {"date": _as_date(ledger, "date"), "sales": as_number(ledger, "sales")}
    )
    validated = validated.withColumn("reason", _first_rejection_reason(validated))
    reason = F.col("reason")
    units = truncate_to_bigint(F.col("sales"))
    is_valid = reason.isNull()
    return validated.groupBy("load_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(reason == "bad_date").alias("n_bad_date"),
        F.count_if(reason == "missing_id").alias("n_missing_id"),
        F.count_if(reason == "negative_sales").alias("n_negative"),
        F.count_if(is_valid).alias("n_kept"),
        F.count_if(is_valid & units.isNull()).alias("n_sales_filled"),
        F.count_if(is_valid & (F.datediff("load_date", "date") > 1)).alias("n_late"),
        null_to_zero(F.sum(F.when(is_valid, units))).alias("units"),
    )
