"""Parse and clean a grocery inventory export. No step drops rows, and rules for missing columns are skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfcast.functions.dates import parse_export_day
from shelfcast.functions.numbers import (
    finite_or_null,
    null_to_zero,
    parse_money,
    parse_number,
    parse_percent,
    truncate_to_bigint,
)
from shelfcast.functions.text import WHITE_SPACE, ascii_lower, is_blank, trimmed
from shelfcast.operators.hot_keys import skew_join_by_product
from shelfcast.session import materialize
from shelfcast.sources.layouts import EXPORT_HEADERS, MISSPELT_CATEGORY

QUANTITY_COLUMNS = (
    "stock_quantity",
    "reorder_level",
    "reorder_quantity",
    "sales_volume",
)
INTEGER_COLUMNS = (*QUANTITY_COLUMNS, "inventory_turnover_rate")
DATE_COLUMNS = ("date_received", "last_order_date", "expiration_date")
PERCENTAGE_LIMIT = 3.0

# Category lookup by exact product name. Unmatched names fall back to DEFAULT_CATEGORY.
CATEGORY_BY_NAME = {
    "milk": "Dairy",
    "cheese": "Dairy",
    "yogurt": "Dairy",
    "apple": "Produce",
    "banana": "Produce",
    "carrot": "Produce",
    "bread": "Bakery",
    "cake": "Bakery",
}
DEFAULT_CATEGORY = "Grocery"

# Valid statuses. The first is the default for unknown values.
STATUSES = ("Active", "Backordered", "Discontinued")


def _replace_existing_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    replacements = {
        name: value for name, value in columns.items() if name in df.columns
    }
    return df.withColumns(replacements) if replacements else df


def _map_lookup(key: Column, values: dict[str, str], default: str) -> Column:
    lookup = F.create_map(*[F.lit(item) for pair in values.items() for item in pair])
    return F.coalesce(F.try_element_at(lookup, key), F.lit(default))


def _clip_percentage(percentage: Column) -> Column:
    return F.when(
        F.abs(percentage) > PERCENTAGE_LIMIT, F.signum(percentage) * PERCENTAGE_LIMIT
    ).otherwise(percentage)


def normalize_headers(raw_df: DataFrame) -> DataFrame:
    """Trim headers and lowercase the known ones. ``Catagory`` maps to ``category`` unless ``Category`` exists.

    If column names collide, the first keeps the name and each duplicate is suffixed with its column index.
    """
    header_mapping = {header.lower(): header.lower() for header in EXPORT_HEADERS}
    headers = [header.strip(WHITE_SPACE) for header in raw_df.columns]
    if "category" not in map(str.lower, headers):
        header_mapping[MISSPELT_CATEGORY.lower()] = "category"
    names = [header_mapping.get(header.lower(), header) for header in headers]
    return raw_df.toDF(
        *[
            f"{name}_{index}" if name in names[:index] else name
            for index, name in enumerate(names)
        ]
    )


def parse_snapshot(raw_df: DataFrame) -> DataFrame:
    """Normalize an export's headers and parse its currency, percentage, integer and date columns.

    Null or malformed numbers become 0, and malformed dates become null. Only string columns are parsed.
    """
    df = normalize_headers(raw_df)
    parsers = {
        "unit_price": parse_money,
        "percentage": parse_percent,
        **dict.fromkeys(INTEGER_COLUMNS, parse_number),
        **dict.fromkeys(DATE_COLUMNS, parse_export_day),
    }
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    parsed_df = _replace_existing_columns(
        df,
        {
            name: parse(F.col(name))
            for name, parse in parsers.items()
            if name in string_columns
        },
    )
    return _replace_existing_columns(
        parsed_df,
        {
            "unit_price": null_to_zero(
                finite_or_null(F.col("unit_price").cast("double"))
            ),
            "percentage": _clip_percentage(
                null_to_zero(finite_or_null(F.col("percentage").cast("double")))
            ),
            **{
                name: null_to_zero(truncate_to_bigint(F.col(name).cast("double")))
                for name in INTEGER_COLUMNS
            },
            **{name: F.col(name).cast("date") for name in DATE_COLUMNS},
        },
    )


def fill_category(typed_df: DataFrame) -> DataFrame:
    """Impute blank categories by exact, case-insensitive product name match, falling back to the default category."""
    if "product_name" not in typed_df.columns:
        return typed_df
    product_name = ascii_lower(F.col("product_name"))
    category = F.col("category")
    inferred_category = _map_lookup(product_name, CATEGORY_BY_NAME, DEFAULT_CATEGORY)
    return _replace_existing_columns(
        typed_df,
        {"category": F.when(is_blank(category), inferred_category).otherwise(category)},
    )


def clamp_ranges(typed_df: DataFrame) -> DataFrame:
    """Clamp negative quantities to 0 and ``percentage`` to its limits. Prices and turnover rates may stay negative."""
    clamped_quantities = {
        name: F.when(F.col(name) < 0, 0).otherwise(F.col(name))
        for name in QUANTITY_COLUMNS
    }
    return _replace_existing_columns(
        typed_df,
        {**clamped_quantities, "percentage": _clip_percentage(F.col("percentage"))},
    )


def normalize_status(typed_df: DataFrame) -> DataFrame:
    """Map each status to its canonical value. Unknown and missing statuses default to ``Active``."""
    status_mapping = {status.lower(): status for status in STATUSES}
    return _replace_existing_columns(
        typed_df,
        {
            "status": _map_lookup(
                ascii_lower(trimmed(F.col("status"))), status_mapping, STATUSES[0]
            )
        },
    )


def repair_snapshot(typed_df: DataFrame) -> DataFrame:
    """Apply all repair rules to a parsed export. This is idempotent."""
    return normalize_status(clamp_ranges(fill_category(typed_df)))


def repair_counts(typed_df: DataFrame) -> Column:
    """Build an aggregate mapping each repair rule to its row count, omitting negative-quantity rules with no rows."""
    existing_columns = set(typed_df.columns)
    counts = {
        f"neg_{name}_to_zero": F.count_if(F.col(name) < 0)
        for name in QUANTITY_COLUMNS
        if name in existing_columns
    }
    if {"category", "product_name"} <= existing_columns:
        counts["filled_category"] = F.count_if(is_blank(F.col("category")))
    if "percentage" in existing_columns:
        counts["percentage_clipped"] = F.count_if(
            F.abs("percentage") > PERCENTAGE_LIMIT
        )
    if "status" in existing_columns:
        counts["status_normalized"] = F.count("*")
    counts_map = F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values())).cast(
        "map<string, bigint>"
    )
    return F.map_filter(
        counts_map, lambda rule, n_rows: (n_rows > 0) | ~rule.startswith("neg_")
    ).alias("tally")


def audit_repairs(typed_df: DataFrame) -> DataFrame:
    """Count the rows each repair rule applies to, in a single pass."""
    return typed_df.agg(repair_counts(typed_df)).select(
        F.explode("tally").alias("rule", "n_rows")
    )


def check_keys(raw_df: DataFrame) -> DataFrame:
    """Report the missing and duplicate product ids that prevent a raw export from being used as a catalogue.

    ``problem`` is ``missing`` (null and empty ids, as one group), ``repeated`` (exact duplicates) or ``conflicting``.
    Rows are compared by SHA-256 digest to keep long strings out of the shuffle.
    """
    df = normalize_headers(raw_df)
    product_id = F.col("product_id")
    digests = df.select(
        F.nullif(product_id, F.lit("")).alias("product_id"),
        F.unhex(F.sha2(F.to_json(F.struct("*").dropFields("product_id")), 256)).alias(
            "version"
        ),
    )
    version_counts = digests.groupBy("product_id", "version").count()
    problem = (
        F.when(product_id.isNull(), "missing")
        .when(F.col("n_versions") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        version_counts.groupBy("product_id")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(product_id.isNull() | (F.col("n_rows") > 1))
        .withColumn("problem", problem)
    )


def split_by_key_validity(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an export into valid rows (unique, non-empty product id) and rejected rows with a ``reason``.

    The validated rows are materialized once, so downstream steps don't rescan the export.
    """
    df = normalize_headers(raw_df)
    duplicate_keys = (
        df.groupBy("product_id")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    is_missing_id = F.col("product_id").isNull() | (F.length("product_id") == 0)
    reason = F.when(is_missing_id, "missing_id").when(
        F.col("n_rows") > 1, "repeated_id"
    )
    validated_df = materialize(
        skew_join_by_product(df, duplicate_keys)
        .withColumn("reason", reason)
        .drop("n_rows"),
        "judged-export",
    )
    return validated_df.filter(F.col("reason").isNull()).drop(
        "reason"
    ), validated_df.filter(F.col("reason").isNotNull())
