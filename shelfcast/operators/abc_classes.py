"""ABC classification of products by revenue: top contributors (A), the middle tier (B) and the long tail (C)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import magnitude_bucket, null_to_zero
from shelfcast.operators.ordering import descending_sort_key, with_running_total
from shelfcast.operators.stock import product_revenue
from shelfcast.session import checkpoint

# Inclusive upper limits on cumulative revenue share for classes A and B.
CLASS_LIMITS = (0.8, 0.95)

_ROUNDING_ERROR = 1e-12
_HISTOGRAM_RESOLUTION = 256


def classify_abc(
    df: DataFrame,
    value_col: str = "annual_revenue",
    by: Sequence[str] = (),
    limits: tuple[float, float] = CLASS_LIMITS,
) -> DataFrame:
    """Add ``cum_pct`` and ``abc_class``, computed globally or within each ``by`` group.

    Products are ordered by value descending, then by ``product_id``. ``cum_pct`` is the cumulative share including
    the current product, so a product that crosses a limit falls into the next class. A total of 0 is treated as 1.
    """
    ranked = with_running_total(
        df, value_col, [descending_sort_key(value_col), "product_id"], by
    )
    share = F.coalesce(F.try_divide("running_total", "group_total"), "running_total")
    # Snap shares to the limits so that floating-point error, which depends on block boundaries, cannot change a class.
    snapped_shares = [
        F.when(F.abs(share - limit) < _ROUNDING_ERROR, limit) for limit in limits
    ]
    cum_pct = F.col("cum_pct")
    return (
        ranked.withColumn("cum_pct", F.coalesce(*snapped_shares, share))
        .withColumn(
            "abc_class",
            F.when(cum_pct <= limits[0], "A")
            .when(cum_pct <= limits[1], "B")
            .otherwise("C"),
        )
        .drop("running_total", "group_total")
    )


def classify_catalogue(products: DataFrame, sales_totals: DataFrame) -> DataFrame:
    """Add ``sales``, ``annual_revenue``, ``cum_pct`` and ``abc_class`` to a cleaned catalogue.

    Only IDs and amounts are ranked. Wide columns, such as descriptions, are joined back so they are shuffled only once.
    """
    revenue = product_revenue(
        products.select("product_id", "unit_cost"), sales_totals
    ).drop("unit_cost")
    classified = classify_abc(revenue).withColumnRenamed("product_id", "_id")
    return (
        products.drop(*classified.columns)
        .join(classified, F.col("product_id").eqNullSafe(F.col("_id")))
        .drop("_id")
    )


def approx_classify_abc(
    df: DataFrame,
    value_col: str = "annual_revenue",
    tolerance: float = 0.005,
    limits: tuple[float, float] = CLASS_LIMITS,
) -> DataFrame:
    """Add ``abc_class`` from a histogram of the values, without sorting or shuffling the products.

    All products in a bucket get the same class. Only products whose exact ``cum_pct`` is within ``tolerance`` of a
    limit can be misclassified. Falls back to exact classification if a boundary bucket is too large to guarantee this.
    """
    df = checkpoint(df)
    bucket = magnitude_bucket(F.col(value_col), _HISTOGRAM_RESOLUTION)
    histogram = df.groupBy(bucket.alias("bucket")).agg(F.sum(value_col).alias("amount"))
    histogram = histogram.toArrow().sort_by([("bucket", "descending")])
    buckets = histogram["bucket"].to_numpy()
    amounts = histogram["amount"].to_numpy()
    total = amounts.sum()
    if total > 0:
        cum_share = amounts.cumsum() / total
        prev_cum_share = cum_share - amounts / total
        boundary_idx = [int(np.argmax(cum_share > limit)) for limit in limits]
        errors = [
            (cum_share[i] - limit, limit - prev_cum_share[i])
            for i, limit in zip(boundary_idx, limits)
        ]
        if all(min(error) < tolerance for error in errors):
            # Assign a bucket that straddles a limit to the class covering most of its value.
            min_bucket_a, min_bucket_b = (
                int(buckets[i] + (over > under))
                for i, (over, under) in zip(boundary_idx, errors)
            )
            abc_class = (
                F.when(bucket >= min_bucket_a, "A")
                .when(bucket >= min_bucket_b, "B")
                .otherwise("C")
            )
            return df.withColumn("abc_class", abc_class)
    return classify_abc(df, value_col, limits=limits).drop("cum_pct")


def abc_share(classified: DataFrame) -> DataFrame:
    """Count the products in each class, with their percentage of all products (not of revenue)."""
    counts = classified.agg(
        F.count("*").alias("total"),
        *[F.count_if(F.col("abc_class") == name).alias(name) for name in "ABC"],
    )
    classes = counts.unpivot("total", list("ABC"), "abc_class", "n_products").filter(
        F.col("n_products") > 0
    )
    return classes.select(
        "abc_class",
        "n_products",
        (100.0 * F.col("n_products") / F.col("total")).alias("pct"),
    )


def abc_velocity_matrix(classified: DataFrame) -> DataFrame:
    """Aggregate revenue and stock by class and ``velocity_label``; products without a label count as unsold."""
    return classified.groupBy(
        "abc_class",
        F.coalesce("velocity_label", F.lit("unsold")).alias("velocity_label"),
    ).agg(
        F.count("*").alias("n_products"),
        F.sum("annual_revenue").alias("revenue"),
        F.sum("current_stock").alias("stock_units"),
        F.sum(F.col("current_stock") * F.col("unit_cost")).alias("stock_value"),
    )


def abc_migration(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Count class transitions across the whole catalogue between consecutive quarters with sales.

    Products with no sales in a quarter all share one class. They are represented by one placeholder row per quarter
    with a null ID, so the cost scales with the products sold rather than catalogue size times quarters.
    """
    quarter = F.trunc(F.col("date").cast("date"), "quarter").alias("quarter")
    quarterly = checkpoint(
        sales.groupBy("product_id", quarter).agg(F.sum("sales").alias("sales"))
    )
    revenue = quarterly.join(products, "product_id").select(
        "quarter", "product_id", (F.col("sales") * F.col("unit_cost")).alias("revenue")
    )
    placeholders = quarterly.select("quarter", F.lit(0.0).alias("revenue")).distinct()
    classified = classify_abc(
        revenue.unionByName(placeholders, allowMissingColumns=True),
        "revenue",
        by=["quarter"],
    )

    # Emit each row twice: as the current class for its own quarter and as the previous class for the next.
    null = F.lit(None)
    stacked = F.stack(
        F.lit(2),
        *(F.col("quarter"), null, F.col("abc_class"), F.col("revenue")),
        *(F.add_months("quarter", 3), F.col("abc_class"), null, F.lit(0.0)),
    )
    transitions = (
        classified.select(
            "product_id",
            stacked.alias("quarter", "previous_class", "abc_class", "revenue"),
        )
        .groupBy("quarter", "product_id")
        .agg(
            *[F.max(name).alias(name) for name in ("previous_class", "abc_class")],
            F.sum("revenue").alias("revenue"),
        )
        .groupBy(
            "quarter",
            F.col("product_id").isNull().alias("stand_in"),
            "previous_class",
            "abc_class",
        )
        .agg(
            F.count("product_id").alias("n_products"), F.sum("revenue").alias("revenue")
        )
    )
    return _with_idle_products(transitions, products.agg(F.count("*")).scalar())


def _with_idle_products(transitions: DataFrame, catalogue_size: Column) -> DataFrame:
    """Fill missing classes from the placeholder row, and use that row to count products unsold in both quarters."""
    quarter_window = Window.partitionBy("quarter")
    is_placeholder = F.col("stand_in")
    n_idle_in_both = catalogue_size - F.sum("n_products").over(quarter_window)
    return (
        transitions.withColumns(
            {
                "idle_before": F.max(
                    F.when(is_placeholder, F.col("previous_class"))
                ).over(quarter_window),
                "idle_after": F.max(F.when(is_placeholder, F.col("abc_class"))).over(
                    quarter_window
                ),
                "n_products": F.when(is_placeholder, n_idle_in_both).otherwise(
                    F.col("n_products")
                ),
            }
        )
        .filter(
            F.col("idle_before").isNotNull()
            & F.col("idle_after").isNotNull()
            & (F.col("n_products") > 0)
        )
        .groupBy(
            "quarter",
            F.coalesce("previous_class", "idle_before").alias("previous_class"),
            F.coalesce("abc_class", "idle_after").alias("abc_class"),
        )
        .agg(
            F.sum("n_products").alias("n_products"),
            null_to_zero(F.sum("revenue")).alias("revenue"),
        )
    )
