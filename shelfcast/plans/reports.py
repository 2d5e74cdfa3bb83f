"""Main batch job that builds four CSV reports and the chart data from a catalogue and a ledger."""

import datetime as dt
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators import stock
from shelfcast.operators.abc_classes import abc_share, classify_catalogue
from shelfcast.operators.cleaning import clean_products, daily_sales_with_rejections
from shelfcast.operators.demand import lifetime_sales, velocity
from shelfcast.operators.forecast import (
    HORIZON,
    SeriesModel,
    validate_forecast_options,
    forecast_demand,
    forecast_paths,
)
from shelfcast.operators.ordering import with_running_total
from shelfcast.operators.partitions import use_small_partitions
from shelfcast.operators.reorder import ADVICE_COLUMNS, SAFETY_FACTOR, with_advice
from shelfcast.operators.seasonality import seasonality_strength
from shelfcast.operators.series import partition_and_sort_series
from shelfcast.plans.prepare import read_inputs
from shelfcast.session import cached, checkpoint, run_together, materialize
from shelfcast.sources import paths, published
from shelfcast.sources.formats import InputFormat
from shelfcast.sources.layouts import (
    CATALOGUE_COLUMNS,
    OPTIONAL_CATALOGUE_COLUMNS,
    require_columns,
    require_unique_ids,
)
from shelfcast.sources.paths import Location
from shelfcast.sources.tables import read_typed_csv, write_csv

# The top products are broadcast, so their count is capped.
MAX_TOP_PRODUCTS = 100_000

# Report name -> primary metric column.
REPORT_METRICS = {
    "abc_classification": "cum_pct",
    "velocity_metrics": "speed_ratio",
    "seasonality_strength": "seasonality_strength",
    "reorder_recommendations": "recommended_reorder_qty",
}


@dataclass(frozen=True)
class ReportSettings:
    """Options for a report run, validated before any processing starts.

    Forecasts and reorder recommendations cover only the top ``focus_products`` products by revenue; ``None`` means
    the whole catalogue.
    """

    model: str | SeriesModel = "additive"
    horizon: int = HORIZON
    today: dt.date = field(default_factory=dt.date.today)
    safety_factor: float = SAFETY_FACTOR
    focus_products: int | None = stock.FOCUS_PRODUCTS
    trend_products: int = stock.TREND_PRODUCTS
    input_format: InputFormat = InputFormat()

    def __post_init__(self) -> None:
        validate_forecast_options(self.model, self.horizon)
        if self.safety_factor < 0:
            raise ValueError(
                f"The safety factor must not be negative, but is {self.safety_factor}"
            )
        for count in (self.focus_products or 0, self.trend_products):
            if not 0 <= count <= MAX_TOP_PRODUCTS:
                raise ValueError(
                    f"The number of leading products must be from 0 to {MAX_TOP_PRODUCTS}, not {count}"
                )


@dataclass(frozen=True)
class InventoryReports:
    """A published report set: its folder, dropped ledger row counts by reason, four reports and four chart tables."""

    folder: str
    dropped_rows: dict[str, int]
    abc_classification: DataFrame
    velocity_metrics: DataFrame
    seasonality_strength: DataFrame
    reorder_recommendations: DataFrame
    stock_vs_sales: DataFrame
    abc_share: DataFrame
    monthly_trend: DataFrame
    forecasts: DataFrame

    def records(self) -> DataFrame:
        """Return every record of the four reports with its 1-based row number in file order and its primary metric."""
        order_columns = F.col("_metadata.file_name").alias(
            "file"
        ), F.monotonically_increasing_id().alias("row")
        report_records = [
            getattr(self, name).select(
                F.lit(name).alias("report"),
                *order_columns,
                "product_id",
                F.col(metric).cast("double").alias("figure"),
            )
            for name, metric in REPORT_METRICS.items()
        ]
        all_records = materialize(
            reduce(DataFrame.union, report_records).withColumn("one", F.lit(1)),
            "records",
        )
        numbered = with_running_total(
            all_records, "one", ["file", "row"], by=["report"]
        )
        return numbered.select(
            "report", F.col("running_total").alias("record_no"), "product_id", "figure"
        )


def run_inventory_reports(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location,
    settings: ReportSettings | None = None,
) -> InventoryReports:
    """Build the reports from ``products.csv`` and ``transactions.csv`` (or ``.parquet``) in ``data_dir``."""
    return write_inventory_reports(
        *read_inputs(spark, data_dir), output_dir, settings or ReportSettings()
    )


def write_inventory_reports(
    products: DataFrame,
    ledger: DataFrame,
    output_dir: Location,
    settings: ReportSettings,
) -> InventoryReports:
    """Clean a raw catalogue and ledger, and publish their reports as the current report set in ``output_dir``.

    The ABC report is sorted by descending revenue and the others by product. Missing columns and duplicate catalogue
    ids raise ``ValueError`` before anything is written, and any later failure leaves the previous set current. Each
    input is read once: daily sales are partitioned by product and cached, so reports reuse them without reshuffling.
    """
    spark = products.sparkSession
    staging_dir = published.new_draft_name(output_dir)
    products, ledger = map(settings.input_format.apply, (products, ledger))
    require_columns(products, CATALOGUE_COLUMNS, "catalogue")
    validated = partition_and_sort_series(daily_sales_with_rejections(ledger))
    daily = validated.filter(F.col("reason").isNull()).drop("reason")
    rejected = validated.filter(F.col("reason").isNotNull())
    with use_small_partitions(spark), cached(products), cached(
        validated, keep_partitions=True
    ):
        catalogue, rejection_counts, _ = run_together(
            spark,
            lambda: clean_products(products),
            lambda: dict(rejected.select("reason", "sales").collect()),
            lambda: require_unique_ids(products, allow_null=True),
        )
        with cached(lifetime_sales(daily), keep_partitions=True) as sales_totals:
            # Ranking the catalogue is a series of small jobs; run the ledger reports concurrently to use idle executors.
            catalogue_schemas, ledger_schemas = run_together(
                spark,
                lambda: _write_tables(
                    _build_catalogue_reports(catalogue, daily, sales_totals, settings),
                    staging_dir,
                ),
                lambda: _write_tables(_build_ledger_reports(daily), staging_dir),
            )
    folder = published.publish(spark, staging_dir, output_dir)
    tables = {
        name: read_typed_csv(
            spark, paths.join(_resolve_output_dir(folder, name), f"{name}.csv"), schema
        )
        for name, schema in (catalogue_schemas | ledger_schemas).items()
    }
    return InventoryReports(folder, rejection_counts, **tables)


def _build_ledger_reports(daily: DataFrame) -> dict[str, DataFrame]:
    return {
        "seasonality_strength": seasonality_strength(daily),
        "velocity_metrics": velocity(daily),
    }


def _build_catalogue_reports(
    catalogue: DataFrame,
    daily: DataFrame,
    sales_totals: DataFrame,
    settings: ReportSettings,
) -> dict[str, DataFrame]:
    known_columns = [
        name
        for name in catalogue.columns
        if name in (*CATALOGUE_COLUMNS, *OPTIONAL_CATALOGUE_COLUMNS)
    ]
    stock_position = stock.stock_and_revenue(
        catalogue.select(*known_columns), sales_totals
    )
    top_n = max(settings.focus_products or 0, settings.trend_products)
    classified, top_products = run_together(
        catalogue.sparkSession,
        lambda: classify_catalogue(catalogue, sales_totals),
        lambda: F.broadcast(checkpoint(stock.focus_products(stock_position, top_n))),
    )
    forecast_all = settings.focus_products is None
    inventory = (
        stock_position
        if forecast_all
        else top_products.filter(F.col("place") <= settings.focus_products)
    )
    forecasts = forecast_paths(
        daily.join(inventory, "product_id", "left_semi"),
        settings.model,
        settings.horizon,
    )
    recommendations = with_advice(
        inventory.join(forecasts, "product_id"), settings.today, settings.safety_factor
    )
    return {
        "reorder_recommendations": recommendations.select(*ADVICE_COLUMNS),
        "abc_classification": classified,
        "forecasts": forecast_demand(
            daily, inventory, settings.model, settings.horizon
        ),
        "abc_share": abc_share(classified),
        "stock_vs_sales": stock.stock_vs_sales(stock_position),
        "monthly_trend": stock.monthly_trend(
            top_products, daily, settings.trend_products
        ),
    }


def _resolve_output_dir(folder: str, name: str) -> str:
    return folder if name in REPORT_METRICS else paths.join(folder, "charts")


def _write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, StructType]:
    """Write the tables concurrently and return their schemas."""
    spark = next(iter(tables.values())).sparkSession
    run_together(
        spark, *[partial(_write, table, folder, name) for name, table in tables.items()]
    )
    return {name: table.schema for name, table in tables.items()}


def _write(table: DataFrame, folder: str, name: str) -> None:
    if name not in REPORT_METRICS:
        write_csv(table, _resolve_output_dir(folder, name), name)
        return
    sort_keys = [F.desc("annual_revenue")] if name == "abc_classification" else []
    # Materialize first: a global sort samples its input, which would otherwise compute the report twice.
    write_csv(materialize(table, name).orderBy(*sort_keys, "product_id"), folder, name)
