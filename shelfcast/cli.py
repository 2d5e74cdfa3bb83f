"""Command-line interface: ``python -m shelfcast <job> ...``, or ``spark-submit`` with the package's ``__main__.py``."""

import datetime as dt
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from shelfcast.operators import snapshot_reports
from shelfcast.operators.cleaning import clean_products
from shelfcast.operators.forecast import HORIZON, MODEL_NAMES, validate_forecast_options
from shelfcast.operators.reorder import DEFAULT_LEAD_TIME, SAFETY_FACTOR
from shelfcast.operators.stock import FOCUS_PRODUCTS, TREND_PRODUCTS
from shelfcast.plans import exports, rerun, stored_catalogue, stored_sales
from shelfcast.plans.generate import generate_dataset
from shelfcast.plans.prepare import prepare_datasets
from shelfcast.plans.purchase_orders import clean_orders
from shelfcast.plans.reports import (
    InventoryReports,
    ReportSettings,
    run_inventory_reports,
)
from shelfcast.queries.inputs import TODAY, TODAY_SETTING
from shelfcast.queries.listing import collect_queries
from shelfcast.session import build_session
from shelfcast.sources.formats import InputFormat
from shelfcast.sources.inbox import QUARANTINED_FILES, read_inbox_folder
from shelfcast.sources.published import get_current_version_path
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import read_table, write_parquet
from shelfcast.streaming import catalogue, ledger, products, runner

_LEDGER_STREAMS = {
    "ingest": ledger.ingest_ledger,
    "daily-sales": ledger.update_daily_totals,
    "velocity": products.update_velocity,
}
_STREAMS_WITH_CATALOGUE = {
    "category-demand": ledger.update_category_demand,
    "reorder-advice": products.update_advice,
    "stock-alerts": products.update_stock_alerts,
}
_INBOX_STREAMS = {"export-catalogue": catalogue.update_live_catalogue}
_STREAMS = _LEDGER_STREAMS | _STREAMS_WITH_CATALOGUE | _INBOX_STREAMS


def _input_format(options: Namespace) -> InputFormat:
    return InputFormat(tuple(options.date_format), tuple(options.null_marker))


def _report_settings(options: Namespace) -> ReportSettings:
    return ReportSettings(
        model=options.model,
        horizon=options.horizon,
        today=options.today,
        safety_factor=options.safety_factor,
        focus_products=None if options.all_products else options.focus_products,
        trend_products=options.trend_products,
        input_format=_input_format(options),
    )


def _print_published_path(reports: InventoryReports) -> None:
    print(
        f"Dropped {sum(reports.dropped_rows.values())} ledger rows: {reports.dropped_rows}"
    )
    print(f"Advised on {reports.reorder_recommendations.count()} products")
    print(f"Published {reports.folder}")


def _run_reports(spark: SparkSession, options: Namespace) -> None:
    """Build the four reports from products.csv and transactions.csv in a data folder."""
    _print_published_path(
        run_inventory_reports(
            spark, options.data_dir, options.output_dir, _report_settings(options)
        )
    )


def _print_current_reports(spark: SparkSession, options: Namespace) -> None:
    """Print the path of the latest complete set of reports."""
    print(get_current_version_path(spark, options.output_dir))


def _clean_orders(spark: SparkSession, options: Namespace) -> None:
    """Split purchase orders into a clean table and a quarantine table."""
    cleaned = clean_orders(
        read_table(spark, options.orders), options.output_dir, options.today
    )
    print(
        f"Rejected orders: {dict(cleaned.quarantine.groupBy('reason').count().collect())}"
    )


def _prepare_tables(spark: SparkSession, options: Namespace) -> None:
    """Write the cleaned catalogue, demand features and inventory for a data folder."""
    prepare_datasets(
        spark, options.data_dir, options.output_dir, _input_format(options)
    )


def _clean_export(spark: SparkSession, options: Namespace) -> None:
    """Cast and repair the columns of a grocery stock export, and save it as CSV and Parquet."""
    cleaned = exports.clean_export(
        spark, options.export, options.output_dir, options.stamp
    )
    export_df = cleaned.parquet
    print(f"Repairs: {cleaned.repairs}")
    if {"stock_quantity", "reorder_level"} <= set(export_df.columns):
        print(
            f"At or below reorder level: {snapshot_reports.low_stock(export_df).count()}"
        )
    if "expiration_date" in export_df.columns:
        print(
            f"Expired or expiring soon: {snapshot_reports.expiring_soon(export_df, options.today).count()}"
        )


def _convert_export(spark: SparkSession, options: Namespace) -> None:
    """Convert a grocery stock export into products.csv and transactions.csv."""
    exports.convert_export(
        spark,
        options.export,
        options.output_dir,
        options.lead_time,
        options.today,
        options.repair,
    )


def _export_reports(spark: SparkSession, options: Namespace) -> None:
    """Build the four reports end to end from a grocery stock export."""
    result = exports.run_export_reports(
        spark,
        options.export,
        options.output_dir,
        _report_settings(options),
        options.lead_time,
    )
    print(f"Set aside {result.quarantine.count()} rows with a missing or repeated id")
    _print_published_path(result.reports)


def _generate_sample_data(spark: SparkSession, options: Namespace) -> None:
    """Invent a products.csv and a transactions.csv to try the jobs on."""
    generate_dataset(
        spark,
        options.data_dir,
        options.products,
        options.start,
        options.end,
        options.seed,
    )


def _append_and_rebuild_reports(spark: SparkSession, options: Namespace) -> None:
    """Append today's new sales to a stored ledger, and rebuild the reports from the full history."""
    new_sales = read_table(spark, options.new_sales) if options.new_sales else None
    store = TableStore(spark, options.store)
    catalogue_df = read_table(spark, options.catalogue)
    _print_published_path(
        rerun.rerun_reports(
            store,
            catalogue_df,
            options.output_dir,
            _report_settings(options),
            new_sales,
            options.load_id,
        )
    )


def _append_files(spark: SparkSession, options: Namespace) -> None:
    """Merge a folder of incoming ledger CSV files into stored daily sales, processing each file once."""
    store = TableStore(spark, options.store)
    if options.start_from:
        stored_sales.init_daily_sales(store, read_table(spark, options.start_from))
    stored_sales.append_ledger_files(
        store, read_inbox_folder(spark, options.inbox_dir, "transactions")
    )
    print(f"{store.read(QUARANTINED_FILES).count()} files are in quarantine")


def _update_features(spark: SparkSession, options: Namespace) -> None:
    """Update stored demand features from a batch of ledger rows, once per label."""
    stored_sales.update_demand_features(
        TableStore(spark, options.store),
        read_table(spark, options.sales),
        options.label,
    )


def _upsert_catalogue(spark: SparkSession, options: Namespace) -> None:
    """Upsert a catalogue file into the stored catalogue, initialising it if needed."""
    store = TableStore(spark, options.store)
    updates_df = read_table(spark, options.catalogue)
    stored_catalogue.init_catalogue(store, updates_df)
    print(
        dict(
            stored_catalogue.upsert_catalogue(store, updates_df)
            .groupBy("outcome")
            .count()
            .collect()
        )
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query that updates a stored table from Parquet files in a landing folder."""
    process_batch = _STREAMS[options.name]
    if options.name in _STREAMS_WITH_CATALOGUE:
        if not options.catalogue:
            raise ValueError(f"The stream {options.name} needs --catalogue")
        process_batch = partial(
            process_batch, products=clean_products(read_table(spark, options.catalogue))
        )
    if options.name == "reorder-advice":
        validate_forecast_options("naive", options.horizon)
        process_batch = partial(
            process_batch,
            today=options.today,
            horizon=options.horizon,
            safety_factor=options.safety_factor,
        )
    read_stream = (
        runner.inbox_stream if options.name in _INBOX_STREAMS else runner.ledger_stream
    )
    stream = read_stream(spark, options.landing_dir, options.files_per_batch)
    runner.start(
        stream, process_batch, TableStore(spark, options.store), options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables, and show the first rows or write the full result."""
    if options.today:
        spark.conf.set(TODAY_SETTING, options.today.isoformat())
    result = collect_queries()[options.name](spark, options.data_dir)
    if options.output_dir:
        write_parquet(result, options.output_dir, options.name)
    else:
        result.show()


def _add_report_options(command: ArgumentParser, default_model: str) -> None:
    command.add_argument("--model", choices=MODEL_NAMES, default=default_model)
    command.add_argument(
        "--focus-products",
        type=int,
        default=FOCUS_PRODUCTS,
        help="best earners to advise on",
    )
    command.add_argument(
        "--all-products",
        action="store_true",
        help="advise on the whole catalogue instead",
    )
    command.add_argument(
        "--trend-products",
        type=int,
        default=TREND_PRODUCTS,
        help="monthly trends to deliver",
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(
        prog="shelfcast", description="Stock and demand analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    parse_date = dt.date.fromisoformat

    def add_job(
        name: str, handler: Callable, *arguments: str, name_choices: Sequence[str] = ()
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if name_choices:
            command.add_argument(
                "name", choices=name_choices, metavar="name", help="one of %(choices)s"
            )
        for argument in arguments:
            command.add_argument(argument)
        return command

    reports_cmd = add_job("reports", _run_reports, "data_dir", "output_dir")
    add_job("current-reports", _print_current_reports, "output_dir")
    prepare_cmd = add_job("prepare", _prepare_tables, "data_dir", "output_dir")
    clean_orders_cmd = add_job("clean-orders", _clean_orders, "orders", "output_dir")
    clean_export_cmd = add_job("clean-export", _clean_export, "export", "output_dir")
    clean_export_cmd.add_argument(
        "--stamp", help="yyyyMMdd_HHmmss to name the copies by; now by default"
    )
    convert_cmd = add_job("convert-export", _convert_export, "export", "output_dir")
    convert_cmd.add_argument(
        "--repair",
        action="store_true",
        help="repair categories and negative quantities first",
    )
    export_reports_cmd = add_job(
        "export-reports", _export_reports, "export", "output_dir"
    )

    rerun_cmd = add_job(
        "rerun", _append_and_rebuild_reports, "catalogue", "store", "output_dir"
    )
    rerun_cmd.add_argument(
        "--new-sales",
        help="ledger rows to append, unless this load has been appended before",
    )
    rerun_cmd.add_argument(
        "--load-id",
        help="the load's name; by default it is known by --today and its rows",
    )
    append_cmd = add_job("append-files", _append_files, "inbox_dir", "store")
    append_cmd.add_argument("--start-from", help="a ledger to fill a new store with")
    add_job("update-features", _update_features, "sales", "label", "store")
    add_job("upsert-catalogue", _upsert_catalogue, "catalogue", "store")

    stream_cmd = add_job(
        "stream", _stream, "landing_dir", "store", name_choices=list(_STREAMS)
    )
    stream_cmd.add_argument(
        "--catalogue", help=f"the catalogue, for {', '.join(_STREAMS_WITH_CATALOGUE)}"
    )
    stream_cmd.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute', rather than until caught up",
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument(
        "--today",
        type=parse_date,
        help="the day to advise from; by default the day of each batch",
    )
    query_cmd = add_job(
        "query", _query, "data_dir", name_choices=list(collect_queries())
    )
    query_cmd.add_argument(
        "--today", type=parse_date, help=f"the day to plan from; {TODAY} by default"
    )
    query_cmd.add_argument(
        "--output-dir", help="folder in which to write the result as Parquet"
    )

    generate_cmd = add_job("generate", _generate_sample_data, "data_dir")
    generate_cmd.add_argument("--products", type=int, default=80)
    generate_cmd.add_argument("--start", type=parse_date, default=dt.date(2023, 1, 1))
    generate_cmd.add_argument("--end", type=parse_date, default=dt.date(2024, 12, 31))
    generate_cmd.add_argument("--seed", type=int, default=42)

    for command in (
        reports_cmd,
        clean_export_cmd,
        convert_cmd,
        export_reports_cmd,
        rerun_cmd,
        clean_orders_cmd,
    ):
        command.add_argument(
            "--today",
            type=parse_date,
            default=dt.date.today(),
            help="the day to plan from",
        )
    for command, default_model in (
        (reports_cmd, "additive"),
        (export_reports_cmd, "naive"),
        (rerun_cmd, "naive"),
    ):
        _add_report_options(command, default_model)
    for command in (reports_cmd, export_reports_cmd, rerun_cmd, stream_cmd):
        command.add_argument(
            "--horizon", type=int, default=HORIZON, help="days to forecast"
        )
        command.add_argument("--safety-factor", type=float, default=SAFETY_FACTOR)
    export_reports_cmd.set_defaults(date_format=(), null_marker=())
    for command in (reports_cmd, prepare_cmd, rerun_cmd):
        add_repeatable_option = partial(
            command.add_argument, action="append", default=[]
        )
        add_repeatable_option(
            "--date-format",
            help="a pattern such as M/d/yyyy, instead of ISO; the first of several that fits wins",
        )
        add_repeatable_option(
            "--null-marker",
            help="a text such as NA that means no value; may be repeated",
        )
    for command in (convert_cmd, export_reports_cmd):
        command.add_argument(
            "--lead-time",
            type=int,
            default=DEFAULT_LEAD_TIME,
            help="days, if the export has none",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On missing or invalid input, exit with a one-line message and status 1."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"shelfcast: {error}") from error
