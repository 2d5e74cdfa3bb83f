"""End-to-end tests for the batch jobs, from input files to output files."""

import csv
import datetime as dt
from pathlib import Path

import pytest

from shelfcast.cli import main
from shelfcast.plans import stored_sales
from shelfcast.plans.prepare import load_tables, prepare_datasets
from shelfcast.plans.reports import (
    REPORT_METRICS,
    ReportSettings,
    run_inventory_reports,
)
from shelfcast.queries import (
    catalogue_sql,
    exports_sql,
    inputs,
    inputs_sql,
    jobs_sql,
    ledger,
    ledger_sql,
    replenishment,
)
from shelfcast.queries.inputs import TODAY
from shelfcast.sources.formats import InputFormat
from shelfcast.sources.published import get_current_version_path
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import write_csv, write_parquet
from shelfcast.streaming.products import get_stock_alerts
from shelfcast.streaming.results_sql import STOCK_ALERTS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
    stopping_before_commit,
)

REPORTS = (
    "abc_classification",
    "velocity_metrics",
    "seasonality_strength",
    "reorder_recommendations",
)
NAIVE_SETTINGS = ReportSettings("naive", today=TODAY)
PRODUCTS_CSV = "unit_cost,product_id,category,lead_time,reorder_level,initial_stock\n2.5,a,x,3,10,100\n"
LEDGER_HEADER = "sales,category,date,product_id\n"
LEDGER_CSV = LEDGER_HEADER + "".join(f"4,x,2025-03-2{i},a\n" for i in range(5))
EXPORT_CSV = (
    " Product_ID ,Catagory,Product_Name,Date_Received,Last_Order_Date,Expiration_Date,Unit_Price,Sales_Volume,"
    "Stock_Quantity,Reorder_Level,Lead_Time\n"
    'a,,Milk,3/1/2025,3/31/2025,4/9/2025,"$1,002.50",900,-4,5,12\n'
    "b,Fish,Cod,3/1/2025,3/2/2025,,$1,0,8,5,\n"
)


def read_records(csv_dir: Path) -> list[dict]:
    records = []
    for path in sorted(csv_dir.glob("part-*")):
        with path.open(newline="") as file:
            records += csv.DictReader(file)
    return records


def write_input_files(
    tmp_path: Path,
    products: str | None = PRODUCTS_CSV,
    transactions: str | None = LEDGER_CSV,
) -> Path:
    for name, content in (("products", products), ("transactions", transactions)):
        if content is not None:
            (tmp_path / f"{name}.csv").write_text(content)
    return tmp_path


@pytest.fixture(scope="module")
def awkward_csv_dir(spark, awkward_dir, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    for name, source in (
        ("products", "products"),
        ("transactions", "sales_ledger"),
        ("export", "stock_snapshot"),
    ):
        write_csv(
            inputs.read_table(spark, awkward_dir, source).repartition(3), csv_dir, name
        )
    return csv_dir


def test_reports_and_chart_data_from_csv_files(
    spark, many_partitions, awkward_dir, awkward_csv_dir, tmp_path
):
    reports = run_inventory_reports(spark, awkward_csv_dir, tmp_path, NAIVE_SETTINGS)
    database = connect_duckdb(awkward_dir)
    assert_matches_sql(
        reports.abc_classification, database, catalogue_sql.ABC_CLASSIFICATION
    )
    assert_matches_sql(reports.velocity_metrics, database, ledger_sql.VELOCITY)
    assert_matches_sql(
        reports.reorder_recommendations, database, jobs_sql.FOCUS_REORDER_REPORT
    )
    assert_matches_sql(reports.stock_vs_sales, database, catalogue_sql.STOCK_VS_SALES)
    assert_matches_sql(reports.abc_share, database, catalogue_sql.ABC_SHARE)
    assert_matches_sql(reports.monthly_trend, database, catalogue_sql.MONTHLY_TREND)
    assert collect_sorted_rows(reports.seasonality_strength) == collect_sorted_rows(
        ledger.seasonality_strength(spark, awkward_dir)
    )
    assert {path.name for path in Path(reports.folder).glob("[!._]*")} == {
        "charts",
        *[f"{name}.csv" for name in REPORTS],
    }
    dropped_rows_sql = f"SELECT outcome, count(*) FROM ({inputs_sql.LEDGER_WITH_OUTCOME}) WHERE outcome <> 'kept' GROUP BY 1"
    assert reports.dropped_rows == dict(database.sql(dropped_rows_sql).fetchall())

    written_rows = []
    for name, metric in REPORT_METRICS.items():
        records = read_records(Path(reports.folder, f"{name}.csv"))
        assert records == sorted(
            records,
            key=lambda row: (-float(row.get("annual_revenue", 0)), row["product_id"]),
        )
        written_rows += [
            (name, row_number, row["product_id"], float(row[metric]))
            for row_number, row in enumerate(records, 1)
        ]
    assert_rows_equal(reports.records(), written_rows)


def test_failed_run_leaves_published_version_intact(spark, tmp_path):
    def read_published_files() -> dict:
        return {
            path: path.read_bytes()
            for path in Path(get_current_version_path(spark, output_dir)).rglob(
                "part-*"
            )
        }

    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        read_published_files()
    run_inventory_reports(
        spark, write_input_files(tmp_path), output_dir, NAIVE_SETTINGS
    )
    original_files = read_published_files()
    input_dir = write_input_files(
        tmp_path, transactions=LEDGER_CSV.replace("4,x", "9,x")
    )
    with pytest.raises(Exception, match="must give 30 finite values"):
        run_inventory_reports(
            spark, input_dir, output_dir, ReportSettings(lambda history, future: [])
        )
    with stopping_before_commit():
        run_inventory_reports(spark, input_dir, output_dir, NAIVE_SETTINGS)
    assert (
        read_published_files() == original_files
        and len({path.parent for path in original_files}) == 8
    )


def test_regional_date_formats_produce_same_reports_as_iso_dates(
    spark, tmp_path, capsys
):
    regional_csv = (
        LEDGER_HEADER
        + "".join(f"4,x, 3/2{i}/2025,a\n" for i in range(4))
        + "4,x,24/03/2025,a\n"
    )
    input_dir = write_input_files(
        tmp_path,
        transactions=regional_csv
        + "1,x,3/1/2025,NA\n1,x,2025-03-01,NA\n1,x,2/30/2025,a\n",
    )
    options = [
        "--date-format",
        "M/d/yyyy",
        "--date-format",
        "d/M/yyyy",
        "--null-marker",
        "NA",
        "--model",
        "naive",
    ]
    main(
        [
            "reports",
            str(input_dir),
            str(tmp_path / "out"),
            "--today",
            "2025-04-01",
            *options,
        ]
    )
    assert "Dropped 3 ledger rows" in capsys.readouterr().out
    (recommendation,) = read_records(
        tmp_path / "out" / "set-000001" / "reorder_recommendations.csv"
    )
    assert list(recommendation.values()) == [
        "a",
        "3",
        "80.0",
        "12.0",
        "10.0",
        "0",
        "false",
        "2025-04-08",
        "",
    ]
    default_tables = load_tables(
        spark, input_dir / "products.csv", input_dir / "transactions.csv"
    )
    assert (
        default_tables.transactions.first().product_id,
        default_tables.dropped_rows(),
    ) == ("NA", {"bad_date": 7})


def test_date_formats_with_month_names_times_and_optional_sections(spark):
    date_strings = [
        "1.3.2025",
        "01.03.2025 08:15",
        "1 Mar 2025",
        "20250301",
        "31.12.9999",
        "001.3.2025",
        "1.3.25",
    ]
    input_format = InputFormat(["d.M.yyyy[ HH:mm]", "d MMM yyyy", "yyyyMMdd"])
    dates_df = input_format.apply(
        spark.createDataFrame([(text,) for text in date_strings], "date string")
    ).selectExpr("date(date)")
    assert [row.date for row in dates_df.collect()] == [dt.date(2025, 3, 1)] * 4 + [
        None
    ] * 3


def test_mixed_line_endings_do_not_drop_rows(spark, tmp_path):
    ledger_csv = (LEDGER_HEADER + "4,x,2025-03-01,a\n" * 100).replace(
        "\n", "\r\n"
    ) + "4,x,2025-03-02,a\n" * 900
    prepared = prepare_datasets(
        spark, write_input_files(tmp_path, transactions=ledger_csv), tmp_path / "out"
    )
    assert prepared.inventory.first().total_sales_to_date == 4000


def test_additive_recommendations_for_full_catalogue(
    spark, awkward_dir, awkward_csv_dir, tmp_path
):
    reports = run_inventory_reports(
        spark,
        awkward_csv_dir,
        tmp_path,
        ReportSettings(today=TODAY, focus_products=None),
    )
    assert_rows_equal(
        reports.reorder_recommendations,
        collect_sorted_rows(
            replenishment.reorder_additive(spark, awkward_dir).drop("forecast")
        ),
    )


def test_typed_parquet_inputs_with_numeric_ids_and_stale_abc_class(spark, tmp_path):
    product_exprs = (
        "'x' AS category",
        "3 AS lead_time",
        "10 AS reorder_level",
        "100 AS initial_stock",
        "2.5 AS unit_cost",
    )
    sales_exprs = (
        "timestamp_ntz'2025-03-20 08:00:00' + make_interval(0, 0, 0, id) AS date",
        "'x' AS category",
        "4 AS sales",
    )
    write_parquet(
        spark.range(1).selectExpr(
            "7 AS product_id", "'A' AS abc_class", *product_exprs
        ),
        tmp_path,
        "products",
    )
    write_parquet(
        spark.range(5).selectExpr("7 AS product_id", *sales_exprs),
        tmp_path,
        "transactions",
    )
    reports = run_inventory_reports(spark, tmp_path, tmp_path / "out", NAIVE_SETTINGS)
    assert_rows_equal(
        reports.abc_classification.select("product_id", "annual_revenue", "abc_class"),
        [("7", 50.0, "C")],
    )
    assert_rows_equal(
        reports.reorder_recommendations,
        [("7", 3, 80.0, 12.0, 10.0, 0, False, dt.date(2025, 4, 8), None)],
    )


def test_empty_ledger_publishes_header_only_reports(spark, tmp_path):
    output_dir = tmp_path / "out"
    run_inventory_reports(
        spark, write_input_files(tmp_path), output_dir, NAIVE_SETTINGS
    )
    (recommendation,) = read_records(
        output_dir / "set-000001" / "reorder_recommendations.csv"
    )
    assert list(recommendation.values()) == [
        "a",
        "3",
        "80.0",
        "12.0",
        "10.0",
        "0",
        "false",
        "2025-04-08",
        "",
    ]

    run_inventory_reports(
        spark,
        write_input_files(tmp_path, transactions=LEDGER_HEADER),
        output_dir,
        ReportSettings(),
    )
    output_dir = Path(get_current_version_path(spark, output_dir))
    assert [len(read_records(output_dir / f"{name}.csv")) for name in REPORTS] == [
        1,
        0,
        0,
        0,
    ]
    assert (
        next(output_dir.glob("reorder_recommendations.csv/part-*")).read_text()
        == ",".join(recommendation) + "\n"
    )


@pytest.mark.parametrize(
    "files, error, message",
    [
        ({"transactions": None}, FileNotFoundError, "transactions.csv"),
        ({"products": None}, FileNotFoundError, "products.csv"),
        ({"transactions": "product_id,category\n"}, ValueError, r"\['date', 'sales'\]"),
        (
            {"transactions": LEDGER_CSV + '4,"x\n' + LEDGER_CSV},
            ValueError,
            "transactions.csv ends inside quotes",
        ),
        (
            {"products": PRODUCTS_CSV + "1,a,y,1,1,1\n"},
            ValueError,
            r"repeated product ids, such as \['a'\]",
        ),
    ],
)
def test_invalid_input_fails_before_writing_output(
    spark, tmp_path, files, error, message
):
    with pytest.raises(error, match=message):
        run_inventory_reports(
            spark,
            write_input_files(tmp_path, **files),
            tmp_path / "out",
            NAIVE_SETTINGS,
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "options", [{"model": "guess"}, {"horizon": 0}, {"focus_products": -1}]
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        ReportSettings(**options)


def test_prepared_datasets(spark, awkward_dir, awkward_csv_dir, tmp_path):
    prepared = prepare_datasets(spark, awkward_csv_dir, tmp_path)
    database = connect_duckdb(awkward_dir)
    assert_matches_sql(prepared.products, database, inputs_sql.CLEAN_PRODUCTS)
    assert_matches_sql(prepared.features, database, ledger_sql.DEMAND_FEATURES)
    assert_matches_sql(
        prepared.inventory.drop("description"), database, catalogue_sql.CURRENT_STOCK
    )


def test_prepare_datasets_uses_provided_current_stock(spark, tmp_path):
    products_csv = PRODUCTS_CSV.replace("stock\n", "stock,current_stock\n").replace(
        "100\n", "100,55\n"
    )
    position_df = prepare_datasets(
        spark, write_input_files(tmp_path, products_csv), tmp_path / "out"
    ).latest_position()
    assert_rows_equal(
        position_df, [("a", 20, 55, 5, dt.date(2025, 3, 24), 4.0, 4.0, 4.0)]
    )


def test_cli_builds_reports_from_synthetic_data(spark, tmp_path, capsys):
    input_dir, output_dir = str(tmp_path / "data"), tmp_path / "out"
    generate_args = [
        "generate",
        input_dir,
        "--products",
        "10",
        "--start",
        "2024-01-01",
        "--end",
        "2024-03-31",
        "--seed",
        "7",
    ]
    main(generate_args)
    main(
        [
            "reports",
            input_dir,
            str(output_dir),
            "--model",
            "naive",
            "--horizon",
            "14",
            "--trend-products",
            "1",
        ]
    )
    assert "Advised on 10 products" in capsys.readouterr().out
    main(["current-reports", str(output_dir)])
    output_dir = Path(capsys.readouterr().out.strip())
    assert [len(read_records(output_dir / f"{name}.csv")) for name in REPORTS] == [
        10
    ] * 4
    assert [
        len(read_records(output_dir / "charts" / f"{name}.csv"))
        for name in ("forecasts", "monthly_trend")
    ] == [140, 3]
    with pytest.raises(SystemExit, match="already holds"):
        main(generate_args)


def test_cli_export_jobs(spark, tmp_path, capsys):
    export_path = tmp_path / "export.csv"
    export_path.write_text(EXPORT_CSV)
    main(
        [
            "clean-export",
            str(export_path),
            str(tmp_path / "cleaned"),
            "--today",
            "2025-04-01",
        ]
    )
    main(["convert-export", str(export_path), str(tmp_path / "data")])
    main(["prepare", str(tmp_path / "data"), str(tmp_path / "prepared")])
    main(["export-reports", str(export_path), str(tmp_path / "all [2]")])
    stdout = capsys.readouterr().out
    assert (
        "At or below reorder level: 1" in stdout
        and "Expired or expiring soon: 1" in stdout
    )
    assert (tmp_path / "prepared" / "inventory.parquet").exists()
    assert (
        len(
            read_records(
                tmp_path
                / "all [2]"
                / "reports"
                / "set-000001"
                / "reorder_recommendations.csv"
            )
        )
        == 1
    )


def test_cli_updates_stored_tables(spark, tmp_path, capsys):
    input_dir = write_input_files(tmp_path)
    store_dir = str(tmp_path / "store")
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "good.csv").write_text(LEDGER_CSV)
    (inbox_dir / "bad.csv").write_text("date,sales\n")
    (tmp_path / "revision.csv").write_text(
        PRODUCTS_CSV.replace("2.5", "NA") + "1,b,x,1,1,1\n"
    )
    (tmp_path / "load.csv").write_text(
        "date,product_id,category,sales,load_date\n2025-03-01,a,x,3,2025-03-02\n"
    )
    main(
        [
            "append-files",
            str(inbox_dir),
            store_dir,
            "--start-from",
            f"{input_dir}/transactions.csv",
        ]
    )
    main(["upsert-catalogue", f"{input_dir}/products.csv", store_dir])
    main(["upsert-catalogue", f"{input_dir}/revision.csv", store_dir])
    main(["update-features", f"{input_dir}/load.csv", "first", store_dir])
    main(
        [
            "rerun",
            f"{input_dir}/products.csv",
            store_dir,
            f"{tmp_path}/out",
            "--new-sales",
            f"{input_dir}/transactions.csv",
        ]
    )
    stdout = capsys.readouterr().out
    store = TableStore(spark, store_dir)
    assert all(
        text in stdout
        for text in ("1 files are in quarantine", "'updated': 1", "'inserted': 1")
    )
    assert_rows_equal(
        store.read(stored_sales.DAILY_SALES).select("sales", "added_sales"),
        [(8, 4)] * 5,
    )
    assert store.read(stored_sales.DEMAND_FEATURES).first().last_load_date == dt.date(
        2025, 3, 2
    )
    assert (
        len(
            read_records(
                tmp_path / "out" / "set-000001" / "reorder_recommendations.csv"
            )
        )
        == 1
    )


def test_cli_stream_and_query_commands(spark, awkward_dir, tmp_path, caplog):
    stream_args = [
        "stream",
        "stock-alerts",
        f"{awkward_dir}/sales_*.parquet",
        str(tmp_path / "store"),
    ]
    with pytest.raises(SystemExit, match="needs --catalogue"):
        main(stream_args)
    main([*stream_args, "--catalogue", f"{awkward_dir}/products.parquet"])
    main(["query", "velocity", awkward_dir, "--output-dir", str(tmp_path)])
    database = connect_duckdb(awkward_dir)
    assert_matches_sql(
        get_stock_alerts(TableStore(spark, tmp_path / "store")), database, STOCK_ALERTS
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/velocity.parquet"),
        database,
        ledger_sql.VELOCITY,
    )
    main(["query", "low_stock", awkward_dir])
    assert f"{len(database.sql(exports_sql.LOW_STOCK))} lines" in caplog.text
