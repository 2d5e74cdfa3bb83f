"""Generate a small test dataset of edge-case values. All data, including the corrupted text, is synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
PRODUCT_IDS = [f"P{number:02d}" for number in range(40)] + [
    "p01",
    " P01",
    "",
    "NA",
    'a,"b"\nc',
    "\xe9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
]
CATEGORIES = ["Dairy", "dairy", "Dairy ", "Herbs, Spices", "", "\xa0", None]
BAD_NUMBERS = [None, NAN, INF, -INF, 1e19, 2.0**63, -1e19, 0.0, -0.5, -3.0, 7.9]
BAD_ISO_DATES = [
    None,
    "",
    "junk",
    "2025-02-29",
    "2024-02-29",
    "1900-02-29",
    "2025-13-01",
    "2025-3-4",
    "2025-03-04 24:00:00",
    "2025-03-04 23:59:60",
    "2025-03-04T10:00",
    "2025-03-04  10:00:00",
    "2025-03-04T10:00:00Z",
    "2025-03-04 10:00:00.5",
    "\xa02025-03-04\u3000",
    "\t2025-03-05T23:59:59\n",
    "2025-03-06\x00",
    "1677-12-31",
    "2262-01-01",
    "9999-12-31",
    "+2025-03-04",
    "\uff12\uff10\uff12\uff15-03-04",
    "2025-03-09 02:30:00",
    "2025-04-03",
    "2025-04-01 12:00:00",
]
NUMBER_STRINGS = [
    None,
    "",
    " ",
    "12",
    "+7",
    "-4",
    "-0.5",
    "3.9",
    ".5",
    "5.",
    ".",
    "2e2",
    "1E-2",
    "1e",
    "1e999",
    "1e19",
    "1,200",
    "12d",
    "1f",
    "0x10",
    "1_0",
    "nan",
    "inf",
    "Infinity",
    "\xa015 ",
    "1 5",
    "\u0661\u0662",
    "007",
    "9999",
    "9999",
]
CURRENCY_STRINGS = [
    None,
    "",
    "$",
    "$4.50",
    "$1,004.50",
    "-$2.25",
    "$ 3",
    " \xa0$7.10",
    "\u20ac9",
    "ask",
    "1e2",
    "$1e999",
    "4$5",
]
PERCENT_STRINGS = [
    None,
    "",
    "-",
    "089%",
    "-033%",
    "450%",
    "-999",
    "0.5",
    "1.2.3",
    "5-6%",
    "ca 12%",
    "1e2",
    "9" * 400,
]
EXPORT_DATES = [
    None,
    "",
    "TBD",
    "1/2/2025",
    "13/2/2025",
    "02/30/2025",
    "2025-3-4",
    "2025-03-22",
    " 3/15/2025\t",
    "\xa04/1/2025",
    "5/1/2025",
    "5/2/2025",
    "12/31/9999",
    "1/1/25",
    "2025/01/02",
    "0/1/2025",
    "2025-03-04 10:00:00",
    "29/2/2024",
]
EXPORT_HEADERS = (
    "Product_Name,Catagory,Supplier_Name,Warehouse_Location,Status,Product_ID,Supplier_ID,Date_Received,"
    "Last_Order_Date,Expiration_Date,Stock_Quantity,Reorder_Level,Reorder_Quantity,Unit_Price,Sales_Volume,"
    "Inventory_Turnover_Rate,percentage"
).split(",")


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    counted_products = _generate_catalogue(rng, [*PRODUCT_IDS[::2], "new", "stray"])
    tables = {
        "products": _add_random_column(
            _generate_catalogue(rng, PRODUCT_IDS),
            "description",
            rng,
            [None, "", " x ", 'a,"b"\r\nc\rd\\'],
        ),
        "counted_products": _add_random_column(
            counted_products, "current_stock", rng, NUMBER_STRINGS
        ),
        "sales_ledger": _generate_ledger(rng),
        "stock_snapshot": _generate_snapshot(rng, 300),
        "inbox_files": _generate_inbox(rng),
        "purchase_orders": _generate_orders(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def _add_random_column(
    table: pa.Table, name: str, rng: random.Random, values: list
) -> pa.Table:
    return table.append_column(
        name, pa.array(rng.choices(values, k=len(table)), pa.string())
    )


def _generate_catalogue(rng: random.Random, ids: list[str]) -> pa.Table:
    def generate_numbers(value_fn) -> list:
        return [
            rng.choice(BAD_NUMBERS) if rng.random() < 0.25 else float(value_fn())
            for _ in ids
        ]

    table = pa.table(
        {
            "product_id": ids,
            "category": pa.array(rng.choices(CATEGORIES, k=len(ids)), pa.string()),
            "lead_time": generate_numbers(lambda: rng.choice([2, 5, 14, 30, 45, 4e18])),
            "reorder_level": generate_numbers(lambda: rng.randrange(100)),
            "initial_stock": generate_numbers(lambda: rng.randrange(1500)),
            "unit_cost": generate_numbers(lambda: rng.randrange(1, 2000) / 100),
        }
    )
    return _add_random_column(
        table, "expiration_date", rng, BAD_ISO_DATES + ["2025-04-12", "2025-09-01"] * 6
    )


def _generate_ledger(rng: random.Random) -> pa.Table:
    rows = []
    for product_id in [*PRODUCT_IDS[4:], "stray", None]:
        end_date = dt.date(2025, 4, 3) - dt.timedelta(
            days=rng.choice([0, 3, 3, 3, 40, 200, 1100])
        )
        n_days = rng.choice([1, 4, 5, 6, 14, 30, 31, 60, 120])
        base_sales = rng.choice([0, 1, 5, 40])
        for days_ago in rng.sample(range(n_days * rng.choice([1, 1, 2, 8])), n_days):
            sale_date = end_date - dt.timedelta(days=days_ago)
            for _ in range(12 if product_id == "P05" else rng.choice([1, 1, 1, 2])):
                use_bad_date = rng.random() < 0.04
                max_sales = base_sales * (3 if days_ago < 20 else 1)
                date = rng.choice(
                    BAD_ISO_DATES
                    if use_bad_date
                    else [f"{sale_date}", f"{sale_date}T08:15:00"]
                )
                sales = (
                    rng.choice(BAD_NUMBERS)
                    if rng.random() < 0.08
                    else rng.randint(0, max_sales)
                )
                load_date = sale_date + dt.timedelta(
                    days=rng.choice([1] * 12 + [-1, 0, 2, 9, 100])
                )
                rows += [
                    (date, product_id, rng.choice(CATEGORIES), sales, load_date)
                ] * rng.choice([1] * 20 + [2])
    rng.shuffle(rows)
    types = {
        "date": pa.string(),
        "product_id": pa.string(),
        "category": pa.string(),
        "sales": pa.float64(),
    }
    return pa.table(
        list(map(list, zip(*rows))),
        schema=pa.schema({**types, "load_date": pa.date32()}),
    )


def _generate_orders(rng: random.Random) -> pa.Table:
    rows = []
    for order_id in rng.sample(range(2**33), 700):
        order_date = dt.date(2025, 4, 3) - dt.timedelta(
            days=rng.choice([0, 2, 3, rng.randrange(500)])
        )
        received_date = order_date + dt.timedelta(
            days=rng.choice([-1, 0, 0, 1, 2, 5, 14, 60])
        )
        dates = [
            rng.choice([f"{day}", f"{day:%m/%d/%Y}"] * 4 + [rng.choice(EXPORT_DATES)])
            for day in (order_date, received_date)
        ]
        numbers = [
            rng.choice(BAD_NUMBERS) if rng.random() < 0.2 else rng.randrange(4, 300) / 4
            for _ in range(2)
        ]
        product_id = rng.choice([*PRODUCT_IDS[2:], "stray", None, *["P05"] * 20])
        rows.append(
            (
                order_id,
                product_id,
                rng.choice(["S1", "S1", "s1", "", None, f"S{order_id % 90}"]),
                *dates,
                *numbers,
            )
        )
    rows += [
        (row[0] + 2**33, *row[1:4], rng.choice([row[4], None, " \xa0"]), *row[5:])
        for row in rows[:60]
    ]
    names = [
        "order_id",
        "product_id",
        "supplier_id",
        "order_date",
        "received_date",
        "quantity",
        "unit_price",
    ]
    return pa.table(list(map(list, zip(*rows))), names)


def _generate_snapshot(rng: random.Random, n_rows: int) -> pa.Table:
    quantities = NUMBER_STRINGS + [str(units) for units in range(0, 400, 13)]
    column_choices = [
        [
            None,
            "",
            "Milk",
            "MILK",
            " milk",
            "Whole Milk",
            "cake",
            "Carrot",
            'say "cheese",\r\nplease',
            "x" * 5000,
        ],
        CATEGORIES + [f"Aisle {number}" for number in range(9)],
        [None, "Acme", "NA", "#hash"],
        [None, "", "Hall A", "hall a"],
        [None, "", "ACTIVE", "Backordered\xa0", "\tdiscontinued", "Back-ordered"],
        [None, ""] * 5 + [f"G{number}" for number in range(n_rows * 2)],
        [None, "S1", "S1", "S2", ""],
        *[EXPORT_DATES] * 3,
        *[quantities] * 3,
        CURRENCY_STRINGS,
        quantities,
        quantities,
        PERCENT_STRINGS,
    ]
    table = pa.table(
        {
            name.lower(): pa.array(rng.choices(values, k=n_rows), pa.string())
            for name, values in zip(EXPORT_HEADERS, column_choices)
        }
    )
    return pa.concat_tables([table, table.slice(0, n_rows // 20)])


def _generate_malformed_csv(
    rng: random.Random, headers: list[str], table: pa.Table
) -> str:
    """Render a table as malformed CSV, with reordered, duplicated or missing columns and ragged rows."""
    columns = list(zip(headers, table.to_pydict().values()))
    if rng.random() < 0.3:
        columns.pop(rng.randrange(len(columns)))
    if rng.random() < 0.3:
        columns.append((rng.choice(headers), ["9"] * len(table)))
    if rng.random() < 0.2:
        columns[0] = (f" {columns[0][0]}\xa0", columns[0][1])
    rng.shuffle(columns)

    def format_field(value) -> str:
        null_tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", " NA", "None"]
        text = rng.choice(null_tokens) if value is None else str(value)
        should_quote = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    lines = [",".join(format_field(name) for name, _ in columns)]
    for record in zip(*[values for _, values in columns]):
        fields = [format_field(value) for value in record]
        lines.append(
            ",".join(
                rng.choice(
                    [fields] * 8
                    + [fields[:2], [*fields, 'an 8" pie'], [], [" "], ['""']]
                )
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(["", "", "\ufeff", line_ending])
    suffix = rng.choice(
        ["", line_ending, line_ending * 2] * 3 + [f'{line_ending}x,"cut\noff']
    )
    return prefix + line_ending.join(lines) + suffix


def _generate_inbox(rng: random.Random) -> pa.Table:
    ledger = _generate_ledger(rng).drop_columns("load_date")
    files = [
        ("transactions", ""),
        ("products", "\ufeff"),
        ("snapshot", "\n\r\n"),
        ("Products", "a\n1"),
        ("other", ""),
    ]
    files.append(("transactions", "date,product_id,category,sales"))
    for _ in range(40):
        sales = ledger.slice(rng.randrange(len(ledger)), rng.randrange(15))
        if rng.random() < 0.4:
            sales = _add_random_column(
                sales.drop_columns("sales"), "sales", rng, NUMBER_STRINGS
            )
        products = _generate_catalogue(
            rng, rng.choices(PRODUCT_IDS, k=rng.randint(1, 6))
        )
        if rng.random() < 0.5:
            products = _add_random_column(
                products, "current_stock", rng, NUMBER_STRINGS
            )
        export, headers = _generate_snapshot(rng, rng.randint(1, 8)), list(
            EXPORT_HEADERS
        )
        for header, values in (("Lead_Time", NUMBER_STRINGS), ("Category", CATEGORIES)):
            if rng.random() < 0.4:
                export, headers = _add_random_column(export, header, rng, values), [
                    *headers,
                    header,
                ]
        if rng.random() < 0.2:
            export, headers = export.drop_columns("catagory"), [
                name for name in headers if name != "Catagory"
            ]
        files.append(
            ("transactions", _generate_malformed_csv(rng, sales.column_names, sales))
        )
        files.append(
            ("products", _generate_malformed_csv(rng, products.column_names, products))
        )
        files.append(("snapshot", _generate_malformed_csv(rng, headers, export)))
    files += files[-6:]
    return pa.table(
        {
            "file_id": rng.sample(range(1000), len(files)),
            "kind": [kind for kind, _ in files],
            "received_at": [
                dt.datetime(2025, 3, rng.choice([12, 18, 19, 25, 30]), 6) for _ in files
            ],
            "content": [content for _, content in files],
        }
    )
