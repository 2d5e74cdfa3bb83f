"""Slow, pure-Python reference implementations for results that can't be expressed in SQL."""

import datetime as dt
import math
import re
import statistics

from shelfcast.functions.text import WHITE_SPACE

REQUIRED_COLUMNS = {
    "products": {
        "product_id",
        "category",
        "lead_time",
        "reorder_level",
        "initial_stock",
        "unit_cost",
    },
    "transactions": {"date", "product_id", "category", "sales"},
    "snapshot": {
        "Product_ID",
        "Date_Received",
        "Last_Order_Date",
        "Expiration_Date",
        "Unit_Price",
    },
}


def parse_csv_records(content: str) -> list[list[str]]:
    text = content.removeprefix("\ufeff")
    records = []
    fields = []
    field = ""
    pos = 0
    field_start = 0
    record_start = 0
    while pos <= len(text):
        if text.startswith('"', pos) and pos == field_start:
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos == len(text):
                    return []
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        elif text.startswith(",", pos):
            fields, field, pos = [*fields, field], "", pos + 1
            field_start = pos
        elif pos == len(text) or text.startswith(("\n", "\r\n"), pos):
            if pos > record_start:
                records.append([*fields, field])
            pos += 2 if text.startswith("\r", pos) else 1
            fields = []
            field = ""
            field_start = pos
            record_start = pos
        else:
            field, pos = field + text[pos], pos + 1
    return records


def parse_inbox_file(file: dict) -> tuple[list[str], list[dict]]:
    """Return an inbox file's missing required columns and its records as dicts keyed by column name."""
    header, *records = parse_csv_records(file["content"]) or [[]]
    if file["kind"] == "snapshot":
        header = [name.strip(WHITE_SPACE) for name in header]
        header = [
            name if name != "Catagory" or "Category" in header else "Category"
            for name in header
        ]

    def get_field(record: list[str], name: str) -> str | None:
        text = record[header.index(name)] if header.index(name) < len(record) else ""
        return (
            None
            if text in ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")
            else text
        )

    missing_columns = sorted(REQUIRED_COLUMNS.get(file["kind"], set()) - set(header))
    return missing_columns, [
        {name: get_field(record, name) for name in header} for record in records
    ]


def get_accepted_files(files: list[dict], kind: str) -> list[tuple[dict, list[dict]]]:
    parsed_files = [
        (file, *parse_inbox_file(file)) for file in files if file["kind"] == kind
    ]
    return [
        (file, records)
        for file, missing_columns, records in parsed_files
        if not missing_columns
    ]


def parse_float(text: str | None) -> float | None:
    text = (text or "").strip(WHITE_SPACE)
    is_valid = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) and math.isfinite(float(text))
    return float(text) if is_valid else None


def parse_bounded_float(text: str | None) -> float | None:
    value = parse_float(text)
    return value if value is not None and -(2**63) <= value < 2**63 else None


def parse_int(text: str | None) -> int | None:
    return None if parse_bounded_float(text) is None else int(parse_bounded_float(text))


def _parse_datetime(
    text: str | None, pattern: str, formats: tuple[str, ...]
) -> dt.datetime | None:
    text = (text or "").strip(WHITE_SPACE)
    for fmt in formats if re.fullmatch(pattern, text, re.ASCII) else ():
        try:
            timestamp = dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        return timestamp if 1678 <= timestamp.year <= 2261 else None
    return None


def parse_timestamp(text: str | None) -> dt.datetime | None:
    formats = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S")
    return _parse_datetime(text, r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:[0-5]\d)?", formats)


def parse_export_date(text: str | None) -> dt.date | None:
    timestamp = _parse_datetime(text, r"[\d/-]+", ("%m/%d/%Y", "%Y-%m-%d", "%d/%m/%Y"))
    return timestamp and timestamp.date()


def get_latest_records(files: list[dict]) -> list[tuple]:
    """Return one catalogue row per product, built from its latest record in the accepted snapshot files."""
    catalogue = {}
    for file, records in get_accepted_files(
        sorted(files, key=lambda file: (file["received_at"], file["file_id"])),
        "snapshot",
    ):
        for record in records:
            stock = parse_int(record.get("Stock_Quantity")) or 0
            catalogue[record["Product_ID"]] = (
                record.get("Category", "Grocery"),
                parse_int(record.get("Lead_Time", "7")),
                parse_int(record.get("Reorder_Level")) or 0,
                stock,
                parse_float(re.sub("[$,]", "", record["Unit_Price"] or "")) or 0.0,
                parse_export_date(record["Expiration_Date"]),
                stock,
                file["file_id"],
                file["received_at"],
            )
    return [
        (product_id, *values)
        for product_id, values in catalogue.items()
        if product_id is not None
    ]


def compute_reorder_recommendation(
    lead_time,
    stock,
    reorder_level,
    expiry,
    last_date,
    forecast,
    today,
    safety_factor=1.2,
) -> tuple:
    """Return lead-time demand, order quantity, reorder flag, order date and expected waste for one product."""

    def cumulative_demand(days: int) -> float:
        total = 0.0
        for yhat in forecast[: max(days, 0)]:
            total += max(yhat, 0)
        return total

    lead_time = max(lead_time, 1)
    shelf_life = None if expiry is None else (expiry - today).days
    demand = cumulative_demand(
        lead_time if shelf_life is None else min(lead_time, shelf_life)
    )
    steps = [
        step
        for step in range(1, len(forecast) + 1)
        if stock - cumulative_demand(step) <= reorder_level
    ]
    order_date = (
        today + dt.timedelta(max((last_date - today).days + steps[0] - lead_time, 0))
        if steps
        else None
    )
    waste = (
        max(stock - cumulative_demand(shelf_life), 0.0)
        if (shelf_life or 0) > 0
        else None
    )
    return (
        demand,
        max(round(demand * safety_factor - stock), 0),
        stock - demand < reorder_level,
        order_date,
        waste,
    )


def _kernel_weight(distance: float, scale: float, power: int) -> float:
    if distance <= 0.001 * scale:
        return 1.0
    return (
        (1 - (distance / scale) ** power) ** power if distance <= 0.999 * scale else 0.0
    )


def _fit_local_regression(values, robust_weights, span: int, x0: int) -> float | None:
    candidates = range(max(x0 - span, 0), min(x0 + span + 1, len(values)))
    neighbours = sorted(sorted(candidates, key=lambda x: abs(x - x0))[:span])
    bandwidth = max(abs(x - x0) for x in neighbours) + max(span - len(values), 0) // 2
    weights = {
        x: _kernel_weight(abs(x - x0), bandwidth, 3) * robust_weights[x]
        for x in neighbours
    }
    total_weight = sum(weights.values())
    if total_weight == 0:
        return None
    x_mean = sum(weight * x for x, weight in weights.items()) / total_weight
    y_mean = sum(weight * values[x] for x, weight in weights.items()) / total_weight
    x_variance = (
        sum(weight * (x - x_mean) ** 2 for x, weight in weights.items()) / total_weight
    )
    if math.sqrt(x_variance) <= 0.001 * (len(values) - 1):
        return y_mean
    slope = (
        sum(
            weight * (x - x_mean) * (values[x] - y_mean)
            for x, weight in weights.items()
        )
        / total_weight
        / x_variance
    )
    return y_mean + slope * (x0 - x_mean)


def _loess_smooth(values, robust_weights, span: int) -> list[float]:
    fits = [
        _fit_local_regression(values, robust_weights, span, x0)
        for x0 in range(len(values))
    ]
    return [value if fit is None else fit for fit, value in zip(fits, values)]


def weekly_stl(sales: list[float]) -> tuple[list[float], list[float]]:
    """Return the trend and seasonal components of one series, using unvectorized robust STL with a 7-day period."""
    n_obs = len(sales)
    trend, robust_weights = [0.0] * n_obs, [1.0] * n_obs
    for _ in range(16):
        for _ in range(2):
            cycles = [0.0] * (n_obs + 14)
            for phase in range(7):
                values, weights = [
                    y - t for y, t in zip(sales[phase::7], trend[phase::7])
                ], robust_weights[phase::7]
                smoothed = _loess_smooth(values, weights, 7)
                before, after = (
                    _fit_local_regression(values, weights, 7, x0)
                    for x0 in (-1, len(values))
                )
                cycles[phase::7] = [
                    smoothed[0] if before is None else before,
                    *smoothed,
                    smoothed[-1] if after is None else after,
                ]
            low_pass = cycles
            for window in (7, 7, 3):
                low_pass = [
                    sum(low_pass[i : i + window]) / window
                    for i in range(len(low_pass) - window + 1)
                ]
            seasonal = [
                cycle - low
                for cycle, low in zip(
                    cycles[7:], _loess_smooth(low_pass, [1.0] * n_obs, 9)
                )
            ]
            trend = _loess_smooth(
                [y - s for y, s in zip(sales, seasonal)], robust_weights, 15
            )
        abs_residuals = [abs(y - t - s) for y, t, s in zip(sales, trend, seasonal)]
        scale = max(6 * statistics.median(abs_residuals), 1e-6)
        robust_weights = [
            _kernel_weight(residual, scale, 2) for residual in abs_residuals
        ]
    return trend, seasonal
