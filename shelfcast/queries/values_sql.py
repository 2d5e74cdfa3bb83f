"""Shared DuckDB SQL expression builders for parsing and cleaning raw values."""

_WHITESPACE_PATTERN = r"[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TODAY = "DATE '2025-04-01'"


def trimmed(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number(expr: str) -> str:
    """Parse a decimal string as a double; invalid or non-finite values become null."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    parsed = f"TRY_CAST({trimmed(expr)} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({trimmed(expr)}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END)"


def null_if_out_of_range(expr: str) -> str:
    """Replace a double with null if it is non-finite or outside the bigint range."""
    return f"(CASE WHEN isfinite({expr}) AND {expr} >= -pow(2, 63) AND {expr} < pow(2, 63) THEN {expr} END)"


def bigint_or_zero(expr: str) -> str:
    """Truncate a double to a bigint; null, non-finite or out-of-range values become 0."""
    return f"CAST(trunc(coalesce({null_if_out_of_range(expr)}, 0)) AS BIGINT)"


def parse_iso_timestamp(expr: str) -> str:
    """Parse an ISO date with an optional time as a timestamp; invalid values become null."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    parsed = f"TRY_CAST({trimmed(expr)} AS TIMESTAMP)"
    return f"(CASE WHEN regexp_full_match({trimmed(expr)}, '{pattern}') AND {_in_timestamp_range(parsed)} THEN {parsed} END)"


def parse_export_date(expr: str) -> str:
    """Parse a date, trying month/day/year, year-month-day, then day/month/year; invalid values become null."""
    pattern = r"\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?"
    candidates = ", ".join(
        f"try_strptime({trimmed(expr)}, '{fmt}')"
        for fmt in ("%m/%d/%Y", "%Y-%m-%d", "%d/%m/%Y")
    )
    parsed = f"CAST(coalesce({candidates}) AS DATE)"
    return f"(CASE WHEN regexp_full_match({trimmed(expr)}, '{pattern}') AND {_in_timestamp_range(parsed)} THEN {parsed} END)"


def _in_timestamp_range(expr: str) -> str:
    return f"year({expr}) BETWEEN 1678 AND 2261"
