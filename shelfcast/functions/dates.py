"""Parse dates from strings. Anything that isn't a valid date in the years 1678 to 2261 becomes null.

The year limits exclude sentinel values such as 9999-12-31, and they cap a product's daily series at about
213,000 rows regardless of how many ledger rows it has.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import padded_pattern, trimmed

_YEAR = r"(?:2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89])"
_ISO = padded_pattern(rf"{_YEAR}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?")
_SLASHED_OR_DASHED = padded_pattern(rf"(\d\d?/\d\d?/{_YEAR}|{_YEAR}-\d\d?-\d\d?)")


def cast_iso_day(text: Column) -> Column:
    """Cast an already validated ISO string to a date, without rechecking its format."""
    # The cast already ignores ASCII padding, so the slower Unicode trim is only a fallback.
    return F.coalesce(F.try_to_date(text), F.try_to_date(trimmed(text)))


def cast_iso_timestamp(text: Column) -> Column:
    """Cast an already validated ISO string to a timestamp, defaulting to midnight if it has no time."""
    return F.coalesce(
        text.try_cast("timestamp_ntz"), trimmed(text).try_cast("timestamp_ntz")
    )


def parse_iso_day(text: Column) -> Column:
    """Parse a date from ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    return F.when(text.rlike(_ISO), cast_iso_day(text))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a timestamp from the same formats as :func:`parse_iso_day`."""
    return F.when(text.rlike(_ISO), cast_iso_timestamp(text))


def parse_export_day(text: Column) -> Column:
    """Parse a date as month/day/year, year-month-day or day/month/year, returning the first valid result."""
    parts = F.split(F.regexp_extract(text, _SLASHED_OR_DASHED, 1), "/")
    # A dash-separated date is a single part, so concat_ws leaves it unchanged.
    month_first = F.concat_ws("-", F.get(parts, 2), F.get(parts, 0), F.get(parts, 1))
    day_first = F.concat_ws("-", F.get(parts, 2), F.get(parts, 1), F.get(parts, 0))
    return F.coalesce(F.try_to_date(month_first), F.try_to_date(day_first))


def parse_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse trimmed text as ``timestamp_ntz``, using the first matching Spark datetime pattern in ``formats``."""
    # A failed parse throws a costly exception internally, so each format is guarded by a regex check.
    candidates = [
        F.when(
            text.rlike(padded_pattern(_datetime_pattern_to_regex(fmt))),
            F.try_to_timestamp(trimmed(text), F.lit(fmt)),
        )
        for fmt in formats
    ]
    return F.coalesce(*candidates).cast("timestamp_ntz")


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Build a regex matching the strings that a datetime pattern could parse."""

    def token_to_regex(match: re.Match) -> str:
        token = match[0]
        if token in ("y", "yyyy"):
            return _YEAR
        if re.fullmatch(r"([yMdHhms])\1?", token):
            return r"\d\d" if len(token) == 2 else r"\d\d?"
        if token[0].isalpha():
            return ".+?"
        return {"[": "(?:", "]": ")?"}.get(token, re.escape(token.strip("'") or "'"))

    return re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, pattern)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index, for window frames that look back a given number of months."""
    return F.year(date_col) * 12 + F.month(date_col)
