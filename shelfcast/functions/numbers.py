"""Parse numbers from strings without raising on dirty values, whether or not ANSI mode is on."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import padded_pattern, trimmed

_BIGINT_MAX = 2**63 - 1

# Spark's cast also accepts "nan", "inf" and "12d", so the format is validated first.
_DECIMAL = padded_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign and exponent, or return null. Overflow returns infinity."""
    # The cast already ignores ASCII padding, so the slower Unicode trim is only a fallback.
    return F.when(
        text.rlike(_DECIMAL),
        F.coalesce(text.try_cast("double"), trimmed(text).try_cast("double")),
    )


def parse_money(text: Column) -> Column:
    """Parse a currency amount such as ``$1,004.50``, or return null if it is invalid."""
    return parse_number(F.translate(text, "$,", ""))


def parse_percent(text: Column) -> Column:
    """Parse a percentage, ignoring everything but digits, hyphens and decimal points: ``089%`` becomes 0.89."""
    return parse_number(F.regexp_replace(text, r"[^0-9.-]+", "")) / 100


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def bigint_range_or_null(number: Column) -> Column:
    """Return the number unchanged if its integer part fits in a bigint, otherwise null."""
    return F.when((number >= -(2.0**63)) & (number < 2.0**63), number)


def truncate_to_bigint(number: Column) -> Column:
    """Truncate toward zero. Return null for NaN, infinities and values outside the bigint range."""
    # The cast clamps 2**63 to the maximum bigint, which no in-range double can equal.
    return F.nullif(F.nanvl(number, F.lit(None)).try_cast("bigint"), F.lit(_BIGINT_MAX))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def clip_to_non_negative(number: Column | str) -> Column:
    """Replace null and negative numbers with 0."""
    return F.greatest(number, F.lit(0))


def literal_matrix(rows: Iterable[Iterable[float]]) -> Column:
    """Embed a small matrix in the query plan as an ``array<array<double>>`` literal."""
    return F.lit([[float(value) for value in row] for row in rows])


def magnitude_bucket(number: Column, resolution: int) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``number``, with relative width about ``1 / resolution``.

    The bucket count depends only on the value range: fewer than ``88 * resolution`` across the bigint range.
    """
    return (F.signum(number) * F.ceil(F.log1p(F.abs(number)) * resolution)).cast("int")
