"""Source-specific date formats and null markers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_with_formats
from shelfcast.sources.layouts import quoted_column

_DATE_COLUMNS = ("date", "expiration_date")


@dataclass(frozen=True)
class InputFormat:
    """Parsing options: Spark datetime patterns to try in order, such as ``M/d/yyyy``, and strings to treat as null.

    By default, only ISO dates are parsed, and ``NA`` and ``NULL`` are treated as ordinary strings.
    """

    date_formats: Sequence[str] = ()
    null_markers: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace null markers with null in all string columns of a raw catalogue or ledger, and parse its dates."""
        if not (self.date_formats or self.null_markers):
            return df
        columns = []
        for name, dtype in df.dtypes:
            value = quoted_column(df, name)
            if dtype == "string" and self.null_markers:
                value = F.when(~value.isin(*self.null_markers), value)
            if dtype == "string" and self.date_formats and name in _DATE_COLUMNS:
                value = parse_with_formats(value, self.date_formats)
            columns.append(value.alias(name))
        # The generator blocks predicate pushdown, so each date is parsed once instead of again for every filter.
        return df.select(F.inline(F.array(F.struct(*columns))))
