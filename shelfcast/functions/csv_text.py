"""Parse CSV text stored in a column, where ``from_csv`` would read only the first record.

The dialect is RFC 4180 with records ending in LF or CRLF. An opening quote is recognised only at the start of a field.
Every quantifier is possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}(?:"|\z))?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\A\ufeff|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_CUT_OFF_RECORD = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*+)'


def split_records(content: Column) -> Column:
    """Split a whole file into records, skipping a leading byte order mark and empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def ends_inside_quotes(record: Column) -> Column:
    """Return true if the last field of a record has an unterminated quote."""
    return record.rlike(_CUT_OFF_RECORD)


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    return F.when(
        record.contains('"'), F.transform(split_raw_fields(record), unquoted)
    ).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)
