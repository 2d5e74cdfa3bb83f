"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.layouts import quoted_column

ASCII_WHITESPACE = r"\x20\x09-\x0D"
DOC_KEY_TYPE = "struct<doc_id: long, tag: int>"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return F.struct(doc_id(), F.hash(text_or_empty()).alias("tag"))


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``attributes`` on their ``doc`` key, aliased as ``facts.<name>`` to avoid column conflicts with ``docs``."""
    return docs.join(attributes.alias("facts"), doc_key() == F.col("facts.doc"), how)


def columns_with_replacements(docs: DataFrame, **replacements: Column) -> list[Column]:
    """Return the DataFrame's columns in order, with the given columns replaced or appended."""
    existing_columns = [
        replacements.pop(name.lower(), quoted_column(docs, name)).alias(name)
        for name in docs.columns
    ]
    return [
        *existing_columns,
        *(value.alias(name) for name, value in replacements.items()),
    ]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{ASCII_WHITESPACE}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
