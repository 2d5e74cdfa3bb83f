"""Unicode-aware whitespace handling; Spark's ``trim`` only strips the ASCII space."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return text.isNull() | text.rlike(padded_pattern(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters that map to a-z, which is enough to match ASCII words.

    Spark's ``lower`` takes seconds to initialise its Unicode tables on every new executor.
    """
    return F.translate(
        text, string.ascii_uppercase + "\N{KELVIN SIGN}", string.ascii_lowercase + "k"
    )
