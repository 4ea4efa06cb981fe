"""Column expressions over text: byte sizes, lenient numbers, patterns, folding.

All of them are built-in Spark expressions that run inside whole-stage codegen,
except `fold_text`, whose Unicode folding has no built-in equivalent; it runs as an
Arrow-batched pandas UDF and only for values that are not plain ASCII.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading decimal number of a text, as a database reads text compared with a number:
# optional spaces and sign, digits with an optional fraction, optional exponent.
LEADING_NUMBER = r"^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_length(c: str | Column) -> Column:
    """UTF-8 byte length (not the character count); NULL stays NULL."""
    return F.octet_length(col_(c))


def leading_number(c: str | Column) -> Column:
    """Read text as a number the lenient way: its numeric prefix as a double.

    Text without a numeric prefix (junk, '') reads as 0; NULL stays NULL.
    '1.7e9' -> 1.7e9, ' 1751328000' -> 1751328000.0, '9999999999x' -> 9999999999.0.
    """
    c = col_(c)
    prefix = F.regexp_extract(c, LEADING_NUMBER, 1)
    return F.when(c.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.coalesce(prefix.try_cast("double"), F.lit(0.0)))


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive literal substring test ('%' and '_' are plain characters)."""
    return F.lower(col_(c)).contains(text.lower())



@functools.cache
def _fold_udf():
    """The folding UDF. Its body is a closure, so it ships to Python workers by value
    and needs only the standard library there, not this package."""
    def fold_one(s):
        s = unicodedata.normalize("NFD", s.rstrip(" "))
        return "".join(ch for ch in s if unicodedata.category(ch) != "Mn").casefold()

    def fold(s: pd.Series) -> pd.Series:
        return s.map(fold_one, na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


def fold_text(c: str | Column) -> Column:
    """Fold text the way a case- and accent-insensitive collation compares it.

    Trailing spaces are removed, the text is decomposed (NFD), combining marks are
    dropped and full Unicode case folding is applied ('ß' -> 'ss'). ASCII text takes
    the JVM path (rtrim + lower gives the same result); only other text goes through
    Python. NULL stays NULL, and '' stays '' (never equal to NULL).
    """
    c = col_(c)
    ascii_only = c.rlike(r"^[\x00-\x7F]*$")
    # Python UDFs are evaluated for every row whatever the condition around them,
    # so ASCII rows hand the UDF a NULL instead of their text.
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(ascii_only, F.lower(F.rtrim(c))) \
        .otherwise(_fold_udf()(F.when(~ascii_only, c)))
