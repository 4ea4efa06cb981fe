"""Human-readable sizes and health bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sweepkit.functions.text import col_

# Autoloaded option size bands, in rounded kilobytes: below 300 is Normal, below 800
# needs watching, anything larger slows every page.
AUTOLOAD_NORMAL_KB = 300
AUTOLOAD_MONITOR_KB = 800
# Reclaimable storage below this many bytes is reported as 0.
OVERHEAD_FLOOR_BYTES = 5 * 1024 * 1024


def trimmed_number(c: str | Column, decimals: int) -> Column:
    """Print a number rounded to `decimals` places without trailing zeros or point.

    1.0 -> '1', 0 -> '0', 1.30 -> '1.3'. No digit grouping.
    """
    pattern = "0." + "#" * decimals if decimals > 0 else "0"
    # The Python wrapper of format_number takes only a digit count; the SQL function
    # also takes a pattern.
    return F.call_function("format_number", F.round(col_(c), decimals), F.lit(pattern))


def kilobytes(bytes_col: str | Column) -> Column:
    """Bytes / 1024 rounded to one decimal, halves away from zero."""
    return F.round(col_(bytes_col).cast("double") / 1024.0, 1)


def total_size_label(kb_col: str | Column) -> Column:
    """'<kb> KB' below 1024 KB, else '<kb/1024 to 2 places> MB'."""
    kb = col_(kb_col)
    return F.when(kb >= 1024, F.concat(trimmed_number(kb / 1024.0, 2), F.lit(" MB"))) \
        .otherwise(F.concat(trimmed_number(kb, 1), F.lit(" KB")))


def item_size_label(bytes_col: str | Column) -> Column:
    """'<kb> KB' when the rounded KB is at least 1, else '<bytes> B'."""
    b = col_(bytes_col)
    kb = kilobytes(b)
    return F.when(kb >= 1, F.concat(trimmed_number(kb, 1), F.lit(" KB"))) \
        .otherwise(F.concat(b.cast("string"), F.lit(" B")))


def autoload_status(kb_col: str | Column) -> Column:
    kb = col_(kb_col)
    return F.when(kb < AUTOLOAD_NORMAL_KB, "Normal") \
        .when(kb < AUTOLOAD_MONITOR_KB, "Monitor").otherwise("Overloaded")


def megabytes_label(bytes_col: str | Column) -> Column:
    """'<bytes/1MiB to 1 place> MB'."""
    return F.concat(trimmed_number(col_(bytes_col).cast("double") / (1024.0 * 1024.0), 1),
                    F.lit(" MB"))
