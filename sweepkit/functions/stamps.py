"""Time literals and log stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sweepkit.functions.text import col_


def ntz_literal(t: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, independent of any time zone."""
    if isinstance(t, dt.datetime):
        text = t.replace(tzinfo=None).isoformat(sep=" ")
    else:
        text = f"{t.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def days_before(t: dt.datetime, days: int) -> Column:
    return ntz_literal(t - dt.timedelta(days=days))


# '[YYYY-MM-DD HH:MM:SS]' at the start of a log line.
STAMP_PATTERN = r"^\[([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\]"


def leading_stamp(line: str | Column) -> Column:
    """The line's leading '[YYYY-MM-DD HH:MM:SS]' as TIMESTAMP_NTZ, NULL when the line
    has no such stamp or the stamp is not a real date-time (month 13, 30 February)."""
    c = col_(line)
    parts = [F.regexp_extract(c, STAMP_PATTERN, i) for i in range(1, 7)]
    has = c.rlike(STAMP_PATTERN)
    made = F.call_function("try_make_timestamp_ntz",
                           *[p.cast("int") for p in parts[:5]], parts[5].cast("decimal(8,6)"))
    return F.when(has, made)


def epoch_to_local_text(epoch: str | Column, tz: str,
                        fmt: str = "dd/MM/yyyy 'at' HH:mm") -> Column:
    """Epoch seconds as local wall-clock text in `tz`, daylight saving applied.

    Adds the seconds to the NTZ epoch and converts UTC wall-clock to local wall-clock,
    so the result does not depend on the session time zone.
    """
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + \
        F.make_dt_interval(secs=col_(epoch).cast("decimal(18,6)"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.date_format(local, fmt)
