"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parse pattern for day-first meter dates and times: 1/9/2023 is 1 September.
DAY_FIRST_PATTERN = "d/M/yyyy H:mm:ssXXX"
# A decimal number; casts alone would also take NaN, Infinity, type suffixes and hexadecimal.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text that marks a missing meter reading.
MISSING_MARKER = "?"


def col_(c: str | Column) -> Column:
    """A column from a name or a column expression."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so it never wins a comparison or enters a sum."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def parse_day_first(date: str | Column, time: str | Column) -> Column:
    """Day-first date text plus ``H:mm:ss`` time text into ``timestamp_ntz``.

    Unreadable text gives NULL instead of failing the job.  The text is read
    as UTC, so no written time falls into a gap of the session's time zone.
    """
    text = F.concat(F.trim(col_(date)), F.lit(" "), F.trim(col_(time)), F.lit("Z"))
    return utc_as_ntz(F.try_to_timestamp(text, F.lit(DAY_FIRST_PATTERN)))


def reading_value(text: str | Column) -> Column:
    """Meter text into a double: ``?`` or blank text is NULL; else the number."""
    t = F.trim(col_(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def reading_is_bad(text: str | Column) -> Column:
    """True when a measure text is neither a number, ``?`` nor blank."""
    t = F.trim(col_(text))
    return t.isNotNull() & (t != MISSING_MARKER) & (t != "") & ~t.rlike(DECIMAL_PATTERN)


def bucket_start(ts: str | Column, width: str) -> Column:
    """Start of the tumbling bucket (``"1 hour"``, ``"1 day"``) holding ``ts``.

    ``window()`` keeps ``timestamp_ntz`` and is independent of the session
    time zone, unlike ``date_trunc``.
    """
    return F.window(col_(ts), width).start


def calendar_hour(ts: str | Column) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(col_(ts)).cast("int")


def calendar_dow(ts: str | Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_(ts)).cast("int")


def calendar_weekend(ts: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(col_(ts)) >= 5).cast("int")


def calendar_month(ts: str | Column) -> Column:
    """Month, 1 to 12."""
    return F.month(col_(ts)).cast("int")


def calendar_day(ts: str | Column) -> Column:
    """Day of the month, 1 to 31."""
    return F.dayofmonth(col_(ts)).cast("int")


CALENDAR = {
    "hour": calendar_hour,
    "dow": calendar_dow,
    "is_weekend": calendar_weekend,
    "month": calendar_month,
    "day": calendar_day,
}


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall-clock time.

    Built from the date and time-of-day fields, which do not depend on the
    session time zone; interval functions that convert to a zoned timestamp
    internally would shift times across a daylight-saving change.
    """
    c = col_(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * 86400 + F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (``timestamp_ntz``), zone-free."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / 1_000_000).cast("long")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_as_utc(c: str | Column) -> Column:
    """A ``timestamp_ntz`` wall-clock time as the zoned instant with that UTC time.

    Independent of the session time zone, so no wall-clock time is shifted by
    a daylight-saving gap (a plain cast would be).
    """
    return F.timestamp_micros(epoch_micros(c))


def utc_as_ntz(c: str | Column) -> Column:
    """Inverse of :func:`ntz_as_utc`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(c)), _epoch_ntz())


def floor_at_zero(c: str | Column) -> Column:
    """Negative predictions become 0; NULL stays NULL (a failed fit stays visible)."""
    c = col_(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
