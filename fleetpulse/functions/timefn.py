"""Time arithmetic on zone-less timestamps (``timestamp_ntz``).

Nothing here goes through the session's time zone, whose clock changes would bend
intervals: lengths come from subtraction, texts from the plain cast to string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(begin: str | Column, end: str | Column) -> Column:
    """Exact interval length in microseconds (end - begin)."""
    length = (col_(end) - col_(begin)).cast("interval second").cast("decimal(20,6)")
    return (length * F.lit(1_000_000)).cast("long")


def elapsed_seconds(begin: str | Column, end: str | Column) -> Column:
    """Interval length in seconds with fractions, as a double."""
    return elapsed_micros(begin, end) / F.lit(1_000_000.0)


def epoch_micros(ts: str | Column) -> Column:
    return elapsed_micros(ntz(_EPOCH), ts)


def epoch_seconds_floor(ts: str | Column) -> Column:
    """Whole seconds since the epoch after truncating to the second."""
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def boundary_seconds(begin: str | Column, end: str | Column) -> Column:
    """Whole seconds from begin to end after truncating both to the second."""
    return epoch_seconds_floor(end) - epoch_seconds_floor(begin)


def hours_since(ts: str | Column, origin: str) -> Column:
    """Hours (with fractions) from ``origin`` to ``ts``."""
    return elapsed_micros(ntz(origin), ts) / F.lit(3_600_000_000.0)


def ntz(value: str) -> Column:
    """A literal zone-less timestamp."""
    return F.lit(value).cast("timestamp_ntz")


def days_before(as_of: str, days: float) -> Column:
    """``as_of`` minus a whole or fractional number of days."""
    micros = int(round(days * 86_400_000_000))
    return F.timestamp_add("MICROSECOND", F.lit(-micros), ntz(as_of))


def truncate_hour(ts: str | Column) -> Column:
    return F.concat(text_part(ts, 13), F.lit(":00:00")).cast("timestamp_ntz")


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.element_at(F.array(*map(F.lit, WEEKDAYS)), weekday_number(ts))


def weekday_number(ts: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col_(ts)) + F.lit(1)).cast("int")


def format_minute(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm', as sinks print interval ends."""
    return text_part(ts, 16)


def text_part(ts: str | Column, length: int, start: int = 1) -> Column:
    """Part of 'yyyy-MM-dd HH:mm:ss', from character ``start`` on."""
    return F.substring(col_(ts).cast("timestamp_ntz").cast("string"), start, length)
