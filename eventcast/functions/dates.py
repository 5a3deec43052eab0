"""Date parsing and calendar helpers, all as JVM-side Column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-day texts: ISO 4-2-2 digits, or month-first with 1 or 2 digit
# month and day and a 4-digit year. The regex gate keeps the strict parsers
# away from padded or partial text; the parser rejects impossible dates.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DAY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Accepted event-time texts and the formats they are parsed with.
EVENT_TIME_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$", "M/d/yyyy h:mm:ss a"),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """Event-day text to a date; anything but a real calendar day gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd")).when(
        c.rlike(US_DAY_PATTERN), F.try_to_date(c, "M/d/yyyy")
    )


def parse_event_day(c: str | Column) -> Column:
    """Calendar day of an event-time text in one of the accepted formats.

    The time is read as wall-clock text (the trailing Z is matched as a
    literal), so the day does not depend on the session time zone.
    """
    c = _col(c)
    expr = None
    for pattern, fmt in EVENT_TIME_FORMATS:
        parsed = F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
        expr = F.when(c.rlike(pattern), parsed) if expr is None else expr.when(c.rlike(pattern), parsed)
    return expr


def parse_month_first(text: str) -> date:
    """Parse a driver-side parameter such as ``1/1/2018`` (month first)."""
    month, day, year = (int(p) for p in text.strip().split("/"))
    return date(year, month, day)


def weekday(c: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))


def day_literal(d: date | str) -> Column:
    """A date literal from a ``date`` or an ISO or month-first string."""
    if isinstance(d, str):
        d = parse_month_first(d) if "/" in d else date.fromisoformat(d)
    return F.lit(d)


def date_spine(start: Column, end: Column) -> Column:
    """Array of every day from ``start`` to ``end``; only ``start`` if start > end."""
    return F.sequence(start, F.greatest(start, end), F.expr("INTERVAL 1 DAY"))
