"""Timestamp expressions that keep the written wall clock.

All source times are ``timestamp_ntz``. Spark's ``date_trunc`` and ``date_format`` route such
values through the session time zone, which moves times inside a daylight-saving gap (02:30
becomes 03:30 on a spring clock-change day). The expressions here use only field extraction
and interval arithmetic, which never consult the time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted raw location text (after trimming blanks): date, blank or 'T', time, an optional
# fraction of 1 to 9 digits, optionally a blank and a UTC offset.
OFFSET_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]{1,9})?( [+-][0-9]{2}:[0-9]{2})?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive Python datetime, built from its text so that
    neither the Python process's nor the session's time zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def cut_datetime(value: dt.datetime) -> dt.datetime:
    """Python twin of ``cut_to_second`` for cursor arithmetic on the driver."""
    return value.replace(microsecond=0)


def cut_to_second(c: Column | str) -> Column:
    """Drop the sub-second part of a ``timestamp_ntz``; NULL stays NULL."""
    c = _col(c)
    fraction = F.extract(F.lit("SECOND"), c) % 1
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def parse_offset_timestamp(text: Column | str) -> Column:
    """Parse warehouse text such as ``2026-05-02 10:00:00.1234567 +02:00``.

    The offset is dropped without converting, so the written wall clock is kept, and the
    fraction is dropped. Anything else, an impossible date or time, empty text and NULL give
    NULL. The cast to ``timestamp_ntz`` is exact and zone-free; ``try_cast`` turns
    impossible calendar values into NULL instead of failing under ANSI mode.
    """
    t = F.trim(_col(text))
    matched = t.rlike(OFFSET_TIMESTAMP_PATTERN)
    wall = F.concat_ws(
        " ",
        F.regexp_extract(t, OFFSET_TIMESTAMP_PATTERN, 1),
        F.regexp_extract(t, OFFSET_TIMESTAMP_PATTERN, 2),
    )
    return F.when(matched, wall.try_cast("timestamp_ntz"))


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def iso_date_text(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time as ``yyyy-MM-dd``; NULL stays NULL."""
    ts = _col(ts)
    return F.concat(_pad(F.year(ts), 4), F.lit("-"), _pad(F.month(ts), 2), F.lit("-"), _pad(F.dayofmonth(ts), 2))


def swiss_date_text(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time as ``dd.MM.yyyy``; NULL stays NULL."""
    ts = _col(ts)
    return F.concat(_pad(F.dayofmonth(ts), 2), F.lit("."), _pad(F.month(ts), 2), F.lit("."), _pad(F.year(ts), 4))


def swiss_minute_text(ts: Column | str) -> Column:
    """Wall-clock time as ``dd.MM.yyyy HH:mm``; seconds are dropped, never rounded."""
    ts = _col(ts)
    return F.concat(swiss_date_text(ts), F.lit(" "), _pad(F.hour(ts), 2), F.lit(":"), _pad(F.minute(ts), 2))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a wall-clock time; used as the storage partition of a series."""
    return F.trunc(F.to_date(_col(ts)), "month")


def wall_clock_instant(ts: Column | str) -> Column:
    """A ``timestamp`` instant that reads the wall clock as if it were UTC, computed from
    fields only. Event-time watermarks need an instant; this keeps them free of the session
    zone and its daylight-saving jumps."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    micros = (
        days * F.lit(86_400_000_000)
        + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
        + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )
    return F.timestamp_micros(micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one wall-clock time to another, both cut to seconds; computed from
    fields, so that no daylight-saving jump counts."""

    def of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    start, end = _col(start), _col(end)
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long") * 86400 + of_day(end) - of_day(start)
