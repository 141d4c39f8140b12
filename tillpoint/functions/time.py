"""Calendar helpers on zone-less timestamps.

Payment times are ``timestamp_ntz``; every helper here is independent of the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# As-of instant of the first-half-2026 reports: the last second of the period.
DEFAULT_AS_OF = "2026-06-30 23:59:59"
PERIOD_START = "2026-01-01"
PERIOD_END = "2026-06-30"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_ntz(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def month_text(ts: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(col_(ts), "yyyy-MM")


def month_index(c: Column | str) -> Column:
    """Months since year 0, for calendar-month differences."""
    x = col_(c)
    return F.year(x) * 12 + F.month(x)


def whole_days(later: Column, earlier: Column | str) -> Column:
    """Elapsed whole 24-hour periods from ``earlier`` to ``later``, truncated toward zero."""
    return F.extract(F.lit("DAY"), later - col_(earlier)).cast("bigint")


def days_inactive(last_ts: Column | str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> Column:
    """Whole days from ``last_ts`` to the as-of instant (negative when after it)."""
    return whole_days(ts_ntz(as_of), last_ts)


def timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with the fraction shown only when it is not zero."""
    return col_(ts).cast("string")


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, read as UTC."""
    x = col_(ts)
    day_micros = F.unix_date(F.to_date(x)).cast("bigint") * F.lit(86_400_000_000)
    hm_micros = (F.hour(x) * 3600 + F.minute(x) * 60).cast("bigint") * F.lit(1_000_000)
    sec_micros = (F.extract(F.lit("SECOND"), x) * 1_000_000).cast("bigint")
    return day_micros + hm_micros + sec_micros


def event_time(ts: Column | str) -> Column:
    """A zone-less time as a ``TIMESTAMP`` instant (wall clock read as UTC).

    Structured Streaming watermarks need ``TIMESTAMP``; this mapping keeps the
    order and spacing of the zone-less values whatever the session time zone.
    """
    return F.timestamp_micros(ntz_micros(ts))


def from_event_time(ts: Column | str) -> Column:
    """Inverse of :func:`event_time`: back to the zone-less wall clock."""
    secs = (F.unix_micros(col_(ts)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=secs)


def parse_date(c: Column | str, fmt: str | None = None) -> Column:
    """Text to a date, dropping any time of day; malformed text raises (ANSI mode)."""
    x = col_(c)
    return F.to_date(F.to_timestamp_ntz(x, F.lit(fmt)) if fmt else F.to_timestamp_ntz(x))


def parse_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Text to a zone-less timestamp; malformed text raises (ANSI mode)."""
    x = col_(c)
    return F.to_timestamp_ntz(x, F.lit(fmt)) if fmt else F.to_timestamp_ntz(x)
