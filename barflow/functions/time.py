"""Calendar expressions: UTC days and weeks, US market hours.

The session zone is UTC (see ``barflow.session.use_utc``), so ``to_date``
of an instant is its UTC date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
# Regular US session: 09:30 inclusive to 16:00 exclusive, as minutes of day.
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_CLOSE_MINUTE = 16 * 60
SESSION_MINUTES = SESSION_CLOSE_MINUTE - SESSION_OPEN_MINUTE


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_c(ts))


def is_weekday(day) -> Column:
    """Monday to Friday (``dayofweek``: Sunday 1 .. Saturday 7)."""
    return F.dayofweek(_c(day)).between(2, 6)


def week_start(day) -> Column:
    """Monday of the week holding ``day``."""
    d = _c(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def new_york_time(ts) -> Column:
    """Wall-clock time in New York, daylight saving included."""
    return F.from_utc_timestamp(_c(ts), NEW_YORK)


def us_market_open(ts) -> Column:
    """True when ``ts`` falls in the regular US session (holidays ignored)."""
    t = new_york_time(ts)
    minute = F.hour(t) * 60 + F.minute(t)
    return (F.weekday(t) < 5) & (minute >= SESSION_OPEN_MINUTE) & (
        minute < SESSION_CLOSE_MINUTE)


def day_bounds(day: dt.date | str) -> tuple[Column, Column]:
    """[start, end) instants of a UTC day, as literals.

    Filtering ``ts`` on these bounds reaches the Parquet scan as a pushed
    range predicate; a filter on ``to_date(ts)`` would too, but the bounds
    also serve day slices of several tables.
    """
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day)
    end = start + dt.timedelta(days=1)
    return ts_literal(start), ts_literal(end)


def on_day(ts, day) -> Column:
    lo, hi = day_bounds(day)
    return (_c(ts) >= lo) & (_c(ts) < hi)


def on_or_after_day(ts, day) -> Column:
    lo, _ = day_bounds(day)
    return _c(ts) >= lo


def as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def epoch_micros(value) -> int:
    """Microseconds since the epoch of a naive UTC datetime (or date)."""
    t = as_timestamp(value)
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def ts_literal(value) -> Column:
    """A UTC instant literal from a naive UTC datetime.

    Built from epoch microseconds, so neither the session zone nor the
    Python process's zone shifts it; Catalyst folds it to a constant that
    reaches the Parquet scan.
    """
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def epoch_seconds(ts) -> Column:
    """Seconds since the epoch as a double, microseconds kept."""
    return F.unix_micros(_c(ts)) / F.lit(1_000_000.0)


def window_start(ts, seconds: int) -> Column:
    """Start of the [start, start + width) window aligned to the epoch."""
    micros = F.unix_micros(_c(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
