"""Date helpers that do not depend on the session time zone.

Timestamps are instants; the collection's calendar dates are UTC dates. The
helpers below work on epoch microseconds, so the answer is the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (a time of day is dropped)."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def midnight_utc(d: str | Column) -> Column:
    """Timestamp at midnight UTC of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def parse_bound(value: str | dt.date | dt.datetime) -> dt.date:
    """A window bound as a date; accepts ``yyyy-MM-dd`` text or a date.

    Raises ``ValueError`` for anything else, so a bad bound fails loudly
    before any job runs.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.datetime.strptime(value.strip(), "%Y-%m-%d").date()
        except ValueError as exc:
            raise ValueError(f"bad date bound {value!r}; expected yyyy-MM-dd") from exc
    raise ValueError(f"bad date bound {value!r}; expected yyyy-MM-dd or a date")


def parse_window(start, end) -> tuple[dt.date, dt.date]:
    """Both bounds of a window; requires ``start < end``."""
    s, e = parse_bound(start), parse_bound(end)
    if not s < e:
        raise ValueError(f"window start {s} must be before its end {e}")
    return s, e


def utc_day_start(d: dt.date) -> dt.datetime:
    """Midnight UTC of a date as an aware datetime (a timestamp literal)."""
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
