"""Time helpers that do not depend on the session time zone.

Delivery instants (``loaded_at``) are absolute UTC instants.  Cut-offs such as
"loaded before 2026-10-15 00:00 UTC" must compare against instants too, so they
are built from epoch seconds instead of from text that Spark would read in the
session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_instant(value: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp literal for a wall-clock time read in UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch_micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(epoch_micros))


def utc_midnight(date_col: Column, plus_days: int | Column = 0) -> Column:
    """The instant of 00:00 UTC on ``date_col`` (plus whole days)."""
    days = F.unix_date(date_col).cast("bigint") + plus_days
    return F.timestamp_seconds(days * _SECONDS_PER_DAY)


def utc_date(ts_col: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts_col) / _SECONDS_PER_DAY).cast("int"))


def to_date_value(value: str | _dt.date | None) -> _dt.date | None:
    """Parse an optional ``yyyy-MM-dd`` bound given as text or a date."""
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.datetime.strptime(value, "%Y-%m-%d").date()
