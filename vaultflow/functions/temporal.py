"""Time conversions that never depend on the session time zone.

Change messages carry dates as day counts and timestamps as microseconds since
the epoch.  Source timestamps have no zone (``timestamp_ntz``); commit and
arrival times are instants (``timestamp``).  Everything is computed with
integer arithmetic or zone-free functions so that results are the same under
any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
_EPOCH = _dt.datetime(1970, 1, 1)


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column | str, d: int) -> Column:
    x = _c(x)
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def floor_micros_to_second(micros: Column | str) -> Column:
    m = _c(micros)
    return m - F.pmod(m, F.lit(MICROS_PER_SECOND))


def micros_to_ntz(micros: Column | str) -> Column:
    """Microseconds since the epoch -> timestamp_ntz, exact."""
    return F.timestamp_add("MICROSECOND", _c(micros), _epoch_ntz())


def ntz_to_micros(ts: Column | str) -> Column:
    """timestamp_ntz -> microseconds since the epoch, exact."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _c(ts))


def days_to_date(days: Column | str) -> Column:
    return F.date_from_unix_date(_c(days).cast("int"))


def date_to_days(d: Column | str) -> Column:
    return F.unix_date(_c(d)).cast("long")


def millis_to_instant(ms: Column | str) -> Column:
    return F.timestamp_millis(_c(ms))


def instant_micros(ts: Column | str) -> Column:
    return F.unix_micros(_c(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(instant_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing an instant, as an instant."""
    m = instant_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(3600 * MICROS_PER_SECOND)))


def ntz_to_instant(ts: Column | str) -> Column:
    """Read a zone-less timestamp as UTC."""
    return F.timestamp_micros(ntz_to_micros(ts))


def instant_to_ntz(ts: Column | str) -> Column:
    """UTC wall-clock time of an instant, without zone."""
    return micros_to_ntz(instant_micros(ts))


def instant_lit(value: _dt.datetime) -> Column:
    """A literal instant for a naive datetime taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def ntz_lit(value: _dt.datetime) -> Column:
    return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")


def as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
