"""Time arithmetic on UTC instants that does not depend on the session time zone.

All stored times are instants. Calendar parts are derived from the epoch
microseconds, so a job gives the same answer whatever ``spark.sql.session.timeZone``
says, and every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
HALF_HOUR_MICROS = 30 * MICROS_PER_MINUTE


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(col: Column | str) -> Column:
    """Epoch microseconds of an instant."""
    return F.unix_micros(_c(col))


def from_micros(col: Column) -> Column:
    return F.timestamp_micros(col)


def floor_to(col: Column | str, step_micros: int) -> Column:
    """Instant floored to a multiple of ``step_micros`` since the epoch (UTC buckets)."""
    m = micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def floor_hour(col: Column | str) -> Column:
    return floor_to(col, MICROS_PER_HOUR)


def on_grid(col: Column | str, step_micros: int = HALF_HOUR_MICROS) -> Column:
    """True when the instant sits exactly on the step grid (e.g. :00 and :30)."""
    return F.pmod(micros(col), F.lit(step_micros)) == 0


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(micros(col) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(col: Column | str) -> Column:
    """UTC day of week with Monday 0 and Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(micros(col) / F.lit(MICROS_PER_DAY)) + F.lit(3), F.lit(7)).cast("int")


def date_start(col: Column | str) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(_c(col)).cast("long") * F.lit(MICROS_PER_DAY))


def add_hours(col: Column | str, hours: Column | int) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(micros(col) + h.cast("long") * F.lit(MICROS_PER_HOUR))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed hours between two instants, as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def ts_lit(epoch_micros: int) -> Column:
    """An instant literal from epoch microseconds (no local-time conversion)."""
    return F.timestamp_micros(F.lit(int(epoch_micros)))


def utc_micros(text: str) -> int:
    """Epoch microseconds of a UTC wall-clock time such as ``2024-01-20 12:00``."""
    import datetime as _dt

    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=_dt.timezone.utc)
    delta = parsed - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def max_micros(df, col: str = "ds") -> int:
    """Epoch microseconds of the table-wide largest time (a one-row aggregate)."""
    value = df.agg(F.max(micros(col))).collect()[0][0]
    if value is None:
        raise ValueError("the table is empty")
    return int(value)
