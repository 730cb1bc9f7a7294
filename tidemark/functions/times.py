"""Arithmetic on epoch milliseconds. Days and hours are in UTC, regardless of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
NS_PER_MS = 1_000_000

# The first millisecond of the year 1 and the last of the year 9999.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def period_start(time_ms: Column | str, period_ms: Column | int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period. Negative timestamps also round down."""
    time_ms = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return time_ms - F.pmod(time_ms, F.lit(period_ms))


def utc_date(time_ms: Column | str) -> Column:
    """Convert a column of epoch milliseconds to UTC dates."""
    return F.date_from_unix_date((period_start(time_ms, DAY_MS) / DAY_MS).cast("int"))


def midpoint(first_ms: Column, last_ms: Column) -> Column:
    """Return the midpoint of two timestamps, rounded toward negative infinity."""
    return F.shiftright(first_ms + last_ms, 1)


def epoch_ms(dt: date | datetime) -> int:
    """Convert a date or datetime to epoch milliseconds. Dates are treated as midnight UTC, naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def span_ms(first_day: date, last_day: date) -> tuple[int, int]:
    """Return the first and last epoch millisecond of an inclusive date range."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    return epoch_ms(first_day), epoch_ms(last_day) + DAY_MS - 1


def date_from_epoch_ms(time_ms: int) -> date:
    """Convert epoch milliseconds to a UTC date, clamped to the years 1 to 9999."""
    return (
        _EPOCH + timedelta(milliseconds=min(max(time_ms, EARLIEST_MS), LATEST_MS))
    ).date()
