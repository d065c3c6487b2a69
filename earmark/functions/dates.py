"""Date arithmetic helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_MONTH = 31
SECONDS_PER_DAY = 86_400


def parse_compact_date(text: Column) -> Column:
    """Parse a string of exactly eight digits as a ``yyyyMMdd`` date, returning null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def month_units_between(start: Column, end: Column) -> Column:
    """Return the signed date difference in units of 1/31 month, as an integer so that multiplication is exact."""
    return F.round(F.months_between(end, start) * UNITS_PER_MONTH).cast("int")


def rounded_months_between(start: Column, end: Column) -> Column:
    """Return the signed difference between two dates, rounded to whole months."""
    return F.round(F.months_between(end, start)).cast("int")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day) - 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time(), UTC)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month ``month_offset`` months after ``day``."""
    return month_start(day, month_offset + 1) - timedelta(days=1)


def last_month_end(day: date) -> date:
    """Return the latest month end on or before ``day``."""
    return month_end(day + timedelta(days=1), -1)


def recent_quarter_ends(day: date, count: int) -> list[date]:
    """Return the latest ``count`` quarter ends on or before ``day``, oldest first."""
    latest = last_month_end(day)
    return [
        month_end(latest, -(latest.month % 3) - 3 * quarters_ago)
        for quarters_ago in reversed(range(count))
    ]
