"""Timestamp and UTC date helpers.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to UTC, where date arithmetic is unaffected by DST."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return dt.astimezone(UTC)


def epoch_micros(dt: datetime) -> int:
    return to_micros(to_utc(dt) - EPOCH)


def utc_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal."""
    return F.expr(f"timestamp_micros({epoch_micros(dt)})")


def period_index(timestamp: str, length: timedelta, origin: datetime = EPOCH) -> Column:
    """Return the index of the timestamp's fixed-length period. Period 0 starts at `origin`."""
    return F.expr(period_index_sql(timestamp, length, origin))


def period_index_sql(
    timestamp: str, length: timedelta, origin: datetime = EPOCH
) -> str:
    offset = f"(unix_micros({timestamp}) - {epoch_micros(origin)})"
    return f"({offset} - pmod({offset}, {to_micros(length)})) div {to_micros(length)}"


def week_index_range(since: datetime | None, until: datetime | None = None) -> range:
    """Return the week indices from `since` to `until`, inclusive. None leaves that end open."""
    first = (to_utc(since) - EPOCH) // WEEK if since else -(2**32)
    last = (to_utc(until) - EPOCH) // WEEK if until else 2**32
    return range(first, last + 1)


def utc_date(timestamp: str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_iso_utc(timestamp: str) -> Column:
    """Format as ISO-8601 with a Z suffix and six fractional digits, omitted if all are zero."""
    utc_string = f"""CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00'
        + INTERVAL '0.000001' SECOND * unix_micros({timestamp}) AS STRING)"""
    width = f"if(unix_micros({timestamp}) % 1000000 = 0, 19, 26)"
    return F.expr(f"concat(rpad(replace({utc_string}, ' ', 'T'), {width}, '0'), 'Z')")


def is_in_time_range(timestamp: str, start: datetime, end: datetime) -> Column:
    """Check whether the timestamp is in the half-open interval [start, end)."""
    start_sql, end_sql = (
        f"timestamp_micros({epoch_micros(dt)})" for dt in (start, end)
    )
    return F.expr(f"{timestamp} >= {start_sql} AND {timestamp} < {end_sql}")
