"""Timestamp bucketing, arithmetic, formatting and parsing, independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    replace,
    substr,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_UTC_PATTERN = rf"\A{_DATE}T{_TIME}(\.\d{{3}}|\.\d{{6}})?Z\z"
_ISO_PATTERN = rf"\A{_DATE}T{_TIME}(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)\z"
_PLAIN_PATTERN = rf"\A{_DATE} {_TIME}\z"

# Weekday and month names in the feed's timestamp format, "Fri Mar 29 07:05:09 +0000 2024".
_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_FEED_PATTERN = rf"\A({_WEEKDAYS}) ({_MONTHS}) \d\d {_TIME} [+-]\d{{4}} {_YEAR}\z"


def time_bucket_start(ts: Column | str, seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned bucket of width ``seconds`` that contains ``ts``."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def time_bucket_end(ts: Column | str, seconds: Column | int) -> Column:
    """Return the exclusive end of the epoch-aligned bucket that contains ``ts``."""
    return add_seconds(time_bucket_start(ts, seconds), seconds)


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the UTC hour."""
    return time_bucket_start(ts, HOUR)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(ts), lit(DAY)) / HOUR).cast("int")


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def local_day(ts: Column | str, time_zone: str) -> Column:
    """Return the local date of ``ts`` in ``time_zone``."""
    return utc_day(from_utc_timestamp(ts, time_zone))


def on_utc_day(ts: str, day: date) -> Column:
    """Check whether column ``ts`` falls on the UTC ``day``. Supports predicate pushdown."""
    start = datetime.combine(day, time(), timezone.utc)
    return (col(ts) >= lit(start)) & (col(ts) < lit(start + timedelta(days=1)))


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a literal. Reject naive datetimes, which would use the system time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return lit(dt)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed ``seconds`` to ``ts``, unaffected by clock changes such as DST."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def format_utc_time(ts: Column | str) -> Column:
    """Format ``ts`` as ``2024-03-29 07:05:09`` in UTC, truncating fractional seconds."""
    return _to_utc_ntz(ts).cast("string")


def format_utc_hour(ts: Column | str) -> Column:
    """Format the UTC hour of ``ts`` as ``2024-03-29 07``."""
    return substring_index(format_utc_time(ts), ":", 1)


def format_iso_time(ts: Column | str) -> Column:
    """Format ``ts`` as ``2024-03-29T07:05:09Z``, truncating fractional seconds."""
    return concat(replace(format_utc_time(ts), lit(" "), lit("T")), lit("Z"))


def parse_utc_time(text: Column) -> Column:
    """Parse ``2024-03-29T07:05:09Z``, optionally with three or six fractional digits.

    Like all parsers in this module, this returns null for any other format and for invalid dates
    and times, which never roll over.
    """
    return _null_unless_matches(text, _UTC_PATTERN).try_cast("timestamp")


def parse_iso_time(text: Column) -> Column:
    """Parse ISO 8601 with up to six fractional digits and ``Z`` or an offset like ``+05:30``."""
    return _null_unless_matches(text, _ISO_PATTERN).try_cast("timestamp")


def parse_plain_time(text: Column) -> Column:
    """Parse ``2024-03-29 07:05:09`` as UTC."""
    return concat(_null_unless_matches(text, _PLAIN_PATTERN), lit("Z")).try_cast(
        "timestamp"
    )


def parse_feed_time(text: Column) -> Column:
    """Parse ``Fri Mar 29 07:05:09 +0000 2024``; the weekday is not validated against the date."""
    after_weekday = substr(_null_unless_matches(text, _FEED_PATTERN), lit(5))
    return try_to_timestamp(after_weekday, lit("MMM dd HH:mm:ss xx yyyy"))


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text)


def _to_utc_ntz(ts: Column | str) -> Column:
    # date_format and casts use the session time zone, where some UTC times fall in a DST gap.
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(ts), epoch)
