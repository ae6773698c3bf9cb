"""Parsing and conversion of call times and date keys.

Call times are timezone-naive wall-clock times. These functions never use the session time
zone, so hours skipped or repeated by daylight saving transitions need no special handling.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    endswith,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rlike,
    substring,
    timestamp_micros,
    try_make_timestamp_ntz,
    upper,
    when,
)

DATE_KEY_LENGTH = 10
UNDATED = "undated"
HOUR = 3600
DAY = 24 * HOUR

_DATE = "[01][0-9]/[0-3][0-9]/20[0-9]{2}"
_TIME_OF_DAY = "(?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M"

_MONTH_FIRST_DATE = r'\A[ "]*([0-9]{1,2})/([0-9]{1,2})/(?:20)?([0-9]{2})(?![0-9])'
_YEAR_FIRST_DATE = r'\A[ "]*(20[0-9]{2})-([0-9]{2})-([0-9]{2})'
_LENIENT_TIME_OF_DAY = (
    "(?i)[ T]([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?(?![0-9:]) ?([AP]M)?"
)


def _substring_to_int(text: Column | str, start: int, length: int = 2) -> Column:
    return substring(text, start, length).try_cast("int")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01'")


def date_key(calltime: Column | str = "calltime") -> Column:
    """Return the first ten characters of a call time without validation, or null if it is too short."""
    return when(
        F.length(calltime) >= DATE_KEY_LENGTH, substring(calltime, 1, DATE_KEY_LENGTH)
    )


def parse_call_time(calltime: Column | str = "calltime") -> Column:
    """Parse a timestamp formatted exactly as ``MM/dd/yyyy hh:mm:ss AM|PM``; null if invalid or outside 2000-2099."""
    hour = _substring_to_int(calltime, 12) % 12 + when(
        endswith(calltime, lit("PM")), 12
    ).otherwise(0)
    year = _substring_to_int(calltime, 7, 4)
    month = _substring_to_int(calltime, 1)
    day = _substring_to_int(calltime, 4)
    return when(
        rlike(calltime, lit(rf"\A{_DATE} {_TIME_OF_DAY}\z")),
        try_make_timestamp_ntz(
            year,
            month,
            day,
            hour,
            _substring_to_int(calltime, 15),
            _substring_to_int(calltime, 18),
        ),
    )


def is_valid_date(key: Column | str) -> Column:
    """Return whether a date key is a valid date in 2000-2099 formatted exactly as ``MM/dd/yyyy``."""
    return parse_call_time(concat(key, lit(" 12:00:00 AM"))).isNotNull()


def parse_date_lenient(calltime: Column | str = "calltime") -> Column:
    """Parse the leading date, month-first (zero padding optional) or ISO; null if invalid or outside 2000-2099."""
    month_first = regexp_replace(calltime, _YEAR_FIRST_DATE, "$2/$3/$1")
    month, day, year = (
        regexp_extract(month_first, _MONTH_FIRST_DATE, group).try_cast("int")
        for group in (1, 2, 3)
    )
    return concat(year + 2000, lit("-"), month, lit("-"), day).try_cast("date")


def parse_second_of_day(calltime: Column | str = "calltime") -> Column:
    """Parse a 12-hour or 24-hour call time (zero padding optional) as seconds since midnight; null if invalid."""
    hour, minute, second = (
        regexp_extract(calltime, _LENIENT_TIME_OF_DAY, group).try_cast("int")
        for group in (1, 2, 3)
    )
    am_pm = upper(regexp_extract(calltime, _LENIENT_TIME_OF_DAY, 4))
    hour_24 = hour % 12 + when(am_pm == "PM", 12).otherwise(0)
    hour = when((am_pm == "") & (hour < 24), hour).when(hour.between(1, 12), hour_24)
    return hour * HOUR + minute * 60 + coalesce(second, lit(0))


def start_of_day(day: date) -> Column:
    """Return midnight at the start of the given day as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def year_month(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` or date as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def year_month_or_undated(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``, or return ``undated`` for null."""
    return coalesce(year_month(timestamp), lit(UNDATED))


def to_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00."""
    return (timestamp - _epoch()).cast("bigint")


def to_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    return ((timestamp - _epoch()).cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``; the inverse of :func:`to_seconds`."""
    return _epoch() + seconds.cast("interval second")


def as_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC for use in watermarks, which only accept instants."""
    return timestamp_micros(to_micros(timestamp))


def time_bucket(value: Column, bucket_size: int) -> Column:
    """Return the index of the fixed-size bucket containing an integer timestamp."""
    return call_function("div", value - pmod(value, lit(bucket_size)), lit(bucket_size))
