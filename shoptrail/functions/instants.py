"""UTC date and time arithmetic on epoch microseconds.

Unlike Spark's built-in date functions, these ignore the session time zone. Results are therefore
the same on every cluster, and there is no per-row time zone lookup.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    get,
    lit,
    lpad,
    month,
    pmod,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    year,
)

from shoptrail.functions.numbers import as_column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def time_bucket_index(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the ``bucket_micros``-wide time bucket that contains the timestamp."""
    return floor_div(unix_micros(timestamp), bucket_micros)


def floor_timestamp(timestamp: Column | str, bucket_micros: int) -> Column:
    """Round the timestamp down to the start of its ``bucket_micros``-wide time bucket."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(bucket_micros)))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int")


def week_start_date(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return trunc(date, "week")


def month_label(date: Column | str) -> Column:
    """Format the date as ``YYYY-MM``."""
    return substring_index(as_column(date).cast("string"), "-", 2)


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of the date's weekday."""
    return get(lit(list(WEEKDAYS)), weekday(date))


def zero_pad(number: Column, width: int = 2) -> Column:
    """Left-pad the number with zeros to ``width`` digits, so the strings sort in numeric order."""
    return lpad(number.cast("string"), width, "0")


def date_parts(date: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition values for a date."""
    return {
        "year": zero_pad(year(date), 4),
        "month": zero_pad(month(date)),
        "day": zero_pad(dayofmonth(date)),
    }
