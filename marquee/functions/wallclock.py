"""Date keys, calendar fields and durations for wall-clock timestamps (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session
time zone, which shifts timestamps that fall in a daylight saving gap. These expressions use the
timestamp's fields directly, so they are independent of the session time zone and locale.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    day,
    element_at,
    hour,
    lit,
    lpad,
    make_timestamp_ntz,
    minute,
    month,
    quarter,
    second,
    substring,
    trunc,
    weekday,
    year,
)

from marquee.functions.numbers import as_column, floor_div

# English names, as stored in the warehouse.
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

EPOCH = "1970-01-01"
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO date or datetime string."""
    return lit(text).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(ts).cast("date")


def period_start(ts: Column | str, period: str) -> Column:
    """Return the start date of the day, week (starting Monday), month, quarter or year."""
    return day_of(ts) if period == "day" else trunc(day_of(ts), period)


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def month_index(ts: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(ts) * 12 + month(ts)


def iso_weekday(ts: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(ts) + 1


def to_date_number(ts: Column | str) -> Column:
    """Encode the date as a yyyyMMdd integer."""
    return year(ts) * 10_000 + month(ts) * 100 + day(ts)


def to_datetime_number(ts: Column | str) -> Column:
    """Encode a timestamp as a yyyyMMddHHmmss bigint, truncating fractional seconds."""
    time_of_day = hour(ts) * 10_000 + minute(ts) * 100 + second(ts)
    return to_date_number(ts).cast("bigint") * 1_000_000 + time_of_day


def date_key(ts: Column | str) -> Column:
    """Return the warehouse date key: yyyyMMddHHmmss as a string, since it overflows an int."""
    return format_date_key(to_datetime_number(ts))


def format_date_key(number: Column | str) -> Column:
    """Format a :func:`to_datetime_number` value as a 14-digit date key."""
    return lpad(as_column(number).cast("string"), 14, "0")


def date_key_to_month(key: Column | str) -> Column:
    """Extract the month from a date key as yyyy-MM."""
    return concat(substring(key, 1, 4), lit("-"), substring(key, 5, 2))


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """Return the attributes shared by all date dimensions, keyed by column name."""
    return {
        "DayNumberOfWeek": iso_weekday(ts),
        "DayNameOfWeek": element_at(lit(DAY_NAMES), iso_weekday(ts)),
        "MonthName": element_at(lit(MONTH_NAMES), month(ts)),
        "MonthNumberOfYear": month(ts),
        "CalendarQuarter": quarter(ts),
        "CalendarYear": year(ts),
    }


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return the units elapsed from ``start`` to ``end``, floored: -0.5 seconds gives -1."""
    micros = call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))
    return micros if unit == MICROSECOND else floor_div(micros, unit // MICROSECOND)


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return elapsed(timestamp_literal(EPOCH), ts, width)


def bucket_start(bucket: Column | str, width: timedelta) -> Column:
    """Return the start timestamp for a :func:`time_bucket` index."""
    return timestamp_literal(EPOCH) + lit(width) * as_column(bucket)
