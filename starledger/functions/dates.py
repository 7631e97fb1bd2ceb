"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType

EPOCH_DAY = date(1970, 1, 1)

# Inclusive date range of the calendar dimension.
CALENDAR_FIRST_DAY = date(2020, 1, 1)
CALENDAR_LAST_DAY = date(2027, 12, 31)

SUNDAY, SATURDAY = 0, 6


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a timedelta to microseconds."""
    return duration // timedelta(microseconds=1)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to TIMESTAMP_NTZ without losing precision."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def to_epoch_micros(timestamp: Column, data_type: DataType) -> Column:
    """Convert an integer or timestamp column to epoch microseconds, using UTC for instants."""
    if isinstance(data_type, IntegralType):
        return timestamp.cast("long")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(timestamp)
    if isinstance(data_type, TimestampNTZType):
        return ((timestamp - _epoch()).cast("decimal(19,6)") * 1_000_000).cast("long")
    raise TypeError(
        f"Expected epoch microseconds or a timestamp, not {data_type.simpleString()}"
    )


def period_number(micros: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket; buckets before the epoch are negative."""
    bucket_width = F.lit(timedelta_to_micros(duration)).cast("long")
    return F.call_function("div", micros - F.pmod(micros, bucket_width), bucket_width)


def date_from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a date by integer arithmetic, without building a timestamp."""
    return F.date_from_unix_date(period_number(micros, timedelta(days=1)).cast("int"))


def falls_between(micros: Column, start_date: date, end_date: date) -> Column:
    """Match epoch microseconds in an inclusive date range, allowing Parquet predicate pushdown."""
    start_micros = timedelta_to_micros(start_date - EPOCH_DAY)
    end_micros = timedelta_to_micros(end_date - EPOCH_DAY + timedelta(days=1))
    return (micros >= start_micros) & (micros < end_micros)


def date_key(day: Column) -> Column:
    """Encode a date as a yyyymmdd integer, or null if a corrupt year causes overflow."""
    return (
        F.try_multiply(F.year(day), F.lit(10000))
        + F.month(day) * 100
        + F.dayofmonth(day)
    )


def month_key(day: Column) -> Column:
    """Encode a date or timestamp as a yyyymm integer, which cannot overflow for any year."""
    return F.year(day) * 100 + F.month(day)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column) -> Column:
    """Return a sequential month index for computing month differences and ranges."""
    return F.year(day) * 12 + F.month(day) - 1


def end_of_month_number(month_index: Column) -> Column:
    """Return the month-end date for an index produced by ``month_number``."""
    return F.last_day(F.add_months(F.lit(EPOCH_DAY), month_index - EPOCH_DAY.year * 12))


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: Column) -> Column:
    """Flag Saturdays and Sundays; null dates return false."""
    return F.coalesce(day_of_week(day).isin(SATURDAY, SUNDAY), F.lit(False))


def completed_years(birth_date: Column, day: Column) -> Column:
    """Return the age as of ``day``, or null before birth. Leap-day birthdays roll to 1 March."""
    return F.when(
        birth_date <= day,
        F.floor((date_key(day) - date_key(birth_date)) / 10000).cast("int"),
    )


def _epoch() -> Column:
    return F.lit(EPOCH_DAY.isoformat()).cast("timestamp_ntz")
