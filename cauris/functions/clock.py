"""Date and timestamp helpers that use epoch arithmetic to be independent of session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from cauris.functions.columns import ColumnLike, as_column, floor_div

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_TIME_OF_DAY = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def now() -> datetime:
    """Return the current UTC datetime."""
    return datetime.now(timezone.utc)


def today() -> date:
    """Return the current UTC date."""
    return now().date()


def this_year() -> int:
    """Return the current UTC year."""
    return now().year


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch. Naive datetimes are treated as UTC."""
    tz_aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    return to_micros(tz_aware - datetime(1970, 1, 1, tzinfo=timezone.utc))


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(timestamp)))


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, or return null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_second_of_day(text: ColumnLike) -> Column:
    """Parse a strict HH:MM:SS string as seconds since midnight, or return null if it is invalid."""
    text = as_column(text)
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return F.when(
        text.rlike(_TIME_OF_DAY), hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )


def epoch_second(day: ColumnLike, second_of_day: Column) -> Column:
    """Combine a UTC date and seconds since midnight into seconds since the epoch."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY + second_of_day


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact time from `start` to `end`, in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the time from `start` to `end`, rounded down to whole seconds."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def month_start(day: ColumnLike) -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return F.trunc(day, "month").alias("month_start")


def year_of(day: ColumnLike) -> Column:
    """Extract the year as a bigint, aliased as `annee` to match the table schemas."""
    return F.year(day).cast("long").alias("annee")


def is_in_dates(column: str, dates: Sequence[date]) -> Column:
    """Check whether a date is in `dates`, with a min/max range predicate for data skipping."""
    if not dates:
        return F.lit(False)
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.col(column).between(min(dates), max(dates)) & F.expr(
        f"`{column}` IN ({date_literals})"
    )
