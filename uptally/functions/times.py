"""Date and time arithmetic that is independent of the session time zone.

Tracker timestamps are timezone-naive and alerts use epoch seconds. Spark's `timestamp_diff`,
`date_trunc` and `date_format` convert naive timestamps through the session time zone, which
shifts values that fall in a DST gap, so this module does not apply them to timestamps.
"""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    convert_timezone,
    date_add,
    date_from_unix_date,
    datediff,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    regexp_replace,
    timestamp_add,
    trunc,
    unix_date,
    when,
    year,
)

DAY_SECONDS = 86400
DAY_MINUTES = 1440

_EPOCH = date(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = (_EPOCH - date.min).days * DAY_SECONDS
# Minutes are counted from 1900-01-01. The origin affects results for unbalanced status histories.
_MINUTES_BEFORE_EPOCH = (_EPOCH - date(1900, 1, 1)).days * DAY_MINUTES

ColumnLike = Column | str


def _to_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def to_timestamp_ntz(value: ColumnLike | date) -> Column:
    """Convert to TIMESTAMP_NTZ. Dates become midnight; timestamps keep their time of day."""
    if isinstance(value, datetime):
        return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return (date_literal(value) if isinstance(value, date) else _to_column(value)).cast(
        "timestamp_ntz"
    )


def cast_to_date(ts: ColumnLike) -> Column:
    return _to_column(ts).cast("date")


def month_of(ts: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(cast_to_date(ts), "month")


def month_bounds(ts: ColumnLike) -> tuple[Column, Column]:
    """Return the first day of the month and the first day of the next month."""
    start = month_of(ts)
    return start, add_months(start, 1)


def month_index(day: ColumnLike) -> Column:
    """Return a sequential month index that increments by one each month."""
    return year(day) * 12 + month(day)


def backfill_horizon(as_of: ColumnLike) -> Column:
    """Return the first incomplete month as of a date. A month is complete on its last day."""
    return month_of(date_add(as_of, 1))


def timestamp_to_epoch(ts: ColumnLike) -> Column:
    """Convert a naive timestamp, interpreted as UTC, to whole epoch seconds."""
    return (_to_column(ts) - to_timestamp_ntz(date.min)).cast(
        "long"
    ) - _SECONDS_BEFORE_EPOCH


def day_start_epoch(day: date, tz: str = "UTC") -> int:
    """Return the start of a day in epoch seconds, as a literal that allows predicate pushdown."""
    return int(datetime.combine(day, time.min, ZoneInfo(tz)).timestamp())


def date_to_epoch(day: ColumnLike) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(day).cast("long") * DAY_SECONDS


def epoch_to_timestamp(epoch_seconds: ColumnLike, tz: str = "UTC") -> Column:
    """Convert epoch seconds to wall-clock time in the given time zone."""
    utc_ts = timestamp_add("SECOND", epoch_seconds, to_timestamp_ntz(_EPOCH))
    return utc_ts if tz == "UTC" else convert_timezone(lit("UTC"), lit(tz), utc_ts)


def epoch_to_date(epoch_seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_seconds, DAY_SECONDS).cast("int"))


def epoch_to_month(epoch_seconds: ColumnLike) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(epoch_to_date(epoch_seconds), "month")


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Divide and round toward negative infinity."""
    return floor(_to_column(dividend) / divisor)


def minute_index(ts: ColumnLike) -> Column:
    """Return whole minutes since 1900, so 10:00:59 and 10:01:01 are one minute apart."""
    return floor_div(timestamp_to_epoch(ts), 60) + _MINUTES_BEFORE_EPOCH


def ceil_minute_index(ts: ColumnLike) -> Column:
    """Return the index of the first minute that starts at or after a timestamp."""
    return minute_index(_to_column(ts) - expr("INTERVAL 1 MICROSECOND")) + 1


def date_to_minute_index(day: ColumnLike) -> Column:
    """Return the minute index at the start of a day."""
    return unix_date(day).cast("long") * DAY_MINUTES + _MINUTES_BEFORE_EPOCH


def hour_index(ts: ColumnLike) -> Column:
    return floor_div(timestamp_to_epoch(ts), 3600)


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the minute boundaries crossed from `start` to `end`."""
    return minute_index(end) - minute_index(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the second boundaries crossed from `start` to `end` in wall-clock time."""
    return timestamp_to_epoch(end) - timestamp_to_epoch(start)


def days_late(due_date: ColumnLike, closed_at: ColumnLike) -> Column:
    """Return signed calendar days from the due date to the close date, ignoring time of day."""
    return datediff(cast_to_date(closed_at), cast_to_date(due_date))


def parse_dmy(text: ColumnLike) -> Column:
    """Parse a day.month.year string with an optional 24-hour time; null if invalid."""
    pattern = r"\A(\d{1,2})\.(\d{1,2})\.(\d{4})( \d{1,2}:\d\d(?::\d\d)?)?\z"
    iso = regexp_replace(text, pattern, "$3-$2-$1$4")
    return when(_to_column(text).rlike(pattern), iso.try_cast("timestamp_ntz"))


def format_dmy(ts: ColumnLike) -> Column:
    """Format a timestamp as '01.02.2013 09:05:00', dropping fractional seconds."""
    iso = _to_column(ts).cast("string")
    return regexp_replace(iso, r"^(\d+)-(\d\d)-(\d\d) ([\d:]{8}).*", "$3.$2.$1 $4")


def format_ymd(day: ColumnLike) -> Column:
    """Format a date as '2013-2-1', without leading zeros."""
    dash = lit("-")
    return concat(year(day), dash, month(day), dash, dayofmonth(day))
