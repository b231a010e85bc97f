"""Report periods and pay months used as run parameters.

This module never reads the system clock: every run takes an explicit as-of date, which keeps it
reproducible.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from itertools import pairwise

DateLike = date | str
TimeLike = datetime | date | str


def as_bound(value: TimeLike) -> date | datetime:
    """Convert a date, datetime or string to a period bound.

    Strings are DD.MM.YYYY or YYYY-MM-DD with an optional time. Midnight is returned as a date.
    Timestamps must be timezone-naive, like the tracker's.
    """
    if isinstance(value, str):
        date_part, _, time_part = value.replace("T", " ").partition(" ")
        date_part = datetime.strptime(
            date_part, "%d.%m.%Y" if "." in date_part else "%Y-%m-%d"
        )
        value = datetime.combine(date_part, time.fromisoformat(time_part or "00:00"))
    if not isinstance(value, datetime):
        return value
    if value.tzinfo is not None:
        raise ValueError(f"give the tracker's own time without a zone, not {value}")
    return value.date() if value.time() == time.min else value


def as_date(value: DateLike) -> date:
    """Convert a value to a date via `as_bound`. Non-midnight times are rejected, not truncated."""
    day = as_bound(value)
    if isinstance(day, datetime):
        raise ValueError(f"a date without a time of day is needed, not {day}")
    return day


def to_datetime(bound: date | datetime) -> datetime:
    return bound if isinstance(bound, datetime) else datetime.combine(bound, time.min)


def first_of_month(day: DateLike, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    day = as_date(day)
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def first_incomplete_month(as_of: DateLike) -> date:
    """Return the start of the first incomplete month. A month is complete on its last day."""
    return first_of_month(as_date(as_of) + timedelta(days=1))


@dataclass(frozen=True)
class Period:
    """A time interval from `start` to `end`. Date bounds are interpreted as midnight."""

    start: date | datetime
    end: date | datetime

    def __post_init__(self) -> None:
        if to_datetime(self.start) >= to_datetime(self.end):
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def of(cls, start: TimeLike, end: TimeLike) -> Period:
        return cls(as_bound(start), as_bound(end))

    @classmethod
    def month_of(cls, day: DateLike) -> Period:
        return cls(first_of_month(day), first_of_month(day, 1))


@dataclass(frozen=True)
class Months:
    """A possibly empty range of calendar months from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @classmethod
    def between(cls, start: DateLike, end: DateLike) -> Months:
        return cls(first_of_month(start), first_of_month(end))

    @classmethod
    def single(cls, day: DateLike) -> Months:
        return cls(first_of_month(day), first_of_month(day, 1))

    @classmethod
    def complete(cls, start: DateLike, as_of: DateLike) -> Months:
        """Return the months since `start` that are complete on the as-of date."""
        return cls(first_of_month(start), first_incomplete_month(as_of))

    @classmethod
    def begun(cls, start: DateLike, as_of: DateLike) -> Months:
        """Return the complete months since `start`, plus the first incomplete month."""
        return cls(
            first_of_month(start), first_of_month(first_incomplete_month(as_of), 1)
        )

    @property
    def starts(self) -> list[date]:
        return [first_of_month(self.start, offset) for offset in range(len(self))]

    @property
    def partitions(self) -> list[tuple[date]]:
        """The partition values of these months in a table partitioned by month."""
        return [(start,) for start in self.starts]

    def __len__(self) -> int:
        return max(
            0,
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month,
        )

    def __iter__(self) -> Iterator[Period]:
        return map(Period.month_of, self.starts)


def bounds(periods: Iterable[Period]) -> list[datetime]:
    """Return the sorted, distinct start and end timestamps of the given periods."""
    return sorted(
        {
            to_datetime(bound)
            for period in periods
            for bound in (period.start, period.end)
        }
    )


def build_monthly_periods(first_cutoff: TimeLike, count: int) -> list[Period]:
    """Build `count` consecutive monthly periods from `first_cutoff`, keeping its day and time."""
    first_cutoff = to_datetime(as_bound(first_cutoff))
    months = (
        first_of_month(first_cutoff.date(), offset) for offset in range(count + 1)
    )
    cutoffs = (
        first_cutoff.replace(year=month.year, month=month.month) for month in months
    )
    return [Period.of(start, end) for start, end in pairwise(cutoffs)]


def resolve_report_period(
    start: TimeLike | None, end: TimeLike | None, as_of: DateLike | None
) -> Period:
    """Return the requested period, defaulting to the month before the as-of date."""
    if start is not None and end is not None:
        return Period.of(start, end)
    if start is None and end is None and as_of is not None:
        return Period.month_of(first_of_month(as_of, -1))
    raise ValueError(
        "give both the start and the end of the period, or only an as-of date"
    )


def build_weekly_periods(first_day: DateLike, count: int) -> list[Period]:
    """Build `count` consecutive one-week periods."""
    starts = [as_date(first_day) + timedelta(weeks=n) for n in range(count)]
    return [Period(start, start + timedelta(weeks=1)) for start in starts]


def build_quarterly_periods(first_month: DateLike, count: int) -> list[Period]:
    """Build `count` consecutive three-month periods."""
    starts = [first_of_month(first_month, 3 * n) for n in range(count)]
    return [Period(start, first_of_month(start, 3)) for start in starts]
