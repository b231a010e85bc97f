"""Match rows to report periods.

The periods are run parameters, so they are embedded in the query plan as a literal indexed by
month. Each row is compared only with the periods in the months it spans: there is no join or
shuffle, and periods in other months add no work. `period_start` and `period_end` are dates,
unless a bound has a time of day.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
)

from uptally.functions.times import cast_to_date, to_timestamp_ntz, month_index
from uptally.periods import Months, Period, bounds

_INDEX_TYPE = (
    "array<array<struct<period_start: {0}, period_end: {0}, _first_month: int>>>"
)


def explode_months(df: DataFrame, months: Months) -> DataFrame:
    """Repeat every row once per month, with the month's start as `period_start`."""
    starts_json = json.dumps([start.isoformat() for start in months.starts])
    return df.withColumn(
        "period_start", explode(from_json(lit(starts_json), "array<date>"))
    )


def join_containing_periods(
    df: DataFrame, periods: Iterable[Period], timestamp: Column
) -> DataFrame:
    """Match rows to periods containing `timestamp`. A shared boundary matches both periods."""
    index, base_month, _ = _index_by_month(periods)
    candidates = get(index, month_index(cast_to_date("_moment")) - base_month)
    return (
        df.withColumn("_moment", timestamp)
        .select("*", inline(candidates))
        .filter(
            col("_moment").between(
                to_timestamp_ntz("period_start"), to_timestamp_ntz("period_end")
            )
        )
        .drop("_moment", "_first_month")
    )


def join_overlapping_periods(
    df: DataFrame, periods: Iterable[Period], first_day: Column, last_day: Column
) -> DataFrame:
    """Match rows to periods that end on or after `first_day` and start on or before `last_day`.

    A null day is unbounded. If the days are reversed, a period must contain both.
    """
    index, base_month, num_months = _index_by_month(periods)
    last_offset = least(month_index("_last_day") - base_month, lit(num_months - 1))
    first_offset = least(
        greatest(month_index("_first_day") - base_month, lit(0)), last_offset
    )
    by_month = (
        df.withColumns({"_first_day": first_day, "_last_day": last_day})
        .withColumns({"_from": first_offset, "_to": last_offset})
        .filter("_to >= 0")
        .withColumn("_month", explode(sequence("_from", "_to")))
        .select("*", inline(get(index, col("_month"))))
    )
    # A row and a period may overlap in several months; keep only the first to avoid duplicates.
    return by_month.filter(
        "_month = greatest(_from, _first_month)"
        " AND (_first_day IS NULL OR date(period_end) >= _first_day)"
        " AND (_last_day IS NULL OR date(period_start) <= _last_day)"
    ).drop("_first_day", "_last_day", "_from", "_to", "_month", "_first_month")


def _index_by_month(periods: Iterable[Period]) -> tuple[Column, int, int]:
    """Return the periods overlapping each month, the first month's ordinal and the month count."""

    def to_month_ordinal(day: date) -> int:
        return day.year * 12 + day.month

    periods = list(dict.fromkeys(periods))
    is_date_only = all(bound.time() == time.min for bound in bounds(periods))
    index_type = _INDEX_TYPE.format("date" if is_date_only else "timestamp_ntz")
    base_month = min((to_month_ordinal(period.start) for period in periods), default=0)
    num_months = max(
        (to_month_ordinal(period.end) - base_month + 1 for period in periods), default=0
    )
    index: list[list[dict]] = [[] for _ in range(num_months)]
    for period in periods:
        first_offset = to_month_ordinal(period.start) - base_month
        entry = {
            "period_start": period.start,
            "period_end": period.end,
            "_first_month": first_offset,
        }
        for month in range(first_offset, to_month_ordinal(period.end) - base_month + 1):
            index[month].append(entry)
    return (
        from_json(lit(json.dumps(index, default=str)), index_type),
        base_month,
        num_months,
    )
