"""Tests for period arguments, timestamp column functions and period joins."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.building import parse_time, to_epoch_seconds
from tests.comparing import assert_same_rows
from uptally.functions import times
from uptally.operators.calendars import (
    join_containing_periods,
    join_overlapping_periods,
)
from uptally.periods import (
    Months,
    Period,
    as_date,
    build_quarterly_periods,
    resolve_report_period,
    build_weekly_periods,
)

PERIODS = [
    *build_weekly_periods("2013-01-28", 9),
    *build_quarterly_periods("2013-01-01", 2),
    Period.of("2013-09-01", "2013-09-02"),
]


def test_dates_are_parsed_day_first():
    assert as_date("01.02.2013") == as_date("2013-02-01") == date(2013, 2, 1)


@pytest.mark.parametrize(("as_of", "complete"), [("2013-12-30", 1), ("2013-12-31", 2)])
def test_month_is_complete_on_last_day(as_of, complete):
    assert len(Months.complete("2013-11-20", as_of)) == complete
    assert len(Months.begun("2013-11-20", as_of)) == complete + 1


def test_report_period_defaults_to_previous_month():
    assert resolve_report_period(None, None, "2014-01-31") == Period.of(
        "2013-12-01", "2014-01-01"
    )


@pytest.mark.parametrize("bounds", [("2013-10-01", None), ("2013-10-01", "2013-10-01")])
def test_rejects_missing_bound_or_empty_period(bounds):
    with pytest.raises(ValueError):
        resolve_report_period(*bounds, as_of="2014-01-01")


def test_time_functions_match_python_datetime(spark):
    # In the session time zone, the second timestamp is in a DST gap and the third is ambiguous.
    samples = [
        "10-01",
        "10-20 00:30:59.999",
        "02-16 23:30",
        "1969-12-31 23:59:59.5",
        "1899-12-31",
    ]
    df = spark.createDataFrame(
        [(parse_time(text),) for text in samples], "t timestamp_ntz"
    ).select(
        "t",
        times.minute_index("t"),
        times.epoch_to_timestamp(times.timestamp_to_epoch("t")),
        times.epoch_to_month(times.timestamp_to_epoch("t")),
        times.format_dmy("t"),
        times.parse_dmy(times.format_dmy("t")),
    )
    for ts, minute, from_epoch, month, text, parsed in df.collect():
        assert minute == (ts - datetime(1900, 1, 1)) // timedelta(minutes=1)
        assert from_epoch == parsed == ts.replace(microsecond=0)
        assert month == ts.date().replace(day=1)
        assert text == ts.strftime("%d.%m.%Y %H:%M:%S")
    assert times.day_start_epoch(date(2014, 2, 1)) == to_epoch_seconds("2014-02-01")


def test_parse_dmy_parses_only_valid_timestamps(spark):
    cases = {
        "1.2.2013": parse_time("02-01"),
        "01.02.2013 9:05": parse_time("02-01 09:05"),
        **dict.fromkeys(
            ["31.02.2013", "01.02.2013 24:00:00", "2013-02-01", "01.02.2013\n", ""]
        ),
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", times.parse_dmy("text")).collect()) == cases


def test_join_overlapping_periods_matches_brute_force(spark):
    rng = Random(0)
    days = [None] * 30 + [date(2012, 12, 1) + timedelta(days=n) for n in range(330)]
    ranges = [(n, rng.choice(days), rng.choice(days)) for n in range(1500)]
    df = spark.createDataFrame(ranges, "n int, first date, last date")
    actual = join_overlapping_periods(df, PERIODS * 2, col("first"), col("last"))
    expected = [
        (n, first, last, period.start, period.end)
        for n, first, last in ranges
        for period in PERIODS
        if period.end >= (first or date.min) and period.start <= (last or date.max)
    ]
    assert_same_rows(actual, expected)


def test_join_containing_periods_uses_inclusive_bounds(spark):
    timestamps = [datetime(2012, 12, 30) + timedelta(hours=12 * n) for n in range(600)]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "t timestamp_ntz")
    expected = [
        (ts, period.start, period.end)
        for ts in timestamps
        for period in PERIODS
        if parse_time(str(period.start)) <= ts <= parse_time(str(period.end))
    ]
    assert_same_rows(join_containing_periods(df, PERIODS, col("t")), expected)
