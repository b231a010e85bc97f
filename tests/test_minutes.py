"""Tests for the minutes-in-work calculation against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import SiteBuilder, parse_time
from tests.comparing import assert_same_rows
from uptally import Months
from uptally.plans import worktime
from uptally.plans.presets import PAY_MONTHS

MONTH_MINUTES = 44640

# Status history and expected (minutes, last close) for October 2013; None if the issue is excluded.
CASES = {
    "simple": ("1@10-02 10:00, 5@10-02 11:30", (90, "10-02 11:30")),
    "minute boundary": ("1@10-02 10:00:59, 5@10-02 10:01:01", (1, "10-02 10:01:01")),
    "carried in": ("1@09-28, 5@10-01 02:00", (120, "10-01 02:00")),
    "carried out": ("1@10-31 23:00, 5@11-02", (60, "11-01")),
    "spans the month": ("1@09-20, 5@11-05", (MONTH_MINUTES, None)),
    "reopened": (
        "1@10-03 09:00, 5@10-03 10:00, 1@10-04 09:00, 5@10-04 09:30",
        (90, "10-04 09:30"),
    ),
    "repeats and another status": (
        "1@10-05 09:00, 3@10-05 09:10, 1@10-05 09:20, 5@10-05 10:00, 5@10-05 10:30",
        (60, "10-05 10:00"),
    ),
    "repeat in a later hour": (
        "1@10-05 09:00, 1@10-05 11:00, 5@10-05 12:00",
        (180, "10-05 12:00"),
    ),
    "close only": ("5@10-01 03:00", (180, "10-01 03:00")),
    "closed earlier": ("1@09-01, 5@09-02", None),
    "opened exactly at the end": ("1@11-01, 5@11-02", None),
    "carried in, then reopened": (
        "1@09-30, 5@10-01 01:00, 1@10-02, 5@10-02 00:30",
        (59826330, "10-02 00:30"),
    ),
    "reopened and still open": ("1@09-01, 5@09-02, 1@10-10", None),
    "closed all month": ("1@09-01, 5@09-02, 1@11-05, 5@11-06", (MONTH_MINUTES, None)),
    "no history": ("", (MONTH_MINUTES, None)),
    "tied opens": (
        "1@10-06 09:00, 1@10-06 09:00, 5@10-06 10:00",
        (-59833920, "10-06 10:00"),
    ),
    "closed exactly at the start": ("1@09-30, 5@10-01", (0, "10-01")),
    "opened exactly at the start": (
        "1@10-01, 5@10-01 01:00, 1@10-31 23:00",
        (120, "11-01"),
    ),
    "repeat of an earlier month": ("1@09-20, 1@10-05, 5@10-06", (5 * 1440, "10-06")),
    "close first, then reopened": (
        "5@10-01 01:00, 1@10-02, 5@10-02 00:30",
        (90, "10-02 00:30"),
    ),
    "open tied with close": ("1@10-07 09:00, 5@10-07 09:00", (59870880, "11-01")),
    "last close before first open": ("5@10-01 01:00, 1@10-31 23:00", (120, "11-01")),
    "across daylight saving": ("1@10-19 23:30, 5@10-20 00:30", (60, "10-20 00:30")),
}


@pytest.fixture(scope="module")
def october(make_inputs) -> dict:
    site = SiteBuilder()
    for issue_id, (steps, _) in enumerate(CASES.values()):
        site.issue(issue_id, steps)
    rows = worktime.issue_month_minutes(
        make_inputs(site), Months.single("2013-10-15")
    ).collect()
    assert {row.period_start for row in rows} == {date(2013, 10, 1)}
    return {list(CASES)[row.issue_id]: row for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_minutes_and_last_close(october, case):
    _, expected = CASES[case]
    if expected is None:
        assert case not in october
    else:
        minutes, last_close = expected
        assert october[case].in_work_minutes == minutes
        assert october[case].last_close == (last_close and parse_time(last_close))
        assert october[case].unbalanced == (not 0 <= minutes <= MONTH_MINUTES)


def test_counted_steps_sum_to_monthly_minutes(awkward):
    steps = worktime.counted_steps(awkward, PAY_MONTHS)
    minutes = worktime.issue_month_minutes(awkward, PAY_MONTHS)
    assert_same_rows(
        steps.groupBy("issue_id", "period_start").agg(F.sum("signed_minutes")),
        minutes.select("issue_id", "period_start", "in_work_minutes"),
    )


def test_empty_month_range_returns_no_rows(awkward):
    empty_range = Months.complete("2014-01-01", "2014-01-20")
    assert worktime.issue_month_minutes(awkward, empty_range).isEmpty()
