"""Boundary tests for analyses that use a time limit or threshold."""

from __future__ import annotations

from datetime import date

from tests.building import CHANGE, SiteBuilder, parse_time, to_epoch_seconds
from tests.comparing import assert_same_rows
from uptally import Months
from uptally.operators.alerts import SLICE_SECONDS
from uptally.plans import monitoring, uptime, workload

SLICE_BOUNDARY = to_epoch_seconds("10-10") // SLICE_SECONDS * SLICE_SECONDS


def test_reopen_rate_counts_reopens_within_one_week(make_inputs):
    site = SiteBuilder()
    site.issue(1, "1@10-01, 5@10-02, 1@10-09", assignee="at the limit")
    site.issue(
        2, "1@10-01, 5@10-02, 5@10-08, 1@10-09 00:00:00.001", assignee="beyond it"
    )
    site.issue(3, "5@10-02, 1@10-03", assignee="never closed a span")
    assert_same_rows(
        workload.reopen_rates(make_inputs(site)),
        [("at the limit", 1, 1, 1, 1.0), ("beyond it", 1, 1, 0, 0.0)],
    )


def test_change_failure_rate_counts_incidents_within_one_day_after_change(make_inputs):
    site = SiteBuilder()
    incident_times = [
        "10-31 12:00",
        "10-31 12:00:00.001",
        "11-01 12:00",
        "11-01 12:00:00.001",
    ]
    for component, time in enumerate(incident_times):
        site.component(component, "any", {})
        site.issue(component, "5@10-31 12:00", [component], issuetype=CHANGE)
        site.issue(100 + component, components=[component], created=parse_time(time))
    rates = sorted(workload.change_failure_rate(make_inputs(site)).collect())
    assert [(row.failed, row.incidents) for row in rates] == [
        (0, 0),
        (1, 1),
        (1, 1),
        (0, 0),
    ]
    assert {row.period_start for row in rates} == {date(2013, 10, 1)}


def test_bursts_merge_across_slices_and_split_when_max_gap_is_exceeded(make_inputs):
    site = SiteBuilder()
    start = SLICE_BOUNDARY - 1800
    num_events = SLICE_SECONDS // 600 + 7
    for i in range(num_events):
        site.alert("through a whole slice", ["PROBLEM", "OK"][i % 2], start + 600 * i)
    for i in range(8):
        is_delayed = i >= 3
        site.alert(
            "broken at the edge", ["PROBLEM", "OK"][i % 2], start + 600 * i + is_delayed
        )
    end = start + 600 * (num_events - 1)
    assert_same_rows(
        monitoring.flapping_bursts(make_inputs(site)),
        [("through a whole slice", start, end, (num_events + 1) // 2, num_events - 1)],
    )


def test_volume_anomaly_requires_complete_baseline(make_inputs):
    site = SiteBuilder()
    site.alert("first", "OK", to_epoch_seconds("10-01 23:59"))
    for trigger, (day, count) in enumerate(
        [("10-28", 10), ("10-29", 10), ("10-29", 9)], start=2
    ):
        for _ in range(count):
            site.alert("loud", "OK", to_epoch_seconds(day), trigger=trigger)
    anomalies = monitoring.alert_volume_anomalies(make_inputs(site))
    assert_same_rows(anomalies, [(3, date(2013, 10, 29), 10, 0.0, 0.0)])


def test_outage_matches_incidents_from_start_through_grace_period(make_inputs):
    site = SiteBuilder()
    start = to_epoch_seconds("10-05 10:00")
    end = to_epoch_seconds("10-05 11:00")
    site.alert("web", "PROBLEM", start)
    site.alert("web", "OK", end)
    for component in (1, 2):
        site.add("sla_owner", component, "any", 2, 7, "web")
    for issue_id, time in enumerate(
        ["09:59:59.999", "10:00", "11:30:00.999", "11:30:01"]
    ):
        site.issue(issue_id, components=[1, 2], created=parse_time(f"10-05 {time}"))
    matches = uptime.incident_outage_match(make_inputs(site))
    assert_same_rows(matches, [("web", start, end, 2, 1, 0)])


def test_error_budget_is_flagged_exhausted_on_the_day_it_reaches_zero(make_inputs):
    site = SiteBuilder()
    site.add("sla_owner", 1, "any", 2, 7, "web")
    for day, seconds in [("10-05", 10367), ("10-06", 1), ("10-07", 1), ("11-01", 1)]:
        site.alert("web", "PROBLEM", to_epoch_seconds(day))
        site.alert("web", "OK", to_epoch_seconds(day) + seconds)
    burn = uptime.error_budget_burn(
        make_inputs(site), Months.between("2013-10-01", "2013-12-01")
    )
    assert [(row.budget_left, row.exhausted) for row in sorted(burn.collect())] == [
        (1, False),
        (0, True),
        (-1, False),
        (10367, False),
    ]
