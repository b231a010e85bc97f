"""Tests for audits that reconcile payouts with event history, using hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.building import SiteBuilder, parse_time, to_epoch_seconds
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from uptally import Months
from uptally.definitions import load_definition
from uptally.operators import versions
from uptally.operators.versions import issue_versions
from uptally.plans import hindsight, pay_audits, uptime

OCTOBER = Months.single("2013-10-01")


@pytest.fixture
def site() -> SiteBuilder:
    """Build a site with one component, two owners and a cost of 1 per minute at priority 1."""
    site = SiteBuilder()
    site.component(1, "mail", {1: 1.0, 3: 0.25, 996: 43200.0})
    for owner in (7, 8):
        site.add("sla_owner", 1, "mail", 0, owner, None)
    return site


def test_versions_preserve_nulls_and_merge_consecutive_duplicates(site, make_inputs):
    site.issue(1, created=parse_time("10-02"), assignee="zoe")
    site.edit(1, parse_time("10-01"), ("status", "9", "1"))
    site.edit(1, parse_time("10-03"), ("assignee", "ann", None))
    site.edit(1, parse_time("10-04"), ("status", "1", "3"))
    site.edit(1, parse_time("10-04"), ("status", "3", "1"))
    site.edit(1, parse_time("10-05"), ("assignee", None, "bob"), ("Status", "1", "5"))
    expected = [
        (1, 1, parse_time("10-02"), parse_time("10-03"), "1", "ann", "1", "1"),
        (1, 2, parse_time("10-03"), parse_time("10-05"), "1", None, "1", "1"),
        (1, 3, parse_time("10-05"), None, "1", "bob", "1", "1"),
    ]
    assert_same_rows(issue_versions(make_inputs(site)), expected)


def test_short_histories_use_one_shuffle_for_all_windows(awkward):
    versions_df = issue_versions(awkward)
    assert versions_df.collect()
    final_plan, _ = get_physical_plan(versions_df).split("== Initial Plan ==")
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_slicing_long_histories_preserves_versions(awkward, awkward_dir, monkeypatch):
    monkeypatch.setattr(versions, "SHORT_HISTORY", 4)
    assert_matches_sql(
        issue_versions(awkward), awkward_dir, load_definition("issue_versions")
    )


def test_priority_downgrade_applies_from_next_whole_minute(site, make_inputs):
    site.issue(1, "1@10-05 10:00, 5@10-05 11:00", priority=3)
    site.edit(1, parse_time("10-05 10:39:00.001"), ("priority", "1", "3"))
    site.issue(2, "1@10-05 10:00, 5@10-05 11:00", priority=3)
    site.edit(2, parse_time("10-05 10:00"), ("priority", "1", "3"))
    audit_df = hindsight.priority_change_audit(make_inputs(site), OCTOBER)
    assert_same_rows(audit_df, [(1, 1, OCTOBER.start, 60, 40, 45.0, 15.0, 30.0)])


def test_due_date_moved_after_close_turns_penalty_into_bonus(site, make_inputs):
    site.issue(1, "5@10-10 12:00", duedate=parse_time("10-20"))
    site.edit(
        1, parse_time("10-01"), ("duedate", "2013-02-30", "2013-10-09"), author="bob"
    )
    site.edit(
        1, parse_time("10-11"), ("duedate", "2013-10-09", "2013-10-20"), author="ann"
    )
    site.issue(2, "5@10-10 12:00", duedate=parse_time("10-20"))
    site.edit(2, parse_time("10-01"), ("duedate", " 2013-10-01", "2013-10-10"))
    audit_df = hindsight.moved_deadline_audit(
        make_inputs(site), OCTOBER.start, OCTOBER.end
    )
    issue_fields = (
        "T-1",
        parse_time("10-10 12:00"),
        "ann",
        parse_time("10-20"),
        date(2013, 10, 9),
    )
    assert_same_rows(audit_df, [(*issue_fields, 50, -500, 550, 2, True, True)])


def test_owners_are_refunded_for_month_when_incident_was_not_open(site, make_inputs):
    site.issue(1, "1@09-05 10:00, 5@09-05 11:00, 1@11-05 10:00, 5@11-05 11:00")
    corrections_df = pay_audits.penalty_correction(make_inputs(site), OCTOBER)
    owner_share = 31 * 1440 / 2
    assert_same_rows(
        corrections_df,
        [
            ("mail", owner, OCTOBER.start, -owner_share, 0.0, owner_share)
            for owner in (7, 8)
        ],
    )


def test_penalty_for_close_under_previous_assignee_is_misdirected(site, make_inputs):
    site.issue(1, "5@10-10 12:00, 5@10-20 12:00", duedate=parse_time("10-05"))
    site.edit(1, parse_time("10-15"), ("assignee", "bob", "ann"))
    audit_df = pay_audits.misdirected_deadline_pay(make_inputs(site), OCTOBER)
    assert_same_rows(audit_df, [("ann", "bob", OCTOBER.start, 1, -500)])


def test_repeated_problem_alert_overcounts_downtime(site, make_inputs):
    site.add("sla_owner", 1, "mail", 2, 7, "web")
    quarter_budget_seconds = 2592
    for step, kind in enumerate(["PROBLEM", "PROBLEM", "OK"]):
        site.alert(
            "web", kind, to_epoch_seconds("10-05") + step * quarter_budget_seconds
        )
    discrepancies_df = uptime.uptime_bonus_discrepancies(make_inputs(site), OCTOBER)
    assert_same_rows(
        discrepancies_df,
        [("web", OCTOBER.start, 7776, 5184, 1750.0, 3500.0, "overcounted")],
    )
