"""Tests for each pay scheme against manually calculated amounts."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from tests.building import CHANGE, SiteBuilder, parse_time, to_epoch_seconds
from tests.comparing import assert_same_rows
from uptally import Inputs
from uptally.operators.keys import DuplicateKeysError
from uptally.plans import ledgers, lookups, reports

OCTOBER = ("01.10.2013", "01.11.2013")
TARIFF = {
    1: 2.0,
    995: 2000.0,
    996: 10000.0,
    997: 0.95,
    998: 300.0,
    999: 500.0,
    1000: 3000.0,
}


@pytest.fixture(scope="module")
def mail(make_inputs) -> Inputs:
    """Build inputs where two incidents and a change leave 'mail' at 99% availability.

    The 'other' component exercises the component filter.
    """
    site = SiteBuilder()
    site.component(1, "mail", TARIFF)
    site.component(2, "other", TARIFF)
    site.add("sla_factor", 2, 995, 1.0)
    site.issue(1, "1@10-02 10:00, 5@10-02 11:30")
    site.issue(2, "1@09-28, 5@10-01 02:00")
    site.issue(
        3,
        "1@10-03 09:00, 5@10-03 10:00, 1@10-04 09:00, 5@10-04 09:30",
        issuetype=CHANGE,
    )
    site.issue(4, "1@10-30, 5@11-01", issuetype=CHANGE)
    site.issue(5, "1@10-02, 5@10-03", resolution=2)
    site.issue(6, "1@09-20, 5@11-05", components=[2])
    site.add("customfieldvalue", 2, 11020, None, 252.0)
    site.add("customfieldvalue", 1, 10510, "ann", None)
    site.add("customfieldvalue", 3, 10510, "ANN ", None)
    site.add("userbase", 7, "ann")
    for sla_type in (0, 3):
        site.add("sla_owner", 1, "mail", sla_type, 7, None)
        site.add("sla_owner", 1, "mail", sla_type, 8, None)
        site.add("sla_owner", 2, "other", sla_type, 9, None)
    return make_inputs(site)


def test_incident_report_defaults_to_previous_month(mail):
    report = reports.incident_report(mail, component="mail", as_of="2013-11-30")
    assert_same_rows(
        report.select("id", "k", "ti", "q", "money"),
        [(1, 180.0, 180.0, 0.99, 11900.0), (2, 240.0, 252.0, 0.99, 11900.0)],
    )


def test_penalty_ledger_sums_to_reported_amount(mail):
    rows = ledgers.penalty_ledger(mail, "2013-10-15", "mail").collect()
    per_owner = [
        (parse_time("10-01"), "type of: month bonus", 20, 6000.0, -1),
        (parse_time("10-02 11:30"), "type of:T-1", 20, -125 / 6, 1),
        (parse_time("10-01 02:00"), "type of:T-2", 20, -175 / 6, 2),
    ]
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (booked_at, owner, *rest)
            for booked_at, *rest in per_owner
            for owner in (7, 8)
        ],
    )
    assert sum(row.bonus for row in rows) == pytest.approx(11900)


def test_deduction_without_close_time_uses_sentinel_date(mail):
    rows = (
        ledgers.penalty_ledger(mail, "2013-10-15", "other")
        .filter("issueid = 6")
        .collect()
    )
    assert [(row.date_uid, row.period_start) for row in rows] == [
        (parse_time("1899-12-31"), date(2013, 10, 1))
    ]


@pytest.mark.parametrize(("loose_names", "third_payee"), [(False, None), (True, 7)])
def test_piece_rates(mail, loose_names, third_payee):
    df = ledgers.piece_rate_ledger(
        mail.with_rules(loose_names=loose_names), "2013-10-15", "mail"
    )
    assert_same_rows(
        df.select("issuetype_uid", "person_uid", "bonus"),
        [
            ("type of: T-1", 7, 400.0),
            ("type of: T-2", None, 400.0),
            ("type of: T-3", third_payee, 300.0),
        ],
    )


def test_fixed_amount_is_split_among_owners_of_matching_components(mail):
    df = ledgers.fixed_ledger(mail, "2013-10-15", "m_i%").select("person_uid", "bonus")
    assert_same_rows(df, [(7, 1500.0), (8, 1500.0)])


def test_loose_names_normalize_component_names(make_inputs):
    site = SiteBuilder()
    site.component(1, "Почта", TARIFF)
    site.issue(1, "1@10-02 10:00, 5@10-02 13:36")
    site.add("sla_owner", 1, "ПОЧТА", 0, 7, None)
    site.add("sla_owner", 1, "Почта ", 0, 8, None)
    df = ledgers.penalty_ledger(
        make_inputs(site).with_rules(loose_names=True), "2013-10-15"
    )
    assert_same_rows(df.groupBy("person_uid").sum("bonus"), [(7, 5950.0), (8, 5950.0)])


def test_max_money(mail):
    assert_same_rows(lookups.max_money(mail, "mail"), [(1, "mail", 12000.0)])
    assert_same_rows(lookups.max_money(mail, "unheard of"), [(None, "unheard of", 0.0)])


def test_duplicate_keys_follow_configured_policy(mail, caplog):
    with caplog.at_level(logging.WARNING):
        ledgers.fixed_ledger(mail.with_rules(on_repeated_keys="ignore"), "2013-10-15")
        assert not caplog.text
        ledgers.fixed_ledger(mail, "2013-10-15")
        assert "1 tariff" in caplog.text
    with pytest.raises(DuplicateKeysError, match="1 tariff"):
        ledgers.fixed_ledger(mail.with_rules(on_repeated_keys="fail"), "2013-10-15")


def test_reports_are_sorted(awkward):
    by_person = reports.time_in_work_report(awkward, *OCTOBER).collect()
    assert by_person == sorted(
        by_person, key=lambda r: (r.otv is not None, r.otv or "", r.id)
    )
    deadline_df = reports.deadline_report(awkward, "2012-01-01", "2015-01-01")
    keys = [row.pkey for row in deadline_df.collect()]
    assert keys == sorted(keys)
    outages = reports.outage_report(awkward, "2014-02-01", "2014-07-15").collect()
    assert outages == sorted(outages, key=lambda row: row.starttime, reverse=True)
    names = [row.cname for row in lookups.project_components(awkward, 10070).collect()]
    assert names == sorted(names)
    assert min(map(len, (by_person, keys, outages, names))) > 5


# Maps each service, named after its October scenario, to (alerts, expected bonus).
UPTIME_CASES = {
    "a quarter of the budget": ("PROBLEM@10-05 10:00:00, OK@10-05 10:43:12", 5250.0),
    "sent twice": (
        "PROBLEM@10-05 10:00:00, PROBLEM@10-05 10:00:00, OK@10-05 10:43:12",
        5250.0,
    ),
    "reminder": (
        "PROBLEM@10-05 10:00, PROBLEM@10-05 10:10, OK@10-05 10:20",
        7000 * 142.8 / 172.8,
    ),
    "same second": ("PROBLEM@10-05 10:00, OK@10-05 10:00", 7000.0),
    "over budget": ("PROBLEM@10-05 10:00, OK@10-05 14:00", 0.0),
    "recovers on the boundary": ("PROBLEM@10-31 23:16:48, OK@11-01", 5250.0),
    "recovers next month": ("PROBLEM@10-31 23:00, OK@11-01 00:00:01", None),
    "silent": ("", None),
}


def build_uptime_site(monitor: int) -> SiteBuilder:
    site = SiteBuilder()
    for check, (alerts, _) in UPTIME_CASES.items():
        site.add("sla_owner", None, None, 2, 7, check)
        for alert in filter(None, alerts.split(", ")):
            kind, time = alert.split("@")
            site.alert(check, kind, to_epoch_seconds(time), monitor)
    return site


@pytest.mark.parametrize("monitor", [1, 2])
def test_uptime_bonus(make_inputs, monitor):
    inputs = make_inputs(build_uptime_site(monitor))
    if monitor == 1:
        ledger = ledgers.uptime_ledger_v1(inputs, "01.10.2013", cutover="01.11.2013")
    else:
        ledger = ledgers.uptime_ledger_v2(inputs, "01.10.2013", as_of="30.10.2013")
    expected = [(check, 7, bonus) for check, (_, bonus) in UPTIME_CASES.items()]
    assert_same_rows(ledger.select("component", "person_uid", "bonus"), expected)


def test_uptime_month_boundaries_use_configured_timezone(make_inputs):
    inputs = make_inputs(build_uptime_site(monitor=2)).with_rules(
        uptime_timezone="America/New_York"
    )
    report = reports.outage_report(inputs, "01.10.2013", "30.10.2013")
    assert_same_rows(
        report.filter("check_name = 'recovers next month'").select(
            "starttime", "endtime"
        ),
        [(parse_time("10-31 19:00"), parse_time("10-31 20:00:01"))],
    )


def test_deadline_prices(make_inputs):
    site = SiteBuilder()
    due = {"duedate": parse_time("10-10 12:00")}
    site.issue(1, "5@10-09", components=[1, 2], **due)
    site.issue(2, "5@10-10 23:59", **due)
    site.issue(3, "5@10-11 00:01", **due)
    site.issue(4, "5@10-09")
    site.issue(5, "5@10-09, 5@10-09, 5@10-12", **due)
    site.issue(6, **due)
    site.edit(6, parse_time("10-09"), ("priority", "4", "5"))
    site.issue(7, "5@10-09", components=[], **due)
    site.issue(8, "5@10-09", pkey="INFR-8223", **due)
    site.issue(9, "5@10-09", resolution=3, **due)
    site.issue(10, "5@10-09", assignee="bob", **due)
    report = reports.deadline_report(make_inputs(site), *OCTOBER, assignee="ann")
    assert [
        tuple(row)
        for row in report.select("pkey", "days_late", "issue_price").collect()
    ] == [
        ("T-1", -1, 50),
        ("T-2", 0, 50),
        ("T-3", 1, -500),
        ("T-4", None, None),
        ("T-5", -1, 50),
        ("T-5", 2, -500),
        ("T-6", -1, 50),
    ]
