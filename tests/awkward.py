"""A small synthetic dataset with a high density of edge cases.

Timestamps cluster around month, hour and daylight saving boundaries, with frequent ties. The data
has duplicate keys, orphaned references, many nulls, and names containing pattern metacharacters.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.building import (
    CHANGE,
    CLOSE,
    INCIDENT,
    OPEN,
    SiteBuilder,
    parse_time,
    to_epoch_seconds,
)

USER_NAMES = ["ann", "Ann", "ann ", "bob", "Пётр", "пётр", "gone", "", None]
COMPONENT_NAMES = [
    "Database - a",
    "x nas_1",
    "Кассы 12",
    "mail (old)",
    "100%",
    "a\\b",
    "two\nlines",
    "",
]
CHECK_NAMES = ["web", "Web", "web ", "db:OK", "OK: db", "disk 9%_", "узел\n7", "😀", ""]
SUMMARIES = [
    "web is slow",
    "Web is slow on host7",
    'a;"b"\\',
    " x\r\ny ",
    "é",
    "",
    None,
]

ISSUE_IDS = [-1, 0, *range(1, 150), 2**40]
COMPONENT_IDS = list(range(12))
BOUNDARY_DATES = [
    *(
        "2012-04-01",
        "2012-05-01",
        "2012-11-01",
        "2012-12-01",
        "2013-01-01",
        "2013-01-07",
    ),
    *(
        "2013-02-01",
        "2013-04-01",
        "2013-10-01",
        "2013-10-20",
        "2013-11-01",
        "2014-01-01",
    ),
    *(
        "2014-01-15",
        "2014-02-01",
        "2014-04-01",
        "2014-06-01",
        "2014-06-30",
        "2014-07-01",
    ),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0.001,
    1,
    59.999,
    60,
    600,
    1800,
    3599,
    3600,
    86400,
    7 * 86400,
    9 * 86400 + 61,
]


def generate_edge_case_tables(seed: int) -> SiteBuilder:
    site, rng = SiteBuilder(), Random(seed)
    site.add("issue_codes", "issuetype", 33, "Инцидент")
    site.add("issue_codes", "issuetype", 39, "Изменение")
    _add_people(site, rng)
    _add_components(site, rng)
    for issue_id in [*ISSUE_IDS, 999]:
        _add_issue(site, rng, issue_id)
    site["issues"].pop()
    site.add("changeitem", -5, "status", None, OPEN)
    _add_alerts(site, rng)
    _add_moved_due_dates(site, rng)
    for rows in site.values():
        rng.shuffle(rows)
    return site


def _random_time_near(rng: Random, boundaries: list[str]) -> datetime:
    boundary = parse_time(rng.choice(boundaries))
    return boundary + timedelta(
        seconds=rng.choice(OFFSET_SECONDS) * rng.choice([-1, 1, 1])
    )


def _add_people(site: SiteBuilder, rng: Random) -> None:
    for user_id, name in enumerate(["ann", "bob", "ann", "Пётр", "BOB", ""], start=1):
        site.add("userbase", user_id, name)
    for name in [*USER_NAMES[:-1], "ann", "bob"]:
        site.add(
            "membershipbase",
            name,
            rng.choice(["infr-engineers"] * 4 + ["INFR-engineers"]),
        )


def _add_components(site: SiteBuilder, rng: Random) -> None:
    for component_id in [*COMPONENT_IDS, 77, None]:
        name = rng.choice(COMPONENT_NAMES)
        if component_id in COMPONENT_IDS:
            site.add("component", component_id, name, rng.choice([10070, 10070, 1]))
        for code in [1, 2, 3, 6, 995, 996, 997, 998, 999, 1000, None]:
            values = (
                [0.875, 0.96875, 1.0] if code == 997 else [0.25, 2.0, 500.0, 0.0, -1.0]
            )
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                site.add("sla_factor", component_id, code, rng.choice([*values, None]))
        for _ in range(rng.randint(2, 7)):
            name_variant = rng.choice(
                [name] * 5
                + [name.upper(), f"{name} ", rng.choice(COMPONENT_NAMES), None]
            )
            scheme = rng.choice([0, 0, 1, 1, 2, 3, 3, None])
            owner = rng.choice([1, 2, 9, None])
            check = rng.choice([*CHECK_NAMES[:1], *CHECK_NAMES[3:], *[None] * 12])
            for _ in range(rng.choice([1, 1, 1, 2])):
                site.add("sla_owner", component_id, name_variant, scheme, owner, check)


def _add_issue(site: SiteBuilder, rng: Random, issue_id: int) -> None:
    start = rng.randrange(len(BOUNDARY_DATES))
    boundaries = BOUNDARY_DATES[start : start + rng.choice([1, 1, 2, 3])]
    site.issue(
        issue_id,
        components=rng.sample(
            [*COMPONENT_IDS[:9], 77], rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])
        ),
        pkey="INFR-8686" if issue_id == 7 else f"T-{issue_id}",
        summary=rng.choice(SUMMARIES),
        priority=rng.choice([1, 1, 2, 3, 6, 996, None]),
        issuetype=rng.choice([INCIDENT] * 7 + [CHANGE] * 4 + [33, 39, 3, None]),
        resolution=rng.choice([1, 1, 1, 1, 2, 3, None]),
        issuestatus=rng.choice([5, 5, 5, 1, 42, None]),
        project=rng.choice([10070, 10070, 10070, 1]),
        created=_random_time_near(rng, boundaries),
        duedate=rng.choice([_random_time_near(rng, boundaries)] * 4 + [None]),
        reporter=rng.choice(USER_NAMES),
        assignee=rng.choice(USER_NAMES),
    )
    if rng.random() < 0.2:
        site.add("nodeassociation", issue_id, rng.choice(COMPONENT_IDS), "IssueVersion")
    for _ in range(rng.choice([0, 1, 1, 2])):
        site.add("customfieldvalue", issue_id, 10510, rng.choice(USER_NAMES), 3.0)
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        override = rng.choice([0.0, -0.0, 7.5, 90.0, None])
        site.add("customfieldvalue", issue_id, 11020, "x", override)

    statuses = [OPEN] * 5 + [CLOSE] * 5 + ["3", "05", "5 ", None]
    for _ in range(rng.choice([0, 1, 2, 2, 3, 4, 6, 25])):
        items = []
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            field = rng.choice(
                ["status"] * 8 + ["Status", "priority", "assignee", "assignee"]
            )
            values = USER_NAMES if field == "assignee" else statuses
            item = (field, rng.choice(values), rng.choice(values))
            items += [item] * rng.choice([1] * 9 + [3])
        site.edit(
            issue_id,
            _random_time_near(rng, boundaries),
            *items,
            author=rng.choice(USER_NAMES),
        )


def _add_moved_due_dates(site: SiteBuilder, rng: Random) -> None:
    dates = [
        *BOUNDARY_DATES,
        "2013-02-30",
        "2013-2-1",
        "2013-10-01 ",
        "2013-10-01\n",
        "",
        None,
        None,
    ]
    for issue_id in rng.choices(ISSUE_IDS, k=150):
        items = [
            ("duedate", *rng.choices(dates, k=2)) for _ in range(rng.choice([1, 1, 2]))
        ]
        site.edit(
            issue_id,
            parse_time(rng.choice(BOUNDARY_DATES)),
            *items,
            author=rng.choice(USER_NAMES),
        )


def _add_alerts(site: SiteBuilder, rng: Random) -> None:
    # Each check's events are split into time buckets at midnight on Thursdays.
    boundaries = [
        *BOUNDARY_DATES[4:],
        "2013-10-03",
        "2014-01-30",
        "2014-02-06",
        "2014-08-01",
    ]
    for _ in range(170):
        timestamp = int(
            to_epoch_seconds(rng.choice(boundaries)) - rng.choice(OFFSET_SECONDS)
        )
        failing_checks = rng.sample(
            range(len(CHECK_NAMES)), rng.choice([1, 1, 1, 1, 1, 1, 2])
        )
        both_monitors_active = (
            to_epoch_seconds("2014-01-10") < timestamp < to_epoch_seconds("2014-02-19")
        )
        for _ in range(rng.choice([1, 2, 2, 3, 4, 16])):
            status = rng.choice(["PROBLEM", "OK"])
            sendto = rng.choice(["duty", "boss", None])
            for index in failing_checks * rng.choice([1, 1, 2, 3]):
                monitor = rng.choice([1, 2]) if both_monitors_active else None
                site.alert(
                    CHECK_NAMES[index],
                    status,
                    timestamp,
                    monitor,
                    index // 2 + index // 7,
                    sendto,
                )
            timestamp += rng.choice(
                [0, 1, 1, 59, 60, 60, 61, 599, 600, 600, 601, 1800, 1801]
            )
    for subject in [
        "",
        "web:UNKNOWN",
        "problem: web",
        " OK: web",
        "PROBLEM: web",
        "web:OK",
    ]:
        for monitor, day in [(1, "2013-10-05"), (2, "2014-03-05"), (3, "2014-03-05")]:
            site.add(
                "alerts",
                len(site["alerts"]) + 1,
                monitor,
                1,
                to_epoch_seconds(day),
                subject,
                None,
            )
    site["alerts"] += rng.sample(site["alerts"], 60)
