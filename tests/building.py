"""Builders for small test input tables. All users, issues and alerts are synthetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from uptally.sources.schemas import SCHEMAS

INCIDENT, CHANGE = 32, 38
OPEN, CLOSE = "1", "5"

CODES = [
    ("issuetype", INCIDENT, "Инцидент"),
    ("issuetype", CHANGE, "Изменение"),
    ("issuetype", 3, "Errand"),
    *(("priority", code, f"P{code}") for code in range(1, 6)),
    ("issuestatus", 1, "Open"),
    ("issuestatus", 5, "Resolved"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_time(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to 2013 if the year is omitted."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2013-{text}")


def to_epoch_seconds(text: str) -> int:
    return int(parse_time(text).replace(tzinfo=UTC).timestamp())


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    for table in SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return output_dir


class SiteBuilder(defaultdict):
    """Mapping of table name to rows, with helpers for adding issues, components and alerts."""

    def __init__(self) -> None:
        super().__init__(list)
        for code in CODES:
            self.add("issue_codes", *code)

    def add(self, table: str, *values: object) -> None:
        column_names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        self[table].append(dict(zip(column_names, values, strict=True)))

    def component(
        self, component_id: int, name: str, factors: dict[int, float]
    ) -> None:
        self.add("component", component_id, name, 10070)
        for code, factor in factors.items():
            self.add("sla_factor", component_id, code, factor)

    def issue(
        self, issue_id: int, steps: str = "", components=(1,), **overrides: object
    ) -> None:
        """Add an issue, by default a resolved incident.

        `steps` lists status transitions as status@time, e.g. '1@10-02 10:00, 5@10-03'.
        """
        self["issues"].append(
            {
                "id": issue_id,
                "pkey": f"T-{issue_id}",
                "priority": 1,
                "issuetype": INCIDENT,
                "resolution": 1,
                "issuestatus": 5,
                "project": 10070,
                "created": parse_time("01-01"),
                "assignee": "ann",
                **overrides,
            }
        )
        for component_id in components:
            self.add("nodeassociation", issue_id, component_id, "IssueComponent")
        for step in filter(None, steps.split(", ")):
            status, changed_at = step.split("@")
            self.edit(issue_id, parse_time(changed_at), ("status", None, status))

    def edit(
        self,
        issue_id: int,
        changed_at: datetime,
        *items: tuple,
        author: str | None = None,
    ) -> None:
        group_id = len(self["changegroup"]) + 1
        self.add("changegroup", group_id, issue_id, author, changed_at)
        for item in items:
            self.add("changeitem", group_id, *item)

    def alert(
        self,
        check: str,
        status: str,
        timestamp: int,
        monitor: int | None = None,
        trigger: int = 1,
        sendto: str | None = None,
    ) -> None:
        """Add an alert in its monitor's format. Defaults to the primary monitor at `timestamp`."""
        monitor = monitor or (1 if timestamp < to_epoch_seconds("2014-02-01") else 2)
        subject = f"{check}:{status}" if monitor == 1 else f"{status}: {check}"
        self.add(
            "alerts",
            len(self["alerts"]) + 1,
            monitor,
            trigger,
            timestamp,
            subject,
            sendto,
        )
