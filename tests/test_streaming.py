"""Tests that streaming jobs match batch results regardless of ordering, batching and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from tests.awkward import generate_edge_case_tables
from tests.building import SiteBuilder, parse_time, to_epoch_seconds, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows
from uptally import Inputs, Months
from uptally.definitions import load_definition
from uptally.jobs.issue_state import merge_issue_state
from uptally.operators import ledger as ledger_rows
from uptally.plans.presets import AS_OF, PAY_MONTHS
from uptally.sources import workspace
from uptally.sources.schemas import SCHEMAS
from uptally.sources.tables import Table
from uptally.streaming import alerts, tracker

UPTIME_MONTHS = Months.begun("2013-02-01", AS_OF)

# Maps each result's SQL definition name to (job factory, streaming source tables).
JOBS = {
    "stream_alert_events": (alerts.AlertEvents, ["alerts"]),
    "stream_alert_storms": (alerts.AlertStorms, ["alerts"]),
    "stream_outage_pairing": (alerts.OutagePairing, ["alerts"]),
    "stream_overdue_problems": (alerts.OverdueProblems, ["alerts"]),
    "stream_uptime_ledger": (
        partial(alerts.UptimeLedger, months=UPTIME_MONTHS),
        ["alerts"],
    ),
    "stream_status_history": (tracker.StatusHistory, ["changegroup", "changeitem"]),
    "stream_open_incidents": (tracker.OpenIncidents, ["changegroup"]),
    "stream_deadline_pay": (tracker.DeadlinePay, ["changegroup"]),
    "penalty_backfill": (
        partial(tracker.PenaltyRefresh, months=PAY_MONTHS),
        ["changegroup"],
    ),
}
EDIT_JOBS = ["stream_open_incidents", "stream_deadline_pay", "penalty_backfill"]
TIME_COLUMNS = {"alerts": "clock", "changegroup": "created", "changeitem": "groupid"}


class LandingZone:
    """An input directory with static tables and streaming tables that receive new files."""

    def __init__(
        self, spark, folder: Path, site: SiteBuilder, stream_tables: list[str]
    ) -> None:
        self.folder = folder
        self.inputs = Inputs.from_folder(spark, folder)
        self.files = 0
        for table in SCHEMAS.keys() - stream_tables:
            write_rows(folder / f"{table}.parquet", table, site[table])

    def deliver(self, table: str, rows: list[dict]) -> None:
        """Write rows to a hidden file and rename it, so running jobs never read a partial file."""
        self.files += 1
        temp_file = self.folder / f"{table}.parquet" / f".{self.files}"
        write_rows(temp_file, table, rows)
        temp_file.rename(temp_file.with_name(f"{self.files}.parquet"))


def split_into_batches(
    table: str, rows: list[dict], num_batches: int = 3
) -> list[list[dict]]:
    """Split rows into chronological batches, assigning about 25% of them to a random batch."""
    rng = Random(table)
    batches = [[] for _ in range(num_batches)]
    for position, row in enumerate(
        sorted(rows, key=lambda row: row[TIME_COLUMNS[table]])
    ):
        batch_index = position * num_batches // len(rows)
        batches[
            rng.randrange(num_batches) if rng.random() < 0.25 else batch_index
        ].append(row)
    return batches


def crash_after_one_write(job, monkeypatch) -> None:
    commit = Table._commit

    def commit_and_crash(*args):
        commit(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "_commit", commit_and_crash)
        job.catch_up()


def crash_after_all_writes(job) -> None:
    process_batch = job.absorb

    def process_batch_and_crash(*args):
        process_batch(*args)
        raise OSError("power cut")

    job.absorb = process_batch_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Record the partition value of every table partition scanned during the test."""
    scan, partition_values = Table._scan, set()

    def recording_scan(table, folders, schema):
        partition_values.update(
            Path(folder).name.partition("=")[2] for folder in folders
        )
        return scan(table, folders, schema)

    monkeypatch.setattr(Table, "_scan", recording_scan)
    return partition_values


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_after_late_data_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    (make_job, stream_tables), site = JOBS[name], generate_edge_case_tables(seed=1)
    landing = LandingZone(spark, tmp_path / "inbox", site, stream_tables)
    for batch_index in range(3):
        for table in stream_tables:
            landing.deliver(table, split_into_batches(table, site[table])[batch_index])
        if batch_index == 1:
            crash_after_one_write(
                make_job(landing.inputs, tmp_path / "job"), monkeypatch
            )
        if batch_index == 2:
            crash_after_all_writes(make_job(landing.inputs, tmp_path / "job"))
        files_before_restart = list_parquet_files(tmp_path / "job")
        result = make_job(landing.inputs, tmp_path / "job").catch_up()
    assert list_parquet_files(tmp_path / "job") == files_before_restart
    assert_matches_sql(result, awkward_dir, load_definition(name))


def test_running_job_ingests_new_files(spark, awkward_dir, tmp_path):
    site = generate_edge_case_tables(seed=1)
    landing = LandingZone(spark, tmp_path / "inbox", site, ["alerts"])
    first_batch, *later_batches = split_into_batches("alerts", site["alerts"])
    landing.deliver("alerts", first_batch)
    job = alerts.AlertEvents(landing.inputs, tmp_path / "job")
    query = job.start(processingTime="200 milliseconds")
    try:
        for rows in later_batches:
            query.processAllAvailable()
            landing.deliver("alerts", rows)
        # Wait twice: the first call may return on a file listing that predates the last file.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.result(), awkward_dir, load_definition("stream_alert_events")
    )


def test_replayed_batch_is_quarantined_once(spark, tmp_path, monkeypatch):
    site = SiteBuilder()
    site.add("alerts", 1, 1, 1, to_epoch_seconds("10-05"), "web:UNKNOWN", None)
    site.add("alerts", 1, 2, 1, to_epoch_seconds("10-05"), "not in charge yet", None)
    landing = LandingZone(spark, tmp_path / "inbox", site, ["alerts"])
    landing.deliver("alerts", site["alerts"])
    job = alerts.AlertEvents(landing.inputs, tmp_path / "job")
    crash_after_one_write(job, monkeypatch)
    assert job.catch_up().isEmpty()
    assert_same_rows(job.quarantine.read().select("subject"), [("web:UNKNOWN",)])


def test_overdue_problem_is_escalated_then_retracted_on_late_recovery(spark, tmp_path):
    site = SiteBuilder()
    start = to_epoch_seconds("10-05")
    landing = LandingZone(spark, tmp_path / "inbox", site, ["alerts"])

    def process_alert(check: str, kind: str, offset_seconds: int) -> list:
        site.alert(check, kind, start + offset_seconds)
        landing.deliver("alerts", site["alerts"][-1:])
        return (
            alerts.OverdueProblems(landing.inputs, tmp_path / "job")
            .catch_up()
            .collect()
        )

    assert process_alert("web", "PROBLEM", 0) == []
    assert process_alert("other", "OK", 1800) == []
    assert process_alert("other", "OK", 90_000) == [("web", start, start + 1800)]
    assert process_alert("web", "OK", 1800) == []


def test_penalty_ledger_does_not_rewrite_unchanged_months(spark, tmp_path):
    site = SiteBuilder()
    months = Months.between("2013-09-01", "2013-12-01")
    site.component(1, "mail", {1: 1.0, 996: 43200.0})
    site.add("sla_owner", 1, "mail", 0, 7, None)
    site.issue(1, "1@10-05 10:00, 5@10-05 10:30")
    landing = LandingZone(spark, tmp_path / "inbox", site, ["changegroup"])
    job = tracker.PenaltyRefresh(landing.inputs, tmp_path / "job", months)
    folders = []
    for edit in site["changegroup"]:
        landing.deliver("changegroup", [edit])
        ledger = job.catch_up()
        folders.append(set(job.ledger.version().folders))
    assert_same_rows(ledger.filter("issueid = 1").select("bonus"), [(-30.0,)])
    assert [Path(folder).name for folder in folders[0] & folders[1]] == [
        "period_start=2013-09-01"
    ]


@pytest.mark.parametrize("name", EDIT_JOBS)
def test_running_job_handles_out_of_order_arrival_across_tables(spark, tmp_path, name):
    site = SiteBuilder()
    tables = ["issues", "nodeassociation", "changegroup", "changeitem"]
    site.component(1, "mail", {1: 1.0, 996: 43200.0})
    site.add("sla_owner", 1, "mail", 0, 7, None)
    for issue_id in range(len(tables)):
        site.issue(
            issue_id,
            "5@2014-06-05 10:00, 1@2014-06-30 12:00",
            duedate=parse_time("2014-06-10"),
        )
    landing = LandingZone(spark, tmp_path / "inbox", site, tables)

    # In each table, delay one issue's rows until its rows in all other tables have arrived.
    late_rows = {}
    for issue_id, table in enumerate(tables):
        rows_per_issue = len(site[table]) // len(tables)
        late_rows[table] = site[table][
            issue_id * rows_per_issue : (issue_id + 1) * rows_per_issue
        ]
        landing.deliver(
            table, [row for row in site[table] if row not in late_rows[table]]
        )
    job = JOBS[name][0](landing.inputs, tmp_path / "job")
    query = job.start(processingTime="1 second")
    try:
        query.processAllAvailable()
        for table, rows in late_rows.items():
            landing.deliver(table, rows)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert not job.result().isEmpty()
    assert_matches_sql(job.result(), landing.folder, load_definition(name))


@pytest.mark.parametrize("name", ["stream_outage_pairing", "stream_overdue_problems"])
def test_late_alert_scans_only_affected_month_partition(spark, tmp_path, opened, name):
    site = SiteBuilder()
    for month in ("03", "06", "09"):
        site.alert("web", "PROBLEM", to_epoch_seconds(f"{month}-10"))
        site.alert("web", "OK", to_epoch_seconds(f"{month}-11"))
    landing = LandingZone(spark, tmp_path / "inbox", site, ["alerts"])
    site.alert("web", "OK", to_epoch_seconds("06-10 00:05"))
    for rows in (site["alerts"][:-1], site["alerts"][-1:]):
        landing.deliver("alerts", rows)
        job = JOBS[name][0](landing.inputs, tmp_path / "job")
        opened.clear()
        job.start(availableNow=True).awaitTermination()
    assert {month for partition in opened for month in partition.split("_")} == {
        "2013-06-01"
    }
    assert_matches_sql(job.result(), landing.folder, load_definition(name))


def build_multi_partition_site() -> SiteBuilder:
    """Build three issues in different ID ranges and months, with a June close as the last edit."""
    site = SiteBuilder()
    site.component(1, "mail", {1: 1.0, 996: 43200.0})
    site.add("sla_owner", 1, "mail", 0, 7, None)
    for issue_id, month in [(10**6, "03"), (2 * 10**6, "09"), (1, "06")]:
        site.issue(
            issue_id,
            f"1@{month}-10, 5@{month}-12, 5@{month}-11",
            duedate=parse_time("12-01"),
        )
    return site


@pytest.mark.parametrize("name", EDIT_JOBS)
def test_late_edit_scans_only_affected_issue_and_month_partitions(
    spark, tmp_path, opened, name
):
    site = build_multi_partition_site()
    landing = LandingZone(spark, tmp_path / "inbox", site, ["changegroup"])
    for rows in (site["changegroup"][:-1], site["changegroup"][-1:]):
        landing.deliver("changegroup", rows)
        job = JOBS[name][0](landing.inputs, tmp_path / "job")
        opened.clear()
        job.start(availableNow=True).awaitTermination()
    assert opened - {"2013-06-01"} == {"0"}
    assert_matches_sql(job.result(), landing.folder, load_definition(name))


def with_read_counter(df, accumulator):
    """Add a pass-through filter that increments the accumulator each time a row is read."""

    def count_row(_):
        accumulator.add(1)
        return True

    return df.filter(udf(count_row, "boolean").asNondeterministic()("id"))


def test_refresh_reads_batch_and_charges_at_most_twice(spark, tmp_path, monkeypatch):
    site = build_multi_partition_site()
    read = Table.read_partitions
    tables_read = []
    landing = LandingZone(spark, tmp_path / "inbox", site, ["changegroup"])
    rows_read = spark.sparkContext.accumulator(0)

    class ReadCountingJob(tracker.PenaltyRefresh):
        def arrivals(self):
            return with_read_counter(super().arrivals(), rows_read)

    def recording_read(table, *args):
        tables_read.append(table)
        return read(table, *args)

    job = ReadCountingJob(landing.inputs, tmp_path / "job", PAY_MONTHS)
    landing.deliver("changegroup", site["changegroup"][:-1])
    job.catch_up()
    total_rows = sum(
        len(site[table]) for table in ("changegroup", "changeitem", *job.issue_tables)
    )
    assert rows_read.value == total_rows - 1

    rows_read.value = 0
    monkeypatch.setattr(Table, "read_partitions", recording_read)
    landing.deliver("changegroup", site["changegroup"][-1:])
    ledger = job.catch_up()
    assert rows_read.value == 2 and tables_read.count(job.charges.table) == 2
    assert_matches_sql(ledger, landing.folder, load_definition("penalty_backfill"))


def test_incomplete_and_duplicate_edits_leave_ledger_unchanged(spark, tmp_path):
    site = build_multi_partition_site()
    close = site["changegroup"][-1]
    bad_rows = [
        close,
        *({**close, column: None} for column in ("id", "issueid", "created")),
    ]
    landing = LandingZone(spark, tmp_path / "inbox", site, ["changegroup"])
    job = tracker.PenaltyRefresh(landing.inputs, tmp_path / "job", PAY_MONTHS)
    for rows in (site["changegroup"] + bad_rows, bad_rows, []):
        landing.deliver("changegroup", rows)
        deductions = job.catch_up().filter("issueid > 0").select("issueid", "bonus")
        assert_same_rows(
            deductions, [(1, -1440.0), (10**6, -1440.0), (2 * 10**6, -1440.0)]
        )
        assert job.ledger.version().number == job.charges.table.version().number == 1


def test_upsert_rewrites_only_changed_partitions(make_inputs, tmp_path):
    inputs = make_inputs(build_multi_partition_site())
    written = []
    for predicate in ("id != 8", "id = 8", "id >= 3"):
        files_before = list_parquet_files(tmp_path)
        edits = inputs["changegroup"].filter(predicate)
        merge_issue_state(inputs.with_tables(changegroup=edits), str(tmp_path))
        written.append(
            {file.parent.name for file in list_parquet_files(tmp_path) - files_before}
        )
    assert written == [{"part=0", "part=15", "part=30"}, {"part=0"}, set()]


def test_upsert_materializes_only_changed_rows(make_inputs, tmp_path, monkeypatch):
    inputs = make_inputs(build_multi_partition_site())
    materialize = workspace.materialize
    row_counts = []

    def recording_materialize(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(workspace, "materialize", recording_materialize)
    for predicate in ("id != 8", "id >= 3", "id >= 3"):
        edits = inputs["changegroup"].filter(predicate)
        merge_issue_state(inputs.with_tables(changegroup=edits), str(tmp_path))
    assert row_counts == [3, 1, 0]


def test_upsert_handles_nulls_duplicates_and_noop_batches(make_inputs, tmp_path):
    site = SiteBuilder()
    site.edit(1, parse_time("10-01"), ("assignee", None, "ann"), ("status", None, "1"))
    site.edit(
        1, parse_time("10-02"), ("assignee", "ann", None), ("assignee", "ann", None)
    )
    site.edit(1, None, ("status", "1", "5"), ("priority", None, "2"))
    site.edit(None, parse_time("10-03"), ("summary", "a", "b"), (None, None, None))
    first = site["changegroup"][0]
    site["changegroup"] += [first, {**first, "issueid": 10**6}, {**first, "id": None}]
    inputs = make_inputs(site)

    def merge_batch(predicate: str):
        edits = inputs["changegroup"].filter(predicate)
        return merge_issue_state(inputs.with_tables(changegroup=edits), str(tmp_path))

    assert merge_batch("id < 0").isEmpty() and merge_batch("id = 4").isEmpty()
    assert not list(tmp_path.iterdir())
    for predicate in ("id = 2", "id IS DISTINCT FROM 2", "id = 4", "id < 0"):
        state = merge_batch(predicate)
    expected = [
        (1, "assignee", None, parse_time("10-02"), 2),
        (1, "status", "1", parse_time("10-01"), 1),
        (1, "priority", "2", None, 3),
        (10**6, "assignee", "ann", parse_time("10-01"), 1),
        (10**6, "status", "1", parse_time("10-01"), 1),
    ]
    assert_same_rows(state, expected)


def test_micro_batch_caps_partition_sizes_and_restores_config(
    spark, tmp_path, configure
):
    scan_key = "spark.sql.files.maxPartitionBytes"
    shuffle_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    configure({scan_key: "1g", shuffle_key: "1m"})
    site = build_multi_partition_site()
    recorded_confs = []
    landing = LandingZone(spark, tmp_path / "inbox", site, ["changegroup"])
    landing.deliver("changegroup", site["changegroup"])

    class ConfRecordingJob(tracker.PenaltyRefresh):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            for session in (spark, batch_df.sparkSession):
                recorded_confs.append(
                    [session.conf.get(key) for key in (scan_key, shuffle_key)]
                )

    ledger = ConfRecordingJob(landing.inputs, tmp_path / "job", PAY_MONTHS).catch_up()
    assert recorded_confs == [[str(16 << 20), "1m"]] * 2
    assert [spark.conf.get(key) for key in (scan_key, shuffle_key)] == ["1g", "1m"]
    assert_matches_sql(ledger, landing.folder, load_definition("penalty_backfill"))


def test_issues_spanning_all_months_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    site = build_multi_partition_site()
    row_counts = []
    deduct = ledger_rows.penalty_deductions
    for issue_id in range(100, 300):
        site.issue(issue_id)
    landing = LandingZone(spark, tmp_path / "inbox", site, ["changegroup"])
    landing.deliver("changegroup", site["changegroup"])

    def recording_deduct(inputs, minutes, payouts):
        row_counts.extend(
            spark.read.parquet(file).count() for file in minutes.inputFiles()
        )
        return deduct(inputs, minutes, payouts)

    monkeypatch.setattr(ledger_rows, "penalty_deductions", recording_deduct)
    monkeypatch.setattr(tracker.PenaltyRefresh, "ISSUE_MONTHS_PER_TASK", 500)
    result = tracker.PenaltyRefresh(
        landing.inputs, tmp_path / "job", PAY_MONTHS
    ).catch_up()
    assert sum(row_counts) == 200 * 18 + 3 and max(row_counts) < 1000
    assert_matches_sql(result, landing.folder, load_definition("penalty_backfill"))
