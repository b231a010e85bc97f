"""Tests for batch job outputs, idempotent reruns and failure recovery."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.building import SiteBuilder, parse_time, to_epoch_seconds
from tests.comparing import assert_matches_sql, assert_same_rows
from uptally import Inputs, Months
from uptally.definitions import load_definition
from uptally.jobs import downtime, issue_files, issue_state, loads, publish, steps
from uptally.jobs.alert_feeds import MonitorFeed, alerts_load
from uptally.jobs.resume import ResumableBackfill
from uptally.operators.keys import DuplicateKeysError
from uptally.plans import availability, ledgers, reports, worktime
from uptally.plans.presets import AS_OF, PAY_MONTHS
from uptally.sources.delimited import write_delimited
from uptally.sources.schemas import SchemaError
from uptally.sources.tables import Table


def test_tracker_load_is_idempotent_and_usable_by_reports(spark, awkward, tmp_path):
    first_run, second_run = (
        loads.tracker_load(awkward, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(first_run, second_run)

    source = loads.LoadedSource(str(tmp_path))
    loaded = Inputs(spark, source)
    quarantined = source.quarantine(spark, "changeitem")
    assert {row.outcome for row in quarantined.collect()} == {"no_group"}
    assert_same_rows(
        loaded["changeitem"].union(quarantined.drop("outcome")), awkward["changeitem"]
    )
    assert_same_rows(
        worktime.issue_lifecycle(loaded), worktime.issue_lifecycle(awkward)
    )


@pytest.mark.parametrize("component", [None, "100%"])
def test_materialized_steps_give_same_report_as_change_log(
    spark, awkward, tmp_path, component
):
    steps.store_steps(awkward, str(tmp_path))
    without_log = awkward.with_tables(changeitem=awkward["changeitem"].limit(0))
    prepared = without_log.with_steps(steps.read_steps(spark, str(tmp_path)))
    expected = reports.time_in_work_report(
        awkward, "2013-10-01", "2013-11-01", component
    ).collect()
    assert expected
    assert_same_rows(
        reports.time_in_work_report(prepared, "2013-10-01", "2013-11-01", component),
        expected,
    )


def test_load_writes_nothing_when_column_is_missing(make_inputs, tmp_path):
    inputs = make_inputs(SiteBuilder())
    inputs.spark.range(1).toPandas().to_parquet(inputs.source.path("userbase"))
    with pytest.raises(SchemaError, match="userbase lacks the columns: username"):
        loads.tracker_load(inputs, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_sla_config_load_preserves_all_rows(spark, awkward, tmp_path):
    loads.sla_config_load(awkward, str(tmp_path))
    for table in ("sla_factor", "sla_owner"):
        assert_same_rows(
            Inputs(spark, loads.LoadedSource(str(tmp_path)))[table], awkward[table]
        )


def test_strict_key_validation_raises_after_writing_violations(
    spark, awkward, tmp_path
):
    with pytest.raises(DuplicateKeysError):
        loads.key_validation(awkward, str(tmp_path), strict=True)
    assert not Table(spark, str(tmp_path)).read().isEmpty()


def test_alerts_load_reads_monitor_feeds_and_overwrites_by_month(
    spark, make_inputs, tmp_path
):
    old_site = SiteBuilder()
    new_site = SiteBuilder()
    cutover = date(2013, 11, 1)
    for site, monitor in [(old_site, 1), (new_site, 2)]:
        site.alert(f"seen by {monitor}", "OK", to_epoch_seconds("10-05"), monitor)
        site.alert(f"seen by {monitor}", "OK", to_epoch_seconds("11-01"), monitor)
    old_site.add(
        "alerts", 99, 1, 1, to_epoch_seconds("10-06"), "OK: in the wrong format", None
    )
    feeds = [
        MonitorFeed(1, make_inputs(old_site).source, end=cutover),
        MonitorFeed(2, make_inputs(new_site).source, start=cutover, dedicated=True),
    ]

    def read_column(name: str, column: str) -> list[str]:
        return sorted(
            row[column] for row in Table(spark, f"{tmp_path}/{name}").read().collect()
        )

    empty_inputs = make_inputs({})
    alerts_load(empty_inputs, str(tmp_path), feeds=feeds)
    assert read_column("events", "check_name") == ["seen by 1", "seen by 2"]
    assert read_column("quarantine", "subject") == ["OK: in the wrong format"]

    alerts_load(empty_inputs, str(tmp_path), Months.single("2013-10-01"))
    assert read_column("events", "check_name") == ["seen by 2"]
    assert read_column("quarantine", "subject") == []


def test_issue_export_round_trips(spark, make_inputs, tmp_path):
    # Synthetic summaries covering edge cases for delimited formats.
    summaries = [
        None,
        "",
        " ",
        '"',
        '""',
        ";",
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "\0",
        "é",
    ]
    site = SiteBuilder()
    for issue_id, summary in enumerate(summaries):
        site.issue(
            issue_id,
            summary=summary,
            priority=None,
            duedate=parse_time("10-20 00:30:01"),
        )
    issues = make_inputs(site)["issues"]
    write_delimited(issue_files.format_for_export(issues), f"{tmp_path}/files")
    ingested = issue_files.ingest_issues(
        spark, f"{tmp_path}/files", f"{tmp_path}/table"
    )
    assert_same_rows(ingested, issues.select(*issue_files.COLUMNS, lit(False)))


@pytest.mark.parametrize("crlf", [False, True])
def test_malformed_issues_are_quarantined_with_raw_text(spark, tmp_path, crlf):
    # Deliberately corrupted synthetic records.
    lines = [
        "ID;PKEY;SUMMARY;PRIORITY;CREATED;DUEDATE",
        "1;T-1;fine;2;01.02.2013 09:05:00;",
        "2;T-2;no such day;2;01.02.2013 09:05:00;31.02.2013 00:00:00",
        "3;T-3;no number;high;01.02.2013 09:05:00;",
        "4;T-4;cut short",
    ]
    (tmp_path / "issues.csv").write_text(("\r\n" if crlf else "\n").join(lines))
    issue_files.ingest_issues(
        spark, f"{tmp_path}/issues.csv", f"{tmp_path}/table", crlf
    )
    rows = {row.id: row for row in Table(spark, f"{tmp_path}/table").read().collect()}
    assert [rows[n].rejected for n in (1, 2, 3, 4)] == [False, True, True, True]
    assert (rows[1].created, rows[1].raw) == (parse_time("02-01 09:05"), None)
    assert (rows[2].duedate, rows[2].raw.duedate) == (None, "31.02.2013 00:00:00")
    assert rows[3].raw.priority == "high" and rows[4].raw.malformed == lines[4]


def test_backfill_matches_monthly_runs_and_rerun_overwrites_only_its_partitions(
    awkward, tmp_path
):
    target = str(tmp_path)
    schemes = ["penalty", "fixed"]
    published = publish.publish_ledger(
        awkward, target, "30.11.2013", schemes, "01.10.2013"
    )
    october = ledgers.penalty_ledger(awkward, "15.10.2013")
    november = ledgers.penalty_ledger(awkward, "15.11.2013")
    assert_same_rows(
        published.where("scheme = 'penalty'").drop("scheme"), october.union(november)
    )

    without_owners = awkward.with_tables(sla_owner=awkward["sla_owner"].limit(0))
    corrected = publish.publish_ledger(
        without_owners, target, "31.10.2013", ["fixed"], "01.10.2013"
    )
    assert_same_rows(
        corrected, published.where("scheme != 'fixed' OR month(period_start) != 10")
    )


def test_strict_backfill_publishes_nothing_on_duplicate_keys(spark, awkward, tmp_path):
    strict_inputs = awkward.with_rules(on_repeated_keys="fail")
    with pytest.raises(DuplicateKeysError):
        publish.backfill(strict_inputs, str(tmp_path), "fixed", "01.01.2013", AS_OF)
    assert not publish.ledger_table(spark, str(tmp_path)).exists()


def test_uptime_publish_writes_underlying_outages(
    spark, awkward, awkward_dir, tmp_path
):
    publish.publish_uptime_with_outages(awkward, str(tmp_path), "01.02.2014", AS_OF)
    stored = Table(spark, str(tmp_path)).read()
    assert_matches_sql(stored, awkward_dir, load_definition("outage_report"))


def test_interrupted_backfill_resumes_without_duplicates(
    awkward, awkward_dir, tmp_path
):
    class InterruptedBackfill(ResumableBackfill):
        def write_months(self, df, months):
            should_fail = months[0] != self.months.start
            super().write_months(
                df.where("person_uid = 1") if should_fail else df, months
            )
            if should_fail:
                raise InterruptedError

    args = (awkward, str(tmp_path), "fixed", "01.01.2013", AS_OF)
    with pytest.raises(InterruptedError):
        InterruptedBackfill(*args).run()
    resumed_job = ResumableBackfill(*args)
    committed = resumed_job.ledger.version(1).folders

    status = resumed_job.run().orderBy("period_start").collect()
    assert [row.finished_by for row in status] == [1] * 6 + [2] * 12
    assert len(committed) == 6 and set(committed) < set(
        resumed_job.ledger.version().folders
    )
    stored = resumed_job.ledger.read().drop("scheme")
    assert_matches_sql(stored, awkward_dir, load_definition("fixed_backfill"))

    final_version = resumed_job.ledger.version()
    resumed_job.run()
    assert resumed_job.ledger.version() == final_version


def test_restatement_logs_and_applies_inserts_updates_and_deletes(
    spark, make_inputs, tmp_path
):
    site = SiteBuilder()
    target = str(tmp_path)
    months = Months.between("2013-09-01", "2013-12-01")
    site.component(1, "mail", {1: 2.0})
    for issue_id, day in enumerate(["09-05", "10-05", "10-06", "11-05"], start=1):
        site.issue(issue_id, f"1@{day} 10:00, 5@{day} 10:30")
    downtime.publish_downtime(make_inputs(site), target, months)
    table = downtime.downtime_table(spark, target)
    september_folders = [
        folder for folder in table.version().folders if "2013-09" in folder
    ]

    site.add("customfieldvalue", 2, 11020, None, 5.0)
    site.add("customfieldvalue", 3, 11020, None, 60.0)
    site["issues"][3]["resolution"] = 2
    site.issue(5, "1@10-07 10:00, 5@10-07 10:01")
    updated_inputs = make_inputs(site)
    expected = [
        (2, 1, date(2013, 10, 1), "update", 30, 30, 60.0, 5.0),
        (4, 1, date(2013, 11, 1), "delete", 30, None, 60.0, None),
        (5, 1, date(2013, 10, 1), "insert", None, 1, None, 2.0),
    ]
    assert_same_rows(
        downtime.restate_downtime(updated_inputs, target, months), expected
    )
    assert_same_rows(
        table.read(), availability.weighted_downtime(updated_inputs, PAY_MONTHS)
    )
    assert set(september_folders) < set(table.version().folders)

    assert downtime.restate_downtime(updated_inputs, target, months).isEmpty()
    changes = downtime.changes_table(spark, target).read()
    assert_same_rows(changes.drop("restated_version"), expected)


def test_issue_state_merge_is_independent_of_batch_order(
    awkward, awkward_dir, tmp_path
):
    edits = awkward["changegroup"]
    for batch_filter in ("id % 3 = 2", "id % 3 = 0", "id % 3 = 1", "id % 3 = 2"):
        inputs = awkward.with_tables(changegroup=edits.where(batch_filter))
        state = issue_state.merge_issue_state(inputs, str(tmp_path))
    assert_matches_sql(state, awkward_dir, load_definition("issue_state"))
