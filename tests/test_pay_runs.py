"""End-to-end pay run tests: strict mode, duplicate links, intraday cutoffs and separate feeds."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error

from tests.building import SiteBuilder, parse_time, to_epoch_seconds
from tests.comparing import assert_matches_sql, assert_same_rows
from uptally import Months, Period, cli
from uptally.definitions import compose_query, load_definition
from uptally.jobs import publish, resume
from uptally.jobs.report_run import report_table
from uptally.jobs.uptime_run import events_table, uptime_run
from uptally.operators import history, issues
from uptally.operators.keys import DuplicateKeysError
from uptally.operators.minutes import compute_minutes_in_work
from uptally.periods import as_date, to_datetime
from uptally.plans import ledgers, reports
from uptally.plans.presets import AS_OF, PAY_MONTHS
from uptally.sources.readers import FileSource
from uptally.sources.schemas import CODE_TABLES
from uptally.sources.tables import Table
from uptally.streaming.alerts import UptimeLedger
from uptally.streaming.tracker import PenaltyRefresh

PAY_JOBS = {
    "payroll": lambda inputs, target: publish.publish_payroll(inputs, target, AS_OF),
    "resume": lambda inputs, target: resume.resume_backfill(
        inputs, target, "penalty", "01.01.2013", AS_OF
    ),
    "feeds": lambda inputs, target: uptime_run(
        inputs, target, inputs.source, inputs.source, AS_OF
    ),
    "outages": lambda inputs, target: publish.publish_uptime_with_outages(
        inputs, target, AS_OF, AS_OF
    ),
    "penalty_stream": lambda inputs, target: PenaltyRefresh(
        inputs, target, PAY_MONTHS
    ).catch_up(),
    "uptime_stream": lambda inputs, target: UptimeLedger(
        inputs, target, PAY_MONTHS
    ).catch_up(),
}


def write_feeds(inputs, folder) -> list[FileSource]:
    feeds = [FileSource(f"{folder}/feed{monitor}") for monitor in (1, 2)]
    for monitor, feed in enumerate(feeds, start=1):
        monitor_alerts = inputs["alerts"].filter(col("monitor") == monitor)
        monitor_alerts.select("clock", "subject").write.parquet(feed.path("alerts"))
    return feeds


@pytest.mark.parametrize("run", PAY_JOBS)
def test_strict_mode_raises_before_writing(awkward, tmp_path, run):
    with pytest.raises(DuplicateKeysError):
        PAY_JOBS[run](awkward.with_rules(on_repeated_keys="fail"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_duplicate_component_link_is_paid_once(make_inputs):
    site = SiteBuilder()
    site.component(1, "mail", {1: 0.0, 999: 100.0})
    site.issue(1, "1@10-05 10:00, 5@10-05 11:00", components=(1, 1))
    ledger = ledgers.piece_rate_ledger(make_inputs(site), "2013-10-01")
    assert_same_rows(ledger.select("issueid", "bonus"), [(1, 100.0)])


def test_compute_failure_preserves_committed_months(awkward, awkward_dir, tmp_path):
    batch_starts = []

    class FailingBackfill(resume.ResumableBackfill):
        def compute_months(self, inputs, months):
            batch_starts.append(months[0])
            df = super().compute_months(inputs, months)
            return (
                df.filter(raise_error("lost").isNull())
                if len(batch_starts) == 2
                else df
            )

    args = (str(tmp_path), "penalty", "01.01.2013", AS_OF, 9)
    with pytest.raises(Exception, match="lost"):
        FailingBackfill(awkward, *args).run()
    resumed_job = FailingBackfill(
        awkward.with_tables(changeitem=FileSource("/nowhere")), *args
    )
    assert [row.finished_by for row in sorted(resumed_job.run().collect())] == [
        1
    ] * 9 + [2] * 9
    assert batch_starts == [date(2013, 1, 1), date(2013, 10, 1), date(2013, 10, 1)]
    stored = resumed_job.ledger.read().drop("scheme")
    assert_matches_sql(stored, awkward_dir, load_definition("penalty_backfill"))


def test_period_bounds_preserve_time_of_day(make_inputs):
    site = SiteBuilder()
    site.issue(1, "5@10-31 18:00, 5@10-31 23:59:01", duedate=parse_time("11-05"))
    closes = reports.deadline_report(
        make_inputs(site), "01.10.2013", "31.10.2013 23:59"
    )
    assert_same_rows(
        closes.select("closed", "issue_price"), [(parse_time("10-31 18:00"), 50)]
    )
    with pytest.raises(ValueError, match="time of day"):
        as_date(datetime(2013, 10, 31, 23, 59))
    with pytest.raises(ValueError, match="zone"):
        Period.of("2013-10-01", "2013-10-31T23:59+03:00")


def test_minutes_in_work_with_sub_hour_bounds(awkward, awkward_dir):
    # Each bound equals the timestamp of some steps and falls in the same hour as others.
    times = [
        "09-30 23:50",
        "10-01 00:00:00.001",
        "10-01 00:10",
        "10-20 00:30",
        "10-31 23:59:59",
    ]
    periods = [
        Period.of(parse_time(start), parse_time(end))
        for start in times
        for end in times
        if start < end
    ]
    periods.append(Period.of("2012-12-01", "2013-01-07 00:00:59.999"))
    sql_values = (
        f"(TIMESTAMP '{to_datetime(period.start)}', TIMESTAMP '{period.end}')"
        for period in periods
    )
    expected = compose_query(
        "SELECT issue_id, b period_start, e period_end, in_work_minutes, last_close, unbalanced "
        "FROM period_minutes",
        periods=f"FROM (VALUES {', '.join(sql_values)}) AS bounds(b, e)",
    )
    issue_ids = issues.get_all_issues(awkward).select("issue_id")
    minutes = compute_minutes_in_work(
        issue_ids, history.get_step_edits(awkward), periods
    )
    actual = minutes.drop("first_close", "opens_at_start", "closes_at_end")
    assert_matches_sql(actual, awkward_dir, expected)


def test_reports_can_be_republished_from_separate_code_tables(
    spark, make_inputs, tmp_path
):
    site = SiteBuilder()
    site.component(1, "mail", {1: 1.0, 996: 43200.0, 999: 43200.0})
    site.issue(1, "1@10-25 17:00, 5@10-25 18:00", duedate=parse_time("11-05"))
    codes = make_inputs({"issue_codes": site.pop("issue_codes")})["issue_codes"]
    source = make_inputs(site).source
    for kind in CODE_TABLES:
        code_table = codes.filter(col("kind") == kind)
        code_table.selectExpr("string(code) AS ID", "pname").write.parquet(
            source.path(kind)
        )

    start, cutoff, end = (
        parse_time(f"{month}-25 17:45:30") for month in ("09", "10", "11")
    )
    periods = [f"{start}/{cutoff}", f"{cutoff}/{end}"]
    command = f"publish_reports --source {source.folder} --code-tables --target {tmp_path}".split()
    cli.main([*command, "--output", f"{tmp_path}/totals", "--periods", *periods], spark)
    expected = [
        *(
            (name, start, cutoff, 1, None, 1, 45, 43155.0)
            for name in ("incident", "piece_rate")
        ),
        *(
            (name, cutoff, end, 1, None, 1, 15, 43185.0)
            for name in ("incident", "piece_rate")
        ),
        ("deadline", cutoff, end, None, "ann", 1, None, 50.0),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/totals"), expected)
    cli.main([*command, "--periods", periods[1]], spark)
    stored = report_table(spark, str(tmp_path), "incident").read()
    assert_same_rows(stored.select("in_work_minutes"), [(45,), (15,)])


def test_two_feed_run_matches_backfill_and_rerun_preserves_data(
    awkward, awkward_dir, tmp_path
):
    spark, (old_feed, new_feed) = awkward.spark, write_feeds(awkward, tmp_path)
    path_args = (
        f"--source {awkward_dir} --target {tmp_path} --old-feed {old_feed.folder}"
    )
    cli.main(
        f"uptime_run {path_args} --new-feed {new_feed.folder} --as-of {AS_OF}".split(),
        spark,
    )
    events = events_table(spark, str(tmp_path)).read()
    uptime_run(
        awkward, str(tmp_path), old_feed, new_feed, "2014-03-15", start="2014-01-01"
    )
    assert_same_rows(events_table(spark, str(tmp_path)).read(), events)
    ledger = Table(spark, f"{tmp_path}/ledger").read()
    assert_matches_sql(ledger, awkward_dir, load_definition("uptime_backfill"))


def test_alerts_at_cutover_are_attributed_to_each_monitors_month(make_inputs, tmp_path):
    site = SiteBuilder()
    cutover = to_epoch_seconds("2014-02-01")
    site.add("sla_owner", 1, "web", 2, 7, "web")
    for monitor, start, end in [(1, cutover - 60, cutover), (2, cutover, cutover + 5)]:
        site.alert("web", "PROBLEM", start, monitor)
        site.alert("web", "OK", end, monitor)
    inputs = make_inputs(site)
    feeds = write_feeds(inputs, tmp_path)
    ledger = uptime_run(inputs, str(tmp_path), *feeds, "2014-02-10", "2014-01-01").drop(
        "bonus"
    )
    january, february = Months.between("2014-01-01", "2014-03-01").starts
    assert_same_rows(
        ledger, [("web", january, 1, 7, 1, 0, 60), ("web", february, 2, 7, 1, 0, 5)]
    )
