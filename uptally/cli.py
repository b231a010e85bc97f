"""Command-line interface with one subcommand per report, ledger, job and model.

Each subcommand's options are generated from the signature of its function or streaming job.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from uptally.jobs import (
    activity,
    alert_feeds,
    downtime,
    issue_files,
    issue_state,
    loads,
    publish,
    report_run,
    resume,
    steps,
    uptime_run,
)
from uptally.models import deadline_miss, forecast, priority, repair_time, themes, tiers
from uptally.periods import Months, Period, as_bound, as_date
from uptally.plans import (
    availability,
    common_causes,
    data_quality,
    hindsight,
    ledgers,
    lookups,
    monitoring,
    pay_audits,
    payroll,
    reports,
    uptime,
    workload,
    worktime,
)
from uptally.rules import Rules
from uptally.session import build_session
from uptally.sources.inputs import Inputs
from uptally.sources.readers import CatalogSource, FileSource, JdbcSource, Source
from uptally.streaming import alerts, tracker
from uptally.streaming.job import StreamJob

_FUNCTIONS = (
    reports.incident_report,
    reports.piece_rate_report,
    reports.time_in_work_report,
    reports.deadline_report,
    reports.outage_report,
    lookups.max_money,
    lookups.project_components,
    lookups.group_members,
    lookups.default_period,
    lookups.component_tariffs,
    lookups.component_pattern_match,
    lookups.issue_facts,
    ledgers.penalty_ledger,
    ledgers.piece_rate_ledger,
    ledgers.fixed_ledger,
    ledgers.uptime_ledger_v1,
    ledgers.uptime_ledger_v2,
    payroll.deadline_monthly_pay,
    payroll.payout_rollup,
    publish.publish_ledger,
    publish.backfill,
    publish.publish_uptime_with_outages,
    publish.publish_payroll,
    report_run.publish_reports,
    uptime_run.uptime_run,
    uptime_run.pay_uptime_from_events,
    resume.resume_backfill,
    downtime.publish_downtime,
    downtime.restate_downtime,
    loads.tracker_load,
    loads.sla_config_load,
    alert_feeds.alerts_load,
    loads.key_validation,
    issue_files.ingest_issues,
    issue_state.merge_issue_state,
    issue_state.publish_issue_versions,
    activity.summarize_activity,
    steps.store_steps,
    worktime.issue_month_minutes,
    worktime.status_steps,
    worktime.counted_steps,
    worktime.issue_lifecycle,
    worktime.work_intervals,
    worktime.true_minutes_in_work,
    worktime.in_work_discrepancies,
    availability.weighted_downtime,
    availability.monthly_availability,
    availability.custom_period_availability,
    availability.costliest_incidents,
    availability.sla_breach_streaks,
    availability.rolling_availability,
    workload.merged_component_downtime,
    workload.open_backlog_daily,
    workload.status_dwell_times,
    workload.reopen_rates,
    workload.change_failure_rate,
    workload.approx_repair_percentiles,
    uptime.outage_episodes,
    uptime.service_reliability,
    uptime.true_service_uptime,
    uptime.uptime_bonus_discrepancies,
    uptime.error_budget_burn,
    uptime.uptime_target_what_if,
    uptime.incident_outage_match,
    monitoring.flapping_bursts,
    monitoring.monitor_cutover_compare,
    monitoring.renamed_check_audit,
    monitoring.alert_volume_anomalies,
    monitoring.noisy_triggers,
    pay_audits.ledger_reconciliation,
    pay_audits.repeat_payment_audit,
    pay_audits.override_audit,
    pay_audits.penalty_correction,
    pay_audits.assignee_at_close,
    pay_audits.misdirected_deadline_pay,
    pay_audits.payout_audit_sample,
    hindsight.priority_change_audit,
    hindsight.moved_deadline_audit,
    data_quality.status_history_audit,
    data_quality.loose_name_matches,
    data_quality.tariff_gaps,
    common_causes.shared_incident_clusters,
    common_causes.cofailing_check_groups,
    deadline_miss.deadline_miss_model,
    repair_time.repair_time_model,
    priority.priority_from_summary,
    forecast.problem_forecast,
    tiers.reliability_tiers,
    themes.recurring_incident_themes,
)

COMMANDS: dict[str, Callable] = {
    **{function.__name__: function for function in _FUNCTIONS},
    "stream_alert_events": alerts.AlertEvents,
    "stream_alert_storms": alerts.AlertStorms,
    "stream_outage_pairing": alerts.OutagePairing,
    "stream_overdue_problems": alerts.OverdueProblems,
    "stream_uptime_ledger": alerts.UptimeLedger,
    "stream_status_history": tracker.StatusHistory,
    "stream_open_incidents": tracker.OpenIncidents,
    "stream_deadline_pay": tracker.DeadlinePay,
    "stream_penalty_refresh": tracker.PenaltyRefresh,
}

_SOURCE_KINDS = (
    "a folder of Parquet tables, loaded:FOLDER, catalog:DATABASE or a jdbc: URL"
)


def _source(text: str) -> Source:
    source_type, _, location = text.partition(":")
    if source_type == "loaded":
        return loads.LoadedSource(location)
    if source_type == "catalog":
        return CatalogSource(location)
    if source_type == "jdbc":
        return JdbcSource(text)
    return FileSource(text, verify=True)


def _period(text: str) -> Period:
    """Parse START/END into a period. START:END is also accepted for date-only bounds."""
    return Period.of(*text.split("/" if "/" in text else ":"))


# argparse settings by type annotation. Parameters of other types keep their default.
_OPTION_KINDS = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "DateLike": {"type": as_date, "metavar": "DATE"},
    "TimeLike": {"type": as_bound, "metavar": "DATE[THH:MM[:SS]]"},
    "Months": {
        "type": lambda text: Months.between(*text.split(":")),
        "metavar": "START:END",
    },
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Sequence[Period]": {"nargs": "+", "type": _period, "metavar": "START/END"},
    "Source": {"type": _source, "help": _SOURCE_KINDS},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or build_session()
    command = COMMANDS[args.command]

    arg_values = {**vars(args), "spark": spark}
    if "source" in arg_values:
        arg_values["inputs"] = _build_inputs(spark, args)
    parameters = inspect.signature(command).parameters
    result = command(
        **{name: arg_values[name] for name in parameters if name in arg_values}
    )

    if isinstance(result, StreamJob) and args.follow:
        result.start().awaitTermination()
    else:
        _write_or_show(
            result.catch_up() if isinstance(result, StreamJob) else result, args
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="uptally",
        description="Dates are given as year-month-day or day.month.year.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(command).parameters.values():
            _add_option(subparser, parameter)
        if inspect.isclass(command):
            subparser.add_argument(
                "--follow", action="store_true", help="keep running once caught up"
            )
        subparser.add_argument(
            "--output", help="write the result to this new folder, not the screen"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "inputs":
        parser.add_argument("--source", required=True, help=_SOURCE_KINDS)
        code_tables_help = (
            "read issuetype, priority and issuestatus in the place of issue_codes"
        )
        parser.add_argument("--code-tables", action="store_true", help=code_tables_help)
        parser.add_argument(
            "--alerts", help="the source of the alerts, if they lie elsewhere"
        )
        parser.add_argument(
            "--rules", help="a TOML file that overrides codes and amounts"
        )
        parser.add_argument(
            "--steps", help="the target of store_steps, to spare the largest join"
        )
        return
    kwargs = _OPTION_KINDS.get(parameter.annotation.removesuffix(" | None"))
    if kwargs is not None:
        default = date.today() if parameter.name == "as_of" else parameter.default
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, required=default is parameter.empty, **kwargs
        )


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    rules = Rules.from_toml(args.rules) if args.rules else Rules()
    inputs = Inputs(spark, _source(args.source), rules)
    if args.code_tables:
        inputs = inputs.with_code_tables()
    if args.alerts:
        inputs = inputs.with_tables(alerts=_source(args.alerts))
    if args.steps:
        inputs = inputs.with_steps(steps.read_steps(spark, args.steps))
    return inputs


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(truncate=40)
