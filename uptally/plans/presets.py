"""Presets that run each plan on a folder of Parquet tables, as of 15 July 2014.

Each preset takes a Spark session and the folder, and calls the plan of the same name with fixed
arguments. Exact results are defined by the SQL file of that name in `sql/`. The pay months are
January 2013 through June 2014.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from uptally.periods import Months, build_quarterly_periods, build_weekly_periods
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
from uptally.sources.inputs import Inputs

AS_OF = date(2014, 7, 15)
LEDGER_DAY = date(2013, 10, 15)
PAY_MONTHS = Months.complete(Rules.tracker_pay_start, AS_OF)
UPTIME_MONTHS = Months.complete(Rules.uptime_pay_start, AS_OF)
NAME_PATTERNS = ("%", "Database - %", "%nas_%", "Кассы%", "%(old)", "%1_")


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report June 2014 incidents with each component's resulting availability and pay."""
    return reports.incident_report(Inputs.from_folder(spark, folder), as_of=AS_OF)


def piece_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report piece-rate pay for each resolved incident and change in November 2012."""
    return reports.piece_rate_report(
        Inputs.from_folder(spark, folder), "2012-11-01", "2012-12-01"
    )


def time_in_work_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report in-work time per resolved incident in April 2012, sorted by responsible person."""
    inputs = Inputs.from_folder(spark, folder)
    return reports.time_in_work_report(inputs, "2012-04-01", "2012-05-01")


def deadline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the reward or fine for every close event in the pay months."""
    inputs = Inputs.from_folder(spark, folder)
    return reports.deadline_report(inputs, PAY_MONTHS.start, PAY_MONTHS.end)


def outage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the problem and recovery events used for the uptime bonus since the cutover."""
    return reports.outage_report(
        Inputs.from_folder(spark, folder), Rules.cutover, AS_OF
    )


def max_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return each component's maximum pay, as a reference for its actual pay."""
    return lookups.max_money(Inputs.from_folder(spark, folder))


def project_components(spark: SparkSession, folder: str) -> DataFrame:
    """List the main project's components, used as report filter options."""
    return lookups.project_components(
        Inputs.from_folder(spark, folder), Rules.main_project
    )


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the engineers enrolled in the deadline scheme."""
    return lookups.group_members(
        Inputs.from_folder(spark, folder), Rules.engineer_group
    )


def default_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default report period and backfill months for each run date."""
    return lookups.default_period(Inputs.from_folder(spark, folder))


def component_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per component with its tariff amounts and owner counts."""
    return lookups.component_tariffs(Inputs.from_folder(spark, folder))


def component_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match fixed-pay components against typical name patterns."""
    return lookups.component_pattern_match(
        Inputs.from_folder(spark, folder), NAME_PATTERNS
    )


def issue_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build one denormalized row per issue for ad hoc reporting."""
    return lookups.issue_facts(Inputs.from_folder(spark, folder))


def penalty_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger of owner shares and incident deductions for October 2013."""
    return ledgers.penalty_ledger(Inputs.from_folder(spark, folder), LEDGER_DAY)


def piece_rate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger of piece-rate pay per responsible person for October 2013."""
    return ledgers.piece_rate_ledger(Inputs.from_folder(spark, folder), LEDGER_DAY)


def fixed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger of owner shares of fixed pay for October 2013."""
    return ledgers.fixed_ledger(Inputs.from_folder(spark, folder), LEDGER_DAY)


def uptime_ledger_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Build the uptime bonus ledger for the months in which the old monitor was active."""
    return ledgers.uptime_ledger_v1(
        Inputs.from_folder(spark, folder), Rules.uptime_pay_start
    )


def issue_month_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute in-work minutes per issue and pay month, the basis for all tracker pay."""
    return worktime.issue_month_minutes(Inputs.from_folder(spark, folder), PAY_MONTHS)


def status_steps(spark: SparkSession, folder: str) -> DataFrame:
    """List all open and close events, flagging the repeats that pay calculations ignore."""
    return worktime.status_steps(Inputs.from_folder(spark, folder))


def counted_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each issue's minutes by status step, for resolving disputes."""
    return worktime.counted_steps(Inputs.from_folder(spark, folder), PAY_MONTHS)


def issue_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open and close events that determine which periods include each issue."""
    return worktime.issue_lifecycle(Inputs.from_folder(spark, folder))


def work_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals during which each issue was actually open."""
    return worktime.work_intervals(Inputs.from_folder(spark, folder))


def true_minutes_in_work(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual open minutes per issue and pay month."""
    return worktime.true_minutes_in_work(Inputs.from_folder(spark, folder), PAY_MONTHS)


def in_work_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the minutes used for pay and actual open time, with their causes."""
    return worktime.in_work_discrepancies(Inputs.from_folder(spark, folder), PAY_MONTHS)


def monthly_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute availability, pay and quality per component and pay month."""
    return availability.monthly_availability(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def custom_period_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly and quarterly availability over the pay months in a single pass."""
    periods = build_weekly_periods("2013-01-07", 77) + build_quarterly_periods(
        "2013-01-01", 6
    )
    return availability.custom_period_availability(
        Inputs.from_folder(spark, folder), periods
    )


def costliest_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most expensive incidents per component."""
    return availability.costliest_incidents(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def sla_breach_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the consecutive months in which each component missed its SLA target."""
    return availability.sla_breach_streaks(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def rolling_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each component's rolling availability and its rank within its project."""
    return availability.rolling_availability(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def merged_component_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual downtime per component, merging overlapping incidents."""
    return workload.merged_component_downtime(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def open_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily backlog size and age per component over the pay months."""
    return workload.open_backlog_daily(Inputs.from_folder(spark, folder), PAY_MONTHS)


def status_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Break down in-work time by status."""
    return workload.status_dwell_times(Inputs.from_folder(spark, folder))


def reopen_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each person's closed issues are reopened within a week."""
    return workload.reopen_rates(Inputs.from_folder(spark, folder))


def change_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of changes followed by an incident on the same component within a day."""
    return workload.change_failure_rate(Inputs.from_folder(spark, folder))


def approx_repair_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate repair time percentiles per priority and month."""
    return workload.approx_repair_percentiles(Inputs.from_folder(spark, folder))


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each check's actual outages, from the first problem event to recovery."""
    return uptime.outage_episodes(Inputs.from_folder(spark, folder))


def service_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time to recovery and time between failures for each check."""
    return uptime.service_reliability(Inputs.from_folder(spark, folder))


def true_service_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each service's actual uptime and the bonus it would earn."""
    return uptime.true_service_uptime(Inputs.from_folder(spark, folder), UPTIME_MONTHS)


def uptime_bonus_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the downtime used for the uptime bonus and actual downtime."""
    return uptime.uptime_bonus_discrepancies(
        Inputs.from_folder(spark, folder), UPTIME_MONTHS
    )


def error_budget_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Track daily burn of each service's error budget, the downtime that its bonus allows."""
    return uptime.error_budget_burn(Inputs.from_folder(spark, folder), UPTIME_MONTHS)


def uptime_target_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the cost of the uptime bonus at targets from 99% to 99.9%."""
    months = Months.begun(Rules.uptime_pay_start, AS_OF)
    inputs = Inputs.from_folder(spark, folder)
    return uptime.uptime_target_what_if(inputs, months, [990, 993, 996, 999])


def incident_outage_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match outages to incident tickets, reporting time to ticket and unmatched outages."""
    return uptime.incident_outage_match(Inputs.from_folder(spark, folder))


def flapping_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts in which a check repeatedly failed and recovered within minutes."""
    return monitoring.flapping_bursts(Inputs.from_folder(spark, folder))


def monitor_cutover_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare events from the old and new monitors while both were running."""
    return monitoring.monitor_cutover_compare(Inputs.from_folder(spark, folder))


def renamed_check_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find renamed triggers, whose outages may be missing from the uptime bonus calculation."""
    return monitoring.renamed_check_audit(Inputs.from_folder(spark, folder))


def alert_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a trigger's alert count far exceeded its trailing four-week baseline."""
    return monitoring.alert_volume_anomalies(Inputs.from_folder(spark, folder))


def noisy_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Find triggers that send at least 0.5% of a monitor's monthly alerts."""
    return monitoring.noisy_triggers(Inputs.from_folder(spark, folder))


def deadline_monthly_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rewards and fines per engineer and pay month."""
    return payroll.deadline_monthly_pay(Inputs.from_folder(spark, folder), PAY_MONTHS)


def payout_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up bonus costs by scheme, year and month."""
    return payroll.payout_rollup(Inputs.from_folder(spark, folder), AS_OF)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile penalty ledger totals with each component's expected pay."""
    return pay_audits.ledger_reconciliation(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def repeat_payment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find issues that were paid or fined more than once."""
    return pay_audits.repeat_payment_audit(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def override_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize manual downtime overrides and their effect per responsible person and month."""
    return pay_audits.override_audit(Inputs.from_folder(spark, folder), PAY_MONTHS)


def penalty_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the amounts owed to or by owners if incidents were charged by actual duration."""
    return pay_audits.penalty_correction(Inputs.from_folder(spark, folder), PAY_MONTHS)


def assignee_at_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return each issue's assignee as of each close event."""
    return pay_audits.assignee_at_close(Inputs.from_folder(spark, folder))


def misdirected_deadline_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the deadline pay that went to someone other than the assignee at close time."""
    return pay_audits.misdirected_deadline_pay(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def payout_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample ten piece-rate payments per stratum and month for manual review."""
    return pay_audits.payout_audit_sample(Inputs.from_folder(spark, folder), PAY_MONTHS)


def status_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find issues whose status history errors make their minutes unreliable."""
    return data_quality.status_history_audit(Inputs.from_folder(spark, folder))


def loose_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find manually entered names whose casing or trailing spaces cause missed pay."""
    return data_quality.loose_name_matches(Inputs.from_folder(spark, folder))


def tariff_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing priority weights that leave a component's incidents uncharged."""
    return data_quality.tariff_gaps(Inputs.from_folder(spark, folder))


def shared_incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster components whose owners are charged for the same incidents."""
    return common_causes.shared_incident_clusters(Inputs.from_folder(spark, folder))


def cofailing_check_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group triggers that fail together often enough to suggest a common cause."""
    return common_causes.cofailing_check_groups(Inputs.from_folder(spark, folder))


def priority_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find downtime in the pay months that was repriced by a later priority change."""
    return hindsight.priority_change_audit(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )


def moved_deadline_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rewards and fines in the pay months that were affected by a due date change."""
    inputs = Inputs.from_folder(spark, folder)
    return hindsight.moved_deadline_audit(inputs, PAY_MONTHS.start, PAY_MONTHS.end)
