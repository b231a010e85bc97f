"""Preconfigured batch jobs that run on a folder of Parquet tables, as of 15 July 2014.

Each job writes its tables to a new folder on the cluster's shared storage and reads back the
result. For exact results, the SQL file of the same name in `sql/` is the reference definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptally.jobs import activity, alert_feeds, downtime, issue_state, loads, publish
from uptally.plans.presets import AS_OF, PAY_MONTHS
from uptally.rules import Rules
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import new_scratch_path


def tracker_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tracker tables, quarantining orphaned rows."""
    return loads.tracker_load(
        Inputs.from_folder(spark, folder), new_scratch_path(spark, "tracker")
    )


def sla_config_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tariffs and owners, and return the entries that would cause incorrect pay."""
    return loads.sla_config_load(
        Inputs.from_folder(spark, folder), new_scratch_path(spark, "config")
    )


def alerts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load both monitors' alerts into a single deduplicated events table."""
    return alert_feeds.alerts_load(
        Inputs.from_folder(spark, folder), new_scratch_path(spark, "alerts")
    )


def key_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate lookup keys to fix before a pay run."""
    return loads.key_validation(
        Inputs.from_folder(spark, folder), new_scratch_path(spark, "keys")
    )


def weighted_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weighted downtime per incident, component and pay month."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "downtime")
    return downtime.publish_downtime(inputs, target, PAY_MONTHS)


def uptime_ledger_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uptime bonuses since the cutover and write the underlying outages."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "outages")
    return publish.publish_uptime_with_outages(inputs, target, Rules.cutover, AS_OF)


def penalty_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the penalty ledger for all pay months."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "ledger")
    return publish.backfill(inputs, target, "penalty", "01.01.2013", AS_OF)


def piece_rate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the piece-rate ledger for all pay months."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "ledger")
    return publish.backfill(inputs, target, "piece_rate", "01.01.2013", AS_OF)


def fixed_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the fixed ledger for all pay months."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "ledger")
    return publish.backfill(inputs, target, "fixed", "01.01.2013", AS_OF)


def uptime_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the uptime ledger, using the active monitor for each month."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "ledger")
    return publish.backfill(
        inputs, target, "uptime", "01.02.2013", AS_OF, cutover="01.02.2014"
    )


def bonus_ledger_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full ledger, then republish one month of one scheme to simulate a correction."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "ledger")
    publish.publish_ledger(inputs, target, AS_OF)
    return publish.publish_ledger(
        inputs, target, "31.10.2013", ["penalty"], start="01.10.2013"
    )


def person_monthly_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Write each person's monthly pay slip across all five schemes."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "payroll")
    return publish.publish_payroll(inputs, target, AS_OF)


def approx_active_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active issues and people per project by month, year and overall."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "activity")
    return activity.summarize_activity(inputs, target)


def issue_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history of every issue. Pay calculations use only the latest version."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "issue-versions")
    return issue_state.publish_issue_versions(inputs, target)
