"""Preconfigured streaming jobs that process all available data in a folder of Parquet tables.

Each stores its checkpoint and tables in a new folder on the cluster's shared storage and returns
its output table. The SQL file of the same name in `sql/` defines the expected result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptally.periods import Months
from uptally.plans.presets import AS_OF
from uptally.rules import Rules
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import new_scratch_path
from uptally.streaming import alerts, tracker


def stream_alert_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build a table of deduplicated alert events."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "alert-events")
    return alerts.AlertEvents(inputs, target).catch_up()


def stream_alert_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Find one-hour sliding windows in which a trigger sent at least 20 alerts."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "alert-storms")
    return alerts.AlertStorms(inputs, target).catch_up()


def stream_outage_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each problem with its first recovery."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "outage-pairing")
    return alerts.OutagePairing(inputs, target).catch_up()


def stream_overdue_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Find problems with no recovery within 30 minutes."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "overdue-problems")
    return alerts.OverdueProblems(inputs, target).catch_up()


def stream_uptime_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the uptime bonus ledger."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "uptime-ledger")
    months = Months.begun(Rules.uptime_pay_start, AS_OF)
    return alerts.UptimeLedger(inputs, target, months).catch_up()


def stream_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the status change history from the `changegroup` and `changeitem` tables."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "status-history")
    return tracker.StatusHistory(inputs, target).catch_up()


def stream_open_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Build a table of currently open incidents."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "open-incidents")
    return tracker.OpenIncidents(inputs, target).catch_up()


def stream_deadline_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each assignee's monthly rewards and fines."""
    inputs = Inputs.from_folder(spark, folder)
    target = new_scratch_path(spark, "deadline-pay")
    return tracker.DeadlinePay(inputs, target).catch_up()
