"""Pair problem alerts with recoveries, for the uptime bonus and for actual outage episodes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, lag, struct, when

from uptally.functions.times import (
    day_start_epoch,
    epoch_to_timestamp,
    date_literal,
    seconds_between,
)
from uptally.operators.alerts import (
    NEW_MONITOR,
    OK,
    OLD_MONITOR,
    build_check_timeline,
    classify_alerts,
    deduplicate_events,
    build_reverse_timeline,
)
from uptally.operators.calendars import join_containing_periods
from uptally.operators.tariffs import filter_monitored_services
from uptally.operators.timeline import find_state_runs, with_running_values
from uptally.periods import Months
from uptally.sources.inputs import Inputs


def get_service_outages(inputs: Inputs, months: Months, cutover: date) -> DataFrame:
    """Return problems for monitored services, paired with the next recovery in the same month."""
    alerts = get_service_month_alerts(inputs, months, cutover)
    return pair_within_months(alerts, inputs.rules.uptime_timezone)


def get_service_month_alerts(
    inputs: Inputs, months: Months, cutover: date
) -> DataFrame:
    """Return alerts for each service and month: `check_name`, `period_start`, `kind`, `clock`.

    Months starting before `cutover` use only the old monitor; all others use only the new one.
    An alert exactly on a month boundary belongs to both months.
    """
    timezone = inputs.rules.uptime_timezone
    in_range = col("clock").between(
        day_start_epoch(months.start, timezone), day_start_epoch(months.end, timezone)
    )
    monitors = {
        OLD_MONITOR if start < cutover else NEW_MONITOR for start in months.starts
    }
    alerts = inputs["alerts"].filter(in_range & col("monitor").isin(*sorted(monitors)))
    return get_service_month_events(classify_alerts(alerts), inputs, months, cutover)


def get_service_month_events(
    events: DataFrame, inputs: Inputs, months: Months, cutover: date
) -> DataFrame:
    """Like `get_service_month_alerts`, for already classified events with a `monitor` column."""
    event_time = epoch_to_timestamp("clock", inputs.rules.uptime_timezone)
    return (
        join_containing_periods(
            filter_monitored_services(events, inputs), months, event_time
        )
        .filter(col("monitor") == authoritative_monitor(cutover))
        .select("check_name", "period_start", "kind", "clock")
    )


def authoritative_monitor(cutover: date) -> Column:
    """Return the monitor used to calculate pay for the month starting at `period_start`."""
    return when(col("period_start") < date_literal(cutover), OLD_MONITOR).otherwise(
        NEW_MONITOR
    )


def pair_within_months(alerts: DataFrame, timezone: str) -> DataFrame:
    """Pair each problem with the first recovery at or after it in the same month.

    `alerts` is the output of `get_service_month_alerts`. Returns `check_name`, `period_start`,
    `clock`, `starttime` and `endtime` (null if unpaired). Alerts are pre-aggregated to one row per
    second, so a window partition has at most 2.7 million rows, even for a flapping check.
    """
    descending_window = Window.partitionBy("check_name", "period_start").orderBy(
        desc("clock")
    )
    lookahead_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _aggregate_per_second(alerts, "check_name", "period_start")
        .withColumn("end_clock", F.min("ok_clock").over(lookahead_window))
        .filter("has_problem")
        .select(
            "check_name",
            "period_start",
            "clock",
            epoch_to_timestamp("clock", timezone).alias("starttime"),
            epoch_to_timestamp("end_clock", timezone).alias("endtime"),
        )
    )


def sum_paired_downtime(outage_pairs: DataFrame) -> DataFrame:
    """Count `problems` and `unpaired` problems, and sum `down_seconds`, by service and month.

    `down_seconds` is null if none are paired. Problems that share a recovery each count in full.
    """
    duration = seconds_between("starttime", "endtime")
    return outage_pairs.groupBy("check_name", "period_start").agg(
        count("*").alias("problems"),
        count_if(isnull("endtime")).alias("unpaired"),
        F.sum(duration).alias("down_seconds"),
    )


def pair_with_next_recovery(alerts: DataFrame) -> DataFrame:
    """Pair each problem in classified alerts with the check's next recovery, with no time limit.

    Returns one row per problem: `check_name`, `start_clock` and `end_clock` (null if unpaired).
    An event may have a few duplicates. These are removed with a sorted window, since grouping
    mostly distinct rows would hold a task's entire input in a hash table.
    """
    events = alerts.select(
        "check_name", "clock", (col("kind") != OK).alias("is_problem")
    )
    timeline = build_reverse_timeline("check_name", "is_problem")
    event = struct("clock", "is_problem")
    is_duplicate = lag(event).over(timeline.within_slice()).eqNullSafe(event)
    deduplicated = (
        timeline.cut(events).withColumn("is_copy", is_duplicate).filter("NOT is_copy")
    )
    recovery = {"end_clock": when(~col("is_problem"), col("clock"))}
    return (
        with_running_values(
            deduplicated, replace(timeline, slice=col("_slice")), latest=recovery
        )
        .filter("is_problem")
        .selectExpr("check_name", "clock AS start_clock", "end_clock")
    )


def build_outage_episodes(alerts: DataFrame) -> DataFrame:
    """Group classified alerts into outages, each from its first problem to the next recovery.

    Returns `check_name`, `start_clock`, `end_clock` and `down_seconds` (null while still down),
    and `problems`, which includes reminder alerts. Problems sort first within the same second.
    """
    runs = find_state_runs(
        deduplicate_events(alerts), build_check_timeline("is_ok"), "is_ok", False
    )
    return runs.selectExpr(
        "check_name",
        "clock AS start_clock",
        "until AS end_clock",
        "until - clock AS down_seconds",
        "n_rows AS problems",
    )


def _aggregate_per_second(alerts: DataFrame, *keys: str) -> DataFrame:
    is_ok = col("kind") == OK
    return alerts.groupBy(*keys, "clock").agg(
        F.max(~is_ok).alias("has_problem"),
        F.max(when(is_ok, col("clock"))).alias("ok_clock"),
    )
