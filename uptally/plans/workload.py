"""Workload metrics from the status history: backlog, dwell times, rework and repair times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from uptally.functions.times import (
    date_literal,
    date_to_minute_index,
    cast_to_date,
    to_timestamp_ntz,
    minutes_between,
    month_of,
)
from uptally.operators import history, issues
from uptally.operators.joins import skew_join
from uptally.operators.ranking import compute_value_ranks
from uptally.operators.timeline import with_previous
from uptally.periods import Months
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

# The rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY of the group size.
PERCENTILE_ACCURACY = 2000


def merged_component_downtime(inputs: Inputs, months: Months) -> DataFrame:
    """Compute monthly downtime and peak concurrent incidents per component, merging overlaps.

    Spans are converted to +1/-1 deltas and pre-aggregated per minute, so the window processes at
    most 44,641 rows per component-month regardless of the number of incidents.
    """
    incidents = issues.get_all_issues(inputs).filter(
        issues.is_non_rejected_incident(inputs.rules)
    )
    spans = _get_component_spans(inputs, incidents.select("issue_id"))
    group_keys = ["component_id", "period_start", "period_end"]
    minute_window = Window.partitionBy(*group_keys).orderBy("minute")
    open_counts = (
        history.split_spans_by_month(spans, months)
        .selectExpr(
            *group_keys, "stack(2, from_minute, 1, to_minute, -1) AS (minute, step)"
        )
        .groupBy(*group_keys, "minute")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "open": F.sum("step").over(minute_window),
                "length": lead("minute").over(minute_window) - col("minute"),
            }
        )
    )
    minutes_in_month = date_to_minute_index("period_end") - date_to_minute_index(
        "period_start"
    )
    return (
        open_counts.filter("open > 0")
        .groupBy(*group_keys)
        .agg(
            F.sum("length").alias("down_minutes"),
            F.sum(col("length") * col("open")).alias("summed_minutes"),
            F.max("open").alias("peak_open"),
        )
        .withColumn("availability", 1 - col("down_minutes") / minutes_in_month)
        .drop("period_end")
    )


def open_backlog_daily(inputs: Inputs, months: Months) -> DataFrame:
    """Compute each component's open issue count and oldest open timestamp at every midnight.

    To avoid exploding spans into days, daily deltas are accumulated in reverse date order. In that
    order, the running minimum of `opened` belongs to a span that is still open.
    """
    flagged_issues = issues.get_all_issues(inputs).select(
        "issue_id",
        when(issues.is_incident(inputs.rules), 1).otherwise(0).alias("incident"),
    )
    date_bounds = {
        "first_day": greatest(_next_midnight("opened"), date_literal(months.start)),
        "stop_day": least(_next_midnight("closed"), date_literal(months.end)),
    }
    daily_deltas = (
        _get_component_spans(inputs, flagged_issues)
        .withColumns(date_bounds)
        .filter("first_day < stop_day")
        .selectExpr("*", "stack(2, stop_day, 1, first_day, -1) AS (day, step)")
        .groupBy("component_id", "day")
        .agg(
            expr("sum(step) AS issues"),
            expr("sum(step * incident) AS incidents"),
            expr("min(opened) AS opened"),
        )
    )
    # After aggregation, each component has at most one row per day.
    reverse_window = Window.partitionBy("component_id").orderBy(desc("day"))
    backlog_intervals = daily_deltas.select(
        "component_id",
        lead("day").over(reverse_window).alias("first_day"),
        date_sub("day", 1).alias("last_day"),
        F.sum("issues").over(reverse_window).alias("open_issues"),
        F.sum("incidents").over(reverse_window).alias("open_incidents"),
        F.min("opened").over(reverse_window).alias("oldest_opened"),
    )
    return backlog_intervals.filter("open_issues > 0").select(
        "component_id",
        explode(sequence("first_day", "last_day")).alias("snapshot_date"),
        "open_issues",
        "open_incidents",
        "oldest_opened",
    )


def status_dwell_times(inputs: Inputs) -> DataFrame:
    """Compute dwell time statistics per issue type and status transition.

    The median is exact. It is derived from a histogram of durations, so no task has to hold all
    the individual values.
    """
    status_items = history.get_field_changes(inputs, "status").filter(
        "newvalue IS NOT NULL"
    )
    changes = history.join_edit_headers(
        status_items.select("groupid", "newvalue").distinct(), inputs
    )
    timeline = history.build_edit_timeline("newvalue")
    transitions = with_previous(changes, timeline, "changed_at", "newvalue").filter(
        "previous IS NOT NULL"
    )
    issue_types = issues.get_all_issues(inputs).select("issue_id", "issuetype")
    dwell_times = skew_join(transitions, issue_types, "issue_id").select(
        expr(
            "struct(issuetype, previous.newvalue AS status, newvalue AS next_status) AS move"
        ),
        minutes_between("previous.changed_at", "changed_at").alias("minutes"),
    )

    histogram = materialize(
        compute_value_ranks(dwell_times, ["move"], "minutes"), "stay-lengths"
    )
    totals = histogram.groupBy("move").agg(
        expr("sum(n) AS stays"),
        expr("sum(n * minutes) AS total_minutes"),
        expr("max(minutes) AS max_minutes"),
    )
    median_bins = skew_join(histogram, totals, "move").filter(
        "2 * below <= stays AND stays <= 2 * (below + n)"
    )
    medians = median_bins.groupBy(*totals.columns).agg(
        avg("minutes").alias("median_minutes")
    )
    return medians.select(
        "move.*", "stays", "total_minutes", "max_minutes", "median_minutes"
    )


def reopen_rates(inputs: Inputs, within_hours: int = 168) -> DataFrame:
    """Compute each assignee's reopen rate within `within_hours` to detect early closes for pay."""
    # A close at the start of an issue's history is not a transition, so it does not count.
    closed_runs = history.get_status_runs(inputs, closed=True).filter("NOT is_first")
    is_reopened = col("until") <= col("changed_at") + _interval(
        timedelta(hours=within_hours)
    )
    per_issue = closed_runs.groupBy("issue_id").agg(
        count("*").alias("closes"), count_if(is_reopened).alias("reopened")
    )
    return (
        per_issue.join(issues.get_all_issues(inputs), "issue_id")
        .groupBy("assignee")
        .agg(
            F.sum("closes").alias("closes"),
            count("*").alias("closed_issues"),
            F.sum("reopened").alias("reopened"),
        )
        .withColumn("reopen_rate", col("reopened") / col("closes"))
    )


def change_failure_rate(inputs: Inputs) -> DataFrame:
    """Compute the share of changes followed within 24 hours by an incident on the same component.

    To avoid a range join, each day's changes share a window partition with the incidents of that
    day and the next. Each event is compared only with the nearest event of the other type.
    """
    day_window = Window.partitionBy("component_id", "day")
    preceding_window = day_window.orderBy("moment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = day_window.orderBy(desc("moment")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    event_time = col("moment")
    max_lag = _interval(timedelta(days=1))
    last_change = F.max(when(col("changes") > 0, event_time)).over(preceding_window)
    next_incident = F.min(when(col("incidents") > 0, event_time)).over(following_window)

    attributed_events = (
        _count_changes_and_incidents(inputs)
        .selectExpr(
            "component_id",
            "moment",
            "incidents",
            "stack(2, date(moment), changes, date(moment) - 1, 0L) AS (day, changes)",
        )
        .filter("changes + incidents > 0")
        .withColumns(
            {
                "failed": when(
                    next_incident <= event_time + max_lag, col("changes")
                ).otherwise(0),
                "following": when(
                    event_time <= last_change + max_lag, col("incidents")
                ).otherwise(0),
            }
        )
    )
    # Deduplicate incidents that follow changes on two different days of the same month.
    deduplicated = attributed_events.groupBy(
        "component_id", month_of("day").alias("period_start"), "moment"
    ).agg(*(F.max(name).alias(name) for name in ("changes", "failed", "following")))
    return (
        deduplicated.groupBy("component_id", "period_start")
        .agg(
            F.sum("changes").alias("n_changes"),
            F.sum("failed").alias("failed"),
            F.sum("following").alias("incidents"),
        )
        .filter("n_changes > 0")
        .withColumn("failure_rate", try_divide("failed", "n_changes"))
    )


def approx_repair_percentiles(inputs: Inputs) -> DataFrame:
    """Estimate p50, p90 and p99 incident open durations per priority and closing month."""
    incidents = issues.get_all_issues(inputs).filter(issues.is_incident(inputs.rules))
    spans = history.get_open_spans(inputs).filter("closed IS NOT NULL")
    repair_minutes = minutes_between("opened", "closed").cast("double")
    return (
        skew_join(spans, incidents.select("issue_id", "priority"), "issue_id")
        .groupBy("priority", month_of("closed").alias("period_start"))
        .agg(
            count("*").alias("spans"),
            percentile_approx(
                repair_minutes, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
            ).alias("p"),
        )
        .selectExpr(
            "priority", "period_start", "spans", "p[0] p50", "p[1] p90", "p[2] p99"
        )
    )


def _get_component_spans(inputs: Inputs, selected_issues: DataFrame) -> DataFrame:
    """Return the open spans of the selected issues, with one row per span and component."""
    spans = history.get_open_spans(inputs)
    return skew_join(spans, issues.join_components(selected_issues, inputs), "issue_id")


def _count_changes_and_incidents(inputs: Inputs) -> DataFrame:
    """Count the `changes` first closed and the `incidents` created per component and `moment`."""
    rules = inputs.rules
    valid_issues = issues.get_all_issues(inputs).filter(issues.is_not_rejected(rules))
    changes = valid_issues.filter(issues.is_change(rules)).join(
        history.get_first_closes(inputs), "issue_id"
    )
    events = changes.selectExpr(
        "issue_id", "first_close AS moment", "true AS is_change"
    ).union(
        valid_issues.filter(issues.is_incident(rules)).selectExpr(
            "issue_id", "created", "false"
        )
    )
    return (
        issues.join_components(events, inputs)
        .groupBy("component_id", "moment")
        .agg(
            expr("count_if(is_change) AS changes"),
            expr("count_if(!is_change) AS incidents"),
        )
    )


def _next_midnight(timestamp_col: str) -> Column:
    """Return the date of the first midnight at or after the timestamp."""
    day = cast_to_date(timestamp_col)
    return when(to_timestamp_ntz(day) == col(timestamp_col), day).otherwise(
        date_add(day, 1)
    )


def _interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")
