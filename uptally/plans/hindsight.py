"""Audits of retroactive pay changes, caused by schemes reading only current issue field values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, struct, when

from uptally.functions import pay
from uptally.functions.times import DAY_MINUTES, floor_div, days_late, ceil_minute_index
from uptally.operators import deadlines, history, issues, tariffs, versions
from uptally.operators.joins import skew_join
from uptally.operators.timeline import Timeline, with_previous, with_running_values
from uptally.periods import Months, Period, TimeLike
from uptally.sources.inputs import Inputs

# An issue has at most one event row per minute, so a slice of this many minutes stays small.
MINUTES_PER_SLICE = 100 * DAY_MINUTES


def priority_change_audit(inputs: Inputs, months: Months) -> DataFrame:
    """Find incidents that were open under a priority other than the one they are now weighted by.

    Returns, per issue, component and month: `open_minutes`, those spent at a different priority
    (`regraded_minutes`), the open minutes weighted by historical (`k_then`) and current (`k_now`)
    priority, and the pay that the change `saved` the owners. Overrides are ignored, and a missing
    priority weight defaults to 0.
    """
    incidents = issues.get_all_issues(inputs).filter(
        issues.is_non_rejected_incident(inputs.rules)
    )
    incident_inputs = inputs.with_tables(
        issues=incidents.withColumnRenamed("issue_id", "id")
    )
    current_priorities = incidents.selectExpr("issue_id", "string(priority) AS present")
    priority_minutes = skew_join(
        _compute_minutes_by_priority(incident_inputs, months),
        current_priorities,
        "issue_id",
    )
    component_amounts = tariffs.with_amounts(
        issues.components(inputs).drop("component"), inputs, "scaled"
    )
    component_minutes = issues.join_components(
        priority_minutes, inputs, component_amounts
    )

    grouped_factors = inputs["sla_factor"].groupBy(
        "component_id", col("priority_id").cast("string")
    )
    for priority_col in ("priority", "present"):
        weights = grouped_factors.agg(F.max("factor")).toDF(
            "component_id", priority_col, f"{priority_col}_weight"
        )
        component_minutes = skew_join(
            component_minutes, weights, ["component_id", priority_col], "left"
        )
    totals = component_minutes.groupBy(
        "issue_id", "component_id", "period_start", "scaled"
    ).agg(
        expr("sum(minutes) AS open_minutes"),
        expr(
            "sum(minutes) FILTER (WHERE priority IS DISTINCT FROM present) AS regraded_minutes"
        ),
        expr("sum(minutes * coalesce(priority_weight, 0)) AS k_then"),
        expr("sum(minutes) * coalesce(max(present_weight), 0) AS k_now"),
    )
    savings = pay.downtime_cost(
        col("k_then") - col("k_now"), col("scaled"), inputs.rules
    )
    return (
        totals.filter("regraded_minutes > 0")
        .withColumn("saved", savings)
        .drop("scaled")
    )


def moved_deadline_audit(inputs: Inputs, start: TimeLike, end: TimeLike) -> DataFrame:
    """Find close events whose reward or fine would differ under the first logged due date.

    `gain` is the amount the assignee gained from the due date changes. `after_close` flags a due
    date edited after the close, and `by_assignee` flags one edited by the assignee.
    """
    edits = inputs["changegroup"].selectExpr(
        "id AS groupid", "issueid AS issue_id", "created AS changed_at", "author"
    )
    changes = skew_join(history.get_field_changes(inputs, "duedate"), edits, "groupid")
    assignees = issues.get_all_issues(inputs).select("issue_id", "assignee")
    due_date = coalesce(_parse_iso_date("oldvalue"), _parse_iso_date("newvalue"))
    due_date_change = when(
        due_date.isNotNull(), struct(*versions.CHANGE_ORDER, due_date.alias("due"))
    )
    change_stats = (
        skew_join(changes, assignees, "issue_id")
        .groupBy("issue_id")
        .agg(
            F.min(due_date_change).due.alias("first_due"),
            count_distinct("groupid").alias("moves"),
            F.max("changed_at").alias("last_move"),
            expr("max(author <=> assignee) AS by_assignee"),
        )
    )
    closes = deadlines.get_priced_closes(inputs, Period.of(start, end))
    first_price = pay.deadline_price(days_late("first_due", "closed"), inputs.rules)
    return (
        skew_join(closes, change_stats.filter("first_due IS NOT NULL"), "issue_id")
        .filter(~col("issue_price").eqNullSafe(first_price))
        .select(
            "pkey",
            "closed",
            "assignee",
            "duedate",
            "first_due",
            "issue_price",
            first_price.alias("first_price"),
            (pay.coalesce_zero("issue_price") - first_price).alias("gain"),
            "moves",
            (col("last_move") > col("closed")).alias("after_close"),
            "by_assignee",
        )
    )


def _compute_minutes_by_priority(inputs: Inputs, months: Months) -> DataFrame:
    """Compute open `minutes` per issue, month and `priority` as of the start of each minute.

    Open span boundaries and priority changes are processed in a single sweep-line pass, which
    avoids a many-to-many join for issues with many of both.
    """
    monthly_spans = history.split_spans_by_month(history.get_open_spans(inputs), months)
    span_boundaries = monthly_spans.selectExpr(
        "issue_id",
        "period_start",
        "stack(2, from_minute, 1, to_minute, -1) AS (minute, opens)",
    )
    effective_minute = when(
        ~col("is_first"), ceil_minute_index("valid_from")
    ).otherwise(0)
    priority_changes = versions.get_version_starts(inputs, "priority").select(
        "issue_id",
        effective_minute.alias("minute"),
        struct("valid_from", "priority").alias("grade"),
    )
    events = (
        span_boundaries.unionByName(priority_changes, allowMissingColumns=True)
        .groupBy("issue_id", "minute")
        .agg(
            F.sum("opens").alias("opens"),
            F.max("period_start").alias("period_start"),
            F.max("grade").alias("grade"),
        )
    )
    timeline = Timeline(
        ["issue_id"], ["minute"], floor_div("minute", MINUTES_PER_SLICE)
    )
    forward_fill_cols = {name: col(name) for name in ("period_start", "grade")}
    running_state = with_running_values(
        events, timeline, totals={"opens": col("opens")}, latest=forward_fill_cols
    )
    return (
        with_previous(running_state, timeline, "minute", "opens", *forward_fill_cols)
        .filter("previous.opens > 0")
        .selectExpr(
            "issue_id",
            "previous.period_start",
            "previous.grade.priority",
            "minute - previous.minute AS minutes",
        )
        .groupBy("issue_id", "period_start", "priority")
        .agg(F.sum("minutes").alias("minutes"))
    )


def _parse_iso_date(col_name: str) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for other formats and invalid dates."""
    return when(
        col(col_name).rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"),
        col(col_name).try_cast("date"),
    )
