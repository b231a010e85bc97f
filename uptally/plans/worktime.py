"""Issue work time: minutes counted for pay, actual open minutes, and their discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from uptally.functions.pay import coalesce_zero
from uptally.functions.times import to_timestamp_ntz, minute_index, minutes_between
from uptally.operators import history
from uptally.operators.calendars import join_containing_periods
from uptally.operators.issues import get_all_issues
from uptally.operators.joins import repeat_rows, skew_join
from uptally.operators.minutes import compute_minutes_in_work
from uptally.operators.timeline import with_running_values
from uptally.periods import Months
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize


def issue_month_minutes(inputs: Inputs, months: Months) -> DataFrame:
    """Compute the minutes counted for pay per issue and month, as defined in `operators.minutes`."""
    issue_minutes = compute_minutes_in_work(
        _get_issue_ids(inputs), history.get_step_edits(inputs), months
    )
    return issue_minutes.select(
        "issue_id", "period_start", "in_work_minutes", "last_close", "unbalanced"
    )


def status_steps(inputs: Inputs) -> DataFrame:
    """Return each issue's open and close steps, with `kept` set to false for duplicates.

    `numb` is the issue's running step count, so steps with the same timestamp share a number.
    """
    step_counts = _filter_existing_issues(
        history.count_steps_by_timestamp(history.get_step_edits(inputs)), inputs
    )
    running_totals = {"numb": col("opens") + col("closes")}
    numbered = with_running_values(
        step_counts, history.build_issue_timeline(), totals=running_totals
    )
    steps = repeat_rows(history.split_steps_by_state(numbered, inputs.rules), "steps")
    return steps.selectExpr("issue_id", "changed_at AS ddate", "state", "numb", "kept")


def counted_steps(inputs: Inputs, months: Months) -> DataFrame:
    """Return the steps whose `signed_minutes` sum to each issue's monthly minutes.

    Use this as an audit trail for disputed minutes. `origin` is 'logged' for recorded steps, and
    'period_start' or 'period_end' for synthetic steps added at period boundaries.
    """
    rules = inputs.rules
    edits = history.get_step_edits(inputs)
    issue_minutes = materialize(
        compute_minutes_in_work(_get_issue_ids(inputs), edits, months), "issue-minutes"
    )
    key_cols = ["issue_id", "period_start"]

    deduplicated_steps = history.split_steps_by_state(
        history.count_steps_by_timestamp(edits), rules
    ).filter("kept")
    logged_steps = skew_join(
        join_containing_periods(deduplicated_steps, months, col("changed_at")),
        issue_minutes.select(*key_cols),
        key_cols,
        "left_semi",
    ).selectExpr(
        *key_cols, "'logged' AS origin", "changed_at AS ddate", "state", "steps"
    )

    def build_boundary_steps(
        boundary_col: str, state: int, count_col: str
    ) -> DataFrame:
        boundary_rows = issue_minutes.filter(col(count_col) > 0)
        return boundary_rows.select(
            *key_cols,
            lit(boundary_col),
            to_timestamp_ntz(boundary_col),
            lit(state),
            count_col,
        )

    sign = when(col("state") == rules.open_status, -1).otherwise(1)
    return (
        logged_steps.union(
            build_boundary_steps("period_start", rules.open_status, "opens_at_start")
        )
        .union(build_boundary_steps("period_end", rules.closed_status, "closes_at_end"))
        .withColumn("signed_minutes", sign * col("steps") * minute_index("ddate"))
    )


def issue_lifecycle(inputs: Inputs) -> DataFrame:
    """Return each issue's first open and first and last close, which determine its pay periods."""
    opened_at = history.step_time("opens")
    closed_at = history.step_time("closes")
    bounds = (
        history.get_step_edits(inputs)
        .groupBy("issue_id")
        .agg(
            F.sum("opens").alias("opens"),
            F.sum("closes").alias("closes"),
            F.min(opened_at).alias("first_open"),
            F.max(opened_at).alias("last_open"),
            F.min(closed_at).alias("first_close"),
            F.max(closed_at).alias("last_close"),
        )
    )
    lifecycle_state = (
        when(isnull("opens"), "empty")
        .when(isnull("first_open"), "never_opened")
        .when(isnull("last_close"), "never_closed")
        .when(col("last_open") > col("last_close"), "open_again")
        .otherwise("closed")
    )
    return (
        _get_issue_ids(inputs)
        .join(bounds, "issue_id", "left")
        .select(
            "issue_id",
            coalesce_zero("opens").alias("opens"),
            coalesce_zero("closes").alias("closes"),
            "first_open",
            "first_close",
            "last_close",
            lifecycle_state.alias("history"),
        )
    )


def work_intervals(inputs: Inputs) -> DataFrame:
    """Return the numbered spans during which each issue was actually open."""
    return _filter_existing_issues(
        history.get_open_spans(inputs, numbered=True), inputs
    ).select(
        "issue_id",
        col("number").alias("span_no"),
        "opened",
        "closed",
        minutes_between("opened", "closed").alias("span_minutes"),
    )


def true_minutes_in_work(inputs: Inputs, months: Months) -> DataFrame:
    """Compute the actual open minutes and span count per issue and month."""
    monthly_spans = history.split_spans_by_month(history.get_open_spans(inputs), months)
    issue_minutes = monthly_spans.groupBy("issue_id", "period_start").agg(
        expr("sum(to_minute - from_minute) AS true_minutes"), count("*").alias("spans")
    )
    return issue_minutes.join(_get_issue_ids(inputs), "issue_id", "left_semi")


def in_work_discrepancies(inputs: Inputs, months: Months) -> DataFrame:
    """Return the issue-months where minutes counted for pay differ from actual open minutes.

    `cause` is 'missed' if the pay calculation skips the month, 'unbalanced' if opens and closes do
    not match, 'phantom' if the issue was not open at all, and 'miscounted' otherwise.
    """
    joined = issue_month_minutes(inputs, months).join(
        true_minutes_in_work(inputs, months), ["issue_id", "period_start"], "full"
    )
    cause = (
        when(isnull("in_work_minutes"), "missed")
        .when(col("unbalanced"), "unbalanced")
        .when(isnull("true_minutes"), "phantom")
        .otherwise("miscounted")
    )
    return joined.select(
        "issue_id",
        "period_start",
        coalesce_zero("in_work_minutes").alias("charged_minutes"),
        coalesce_zero("true_minutes").alias("true_minutes"),
        cause.alias("cause"),
    ).filter("charged_minutes != true_minutes")


def _get_issue_ids(inputs: Inputs) -> DataFrame:
    return get_all_issues(inputs).select("issue_id")


def _filter_existing_issues(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Drop orphaned history rows that belong to deleted issues."""
    return skew_join(df, _get_issue_ids(inputs), "issue_id", "left_semi")
