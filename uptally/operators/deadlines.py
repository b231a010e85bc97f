"""Deadline pay scheme: a reward for each close by the due date, a penalty for each late one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from uptally.functions.pay import deadline_price
from uptally.functions.times import days_late, to_timestamp_ntz
from uptally.operators import issues
from uptally.operators.joins import skew_join
from uptally.periods import Months, Period
from uptally.sources.inputs import Inputs


def get_deadline_issues(inputs: Inputs) -> DataFrame:
    """Return the main project's resolved incidents and changes with an assignee and any link."""
    rules = inputs.rules
    resolved = issues.get_all_issues(inputs).filter(
        (col("project") == rules.main_project)
        & (issues.is_incident(rules) | issues.is_change(rules))
        & (col("resolution") == rules.done_resolution)
        & isnotnull("assignee")
        & ~col("pkey").isin(*rules.deadline_exempt)
    )
    typed = issues.with_label(resolved, inputs, "issuetype", "issue_type", "inner")
    labelled = issues.with_label(typed, inputs, "issuestatus", "status", "inner")
    linked_ids = (
        inputs["nodeassociation"].selectExpr("source_node_id AS issue_id").distinct()
    )
    return labelled.join(linked_ids, "issue_id", "left_semi")


def get_priced_closes(
    inputs: Inputs, period: Period | Months | None = None
) -> DataFrame:
    """Return one row per deadline issue and `closed` time, with `days_late` and `issue_price`."""
    return price_closes(closes(inputs, period), inputs)


def closes(inputs: Inputs, period: Period | Months | None = None) -> DataFrame:
    """Return the distinct pairs of `issue_id` and `closed` timestamp.

    Any field set to the closed status code counts as a close, as it always has in this scheme.
    `period` filters the closes, with both bounds inclusive.
    """
    closing_edit_ids = (
        inputs["changeitem"]
        .filter(col("newvalue") == str(inputs.rules.closed_status))
        .selectExpr("groupid AS id")
        .distinct()
    )
    edits = inputs["changegroup"]
    if period is not None:
        edits = edits.filter(
            col("created").between(
                to_timestamp_ntz(period.start), to_timestamp_ntz(period.end)
            )
        )
    return (
        edits.join(closing_edit_ids, "id", "left_semi")
        .selectExpr("issueid AS issue_id", "created AS closed")
        .distinct()
    )


def price_closes(close_events: DataFrame, inputs: Inputs) -> DataFrame:
    """Inner-join the output of `closes` to deadline issues, adding `days_late` and `issue_price`."""
    return (
        skew_join(close_events, get_deadline_issues(inputs), "issue_id")
        .withColumn("days_late", days_late("duedate", "closed"))
        .withColumn("issue_price", deadline_price(col("days_late"), inputs.rules))
    )


def aggregate_deadline_pay(priced_closes: DataFrame) -> DataFrame:
    """Count `on_time`, `late` and `undated` closes and sum `pay` per assignee and period."""
    return priced_closes.groupBy("assignee", "period_start").agg(
        expr("count_if(days_late <= 0) AS on_time"),
        expr("count_if(days_late > 0) AS late"),
        expr("count_if(days_late IS NULL) AS undated"),
        expr("coalesce(sum(issue_price), 0) AS pay"),
    )
