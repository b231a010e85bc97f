"""Look up an issue's assignee at a point in time with an as-of join to its reassignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from uptally.operators import history
from uptally.operators.joins import skew_join
from uptally.operators.timeline import with_running_values
from uptally.sources.inputs import Inputs


def with_assignee_as_of(df: DataFrame, inputs: Inputs, time_column: str) -> DataFrame:
    """Add `holder`, the assignee as of `time_column`, or null if the issue was unassigned.

    `df` also needs `issue_id` and the current `assignee`. Rows before the first reassignment use
    its previous assignee; issues that were never reassigned use the current one.
    """
    reassignments = _get_reassignments(inputs)
    events = reassignments.selectExpr(
        "issue_id", f"changed_at AS {time_column}", "struct(taker) AS handover"
    )
    forward_filled = with_running_values(
        df.unionByName(events, allowMissingColumns=True),
        history.build_issue_timeline(isnull("handover"), time=time_column),
        latest={"latest": col("handover")},
    ).filter("handover IS NULL")

    earliest = reassignments.groupBy("issue_id").agg(
        expr("struct(min_by(giver, changed_at) AS giver) AS earliest")
    )
    assignee_as_of = (
        when(isnotnull("latest"), col("latest.taker"))
        .when(isnotnull("earliest"), col("earliest.giver"))
        .otherwise(col("assignee"))
    )
    return skew_join(forward_filled, earliest, "issue_id", "left").select(
        *df.columns, assignee_as_of.alias("holder")
    )


def _get_reassignments(inputs: Inputs) -> DataFrame:
    """Return the first old assignee (`giver`) and last new one (`taker`) per issue and time."""
    per_edit = (
        history.get_field_changes(inputs, "assignee")
        .groupBy("groupid")
        .agg(
            expr("min((newvalue, oldvalue)).oldvalue AS giver"),
            expr("max(newvalue) AS taker"),
        )
    )
    return (
        history.join_edit_headers(per_edit, inputs)
        .groupBy("issue_id", "changed_at")
        .agg(
            expr("min_by(giver, groupid) AS giver"),
            expr("max_by(taker, groupid) AS taker"),
        )
    )
