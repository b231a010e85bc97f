"""Issue history: field changes, open and close transitions, and open spans.

A *step* is a status transition to open or closed. Other statuses do not end an open span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from uptally.functions.times import (
    date_to_minute_index,
    cast_to_date,
    hour_index,
    minute_index,
)
from uptally.operators.calendars import join_overlapping_periods
from uptally.operators.joins import skew_join
from uptally.operators.timeline import (
    Timeline,
    find_state_runs,
    with_previous,
    with_running_values,
)
from uptally.periods import Months
from uptally.rules import Rules
from uptally.sources.inputs import Inputs


def build_issue_timeline(
    *tie_breakers: Column | str, time: str = "changed_at"
) -> Timeline:
    """Build a timeline of each issue's distinct timestamps, sliced by hour."""
    return Timeline(["issue_id"], [time, *tie_breakers], hour_index(time))


def build_edit_timeline(*tie_breakers: str) -> Timeline:
    """Build a timeline of each issue's edits, ordered by timestamp and id.

    Any number of edits can share a timestamp, so they are partitioned into ranges of equal size.
    """
    return Timeline(["issue_id"], ["changed_at", "groupid", *tie_breakers])


def get_edit_headers(inputs: Inputs) -> DataFrame:
    """Return each edit's `groupid`, `issue_id` and timestamp (`changed_at`)."""
    edits = inputs["changegroup"]
    return edits.selectExpr(
        "id AS groupid", "issueid AS issue_id", "created AS changed_at"
    )


def join_edit_headers(items: DataFrame, inputs: Inputs) -> DataFrame:
    """Join change items to `get_edit_headers`, dropping unmatched items."""
    return skew_join(items, get_edit_headers(inputs), "groupid")


def get_field_changes(inputs: Inputs, *fields: str) -> DataFrame:
    """Return the change items whose field name exactly matches one of `fields`."""
    return inputs["changeitem"].filter(col("field").isin(*fields))


def get_step_edits(inputs: Inputs) -> DataFrame:
    """Return `groupid`, `issue_id`, `changed_at`, `opens` and `closes` for each edit with steps."""
    if inputs.steps is not None:
        return inputs.steps
    open_code = str(inputs.rules.open_status)
    closed_code = str(inputs.rules.closed_status)
    new_value = col("newvalue")
    counts = (
        get_field_changes(inputs, "status")
        .filter(new_value.isin(open_code, closed_code))
        .groupBy("groupid")
        .agg(
            count_if(new_value == open_code).alias("opens"),
            count_if(new_value == closed_code).alias("closes"),
        )
    )
    # Both sides have one row per edit, so this join can reuse the aggregation's shuffle.
    return counts.join(get_edit_headers(inputs), "groupid")


def count_steps_by_timestamp(edits: DataFrame) -> DataFrame:
    """Count steps per issue and timestamp, collapsing duplicates and ties into one row."""
    return edits.groupBy("issue_id", "changed_at").agg(
        F.sum("opens").alias("opens"), F.sum("closes").alias("closes")
    )


def is_repeated_step(opens: Column, closes: Column, previous: Column) -> Column:
    """Return whether a timestamp has a single step that repeats a state of the previous timestamp.

    Steps that share a timestamp cannot be ordered, so none of them counts as a repeat.
    """
    previous_count = when(opens == 1, previous["opens"]).otherwise(previous["closes"])
    return (opens + closes == 1) & (coalesce(previous_count, lit(0)) > 0)


def split_steps_by_state(step_counts: DataFrame, rules: Rules) -> DataFrame:
    """Unpivot step counts into `state` and `steps`, with `kept` set to false for repeats."""
    opens, closes = col("opens"), col("closes")
    per_state = create_map(
        lit(rules.open_status), opens, lit(rules.closed_status), closes
    )
    return (
        with_previous(step_counts, build_issue_timeline(), "opens", "closes")
        .withColumn("kept", ~is_repeated_step(opens, closes, col("previous")))
        .select("*", explode(per_state).alias("state", "steps"))
        .filter("steps > 0")
        .drop("opens", "closes", "previous")
    )


def step_time(count_column: str) -> Column:
    """Return an edit's timestamp if `count_column` ('opens' or 'closes') is positive, else null."""
    return expr(f"if({count_column} > 0, changed_at, NULL)")


def get_first_closes(inputs: Inputs) -> DataFrame:
    """Return `issue_id` and `first_close` for every issue that was ever closed."""
    closes = get_step_edits(inputs).filter("closes > 0")
    return closes.groupBy("issue_id").agg(F.min("changed_at").alias("first_close"))


def get_status_runs(inputs: Inputs, closed: bool, numbered: bool = False) -> DataFrame:
    """Return each issue's closed runs if `closed`, else its open runs (see `find_state_runs`).

    Steps are ordered by timestamp and edit; within an edit, opens sort first. If `numbered`, each
    issue's runs get a 1-based `number`.
    """
    states = array(when(col("opens") > 0, False), when(col("closes") > 0, True))
    steps = get_step_edits(inputs).withColumn("is_close", explode(states))
    step_timeline = build_edit_timeline("is_close")
    runs = find_state_runs(
        steps.filter("is_close IS NOT NULL"), step_timeline, "is_close", closed
    )
    return (
        with_running_values(runs, build_edit_timeline(), totals={"number": lit(1)})
        if numbered
        else runs
    )


def get_open_spans(inputs: Inputs, numbered: bool = False) -> DataFrame:
    """Return the spans when issues were open: `issue_id`, `opened` and `closed` (null if open)."""
    spans = get_status_runs(inputs, closed=False, numbered=numbered)
    return spans.withColumnsRenamed({"changed_at": "opened", "until": "closed"})


def split_spans_by_month(spans: DataFrame, months: Months) -> DataFrame:
    """Split spans at month boundaries into half-open intervals [`from_minute`, `to_minute`)."""
    return (
        join_overlapping_periods(
            spans, months, cast_to_date("opened"), cast_to_date("closed")
        )
        .withColumns(
            {
                "from_minute": greatest(
                    minute_index("opened"), date_to_minute_index("period_start")
                ),
                "to_minute": least(
                    minute_index("closed"), date_to_minute_index("period_end")
                ),
            }
        )
        .filter("from_minute < to_minute")
    )
