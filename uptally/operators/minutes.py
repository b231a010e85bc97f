"""Compute minutes in work, the basis of all pay derived from the issue tracker.

For each issue and period, the minutes are the sum of the close times minus the sum of the open
times within the period, with both bounds inclusive. In detail:

* An issue is active from the period of its first open through the period of its last close. If
  either is missing, the range is unbounded on that side.
* A step that repeats the previous state is ignored (see `is_repeated_step`).
* Trailing opens are closed at the period end. If the issue's first step ever is a close, it is
  treated as open from the period start. A missing close or open defaults to the period end or
  start respectively, so an issue with no steps in the period is charged for the whole period.

The two sums can have different numbers of terms, for example when an issue is carried over into
a month, closed and reopened. The result is then off by decades. Pay has always been calculated
this way, so these rows are left unchanged and flagged `unbalanced`. Use `history.get_open_spans`
for the actual open time.

All periods are computed in one query plan. History outside them is aggregated to one row per
issue and never sorted. Steps within them are pre-aggregated by issue and hour before being
partitioned by issue, so an issue has at most two rows per hour regardless of its edit count.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lag,
    size,
    struct,
    when,
)

from uptally.functions.times import (
    cast_to_date,
    hour_index,
    to_timestamp_ntz,
    minute_index,
)
from uptally.operators.calendars import join_overlapping_periods
from uptally.operators.history import (
    is_repeated_step,
    count_steps_by_timestamp,
    step_time,
)
from uptally.periods import Period, bounds


def compute_minutes_in_work(
    issues: DataFrame, edits: DataFrame, periods: Iterable[Period]
) -> DataFrame:
    """Return minutes in work for each issue and each period in which it is active.

    `issues` must have one row per `issue_id`, and its columns are preserved. `edits` is the output
    of `get_step_edits`. Adds `period_start`, `period_end`, `in_work_minutes`, `unbalanced`, the
    `last_close` counted in the period, the issue's overall `first_close`, and the number of
    synthetic steps added at the period boundaries (`opens_at_start`, `closes_at_end`).
    """
    periods = list(periods)
    boundaries = bounds(periods)
    start = to_timestamp_ntz(min(boundaries, default=date.max))
    end = to_timestamp_ntz(max(boundaries, default=date.min))
    active_issues = issues.join(
        _compute_lifetimes(edits, start), "issue_id", "left"
    ).filter(_is_active_in_period(start, end))
    segments = _aggregate_hourly_segments(
        edits.filter(col("changed_at").between(start, end)), boundaries
    )
    linked_segments = _link_segments(active_issues.join(segments, "issue_id", "left"))
    return _aggregate_period_minutes(
        _assign_active_periods(linked_segments, periods), issues.columns
    )


def _compute_lifetimes(edits: DataFrame, start: Column) -> DataFrame:
    """Return each issue's active range, first close, and last open and close before `start`."""
    is_before_start = col("changed_at") < start
    return edits.groupBy("issue_id").agg(
        F.min(step_time("opens")).alias("live_from"),
        F.max(step_time("closes")).alias("live_until"),
        F.min(step_time("closes")).alias("first_close"),
        F.max(when(is_before_start, step_time("opens"))).alias("earlier_open"),
        F.max(when(is_before_start, step_time("closes"))).alias("earlier_close"),
    )


def _is_active_in_period(start: Column, end: Column) -> Column:
    opened_before_end = isnull("live_from") | (col("live_from") < end)
    return opened_before_end & (isnull("live_until") | (col("live_until") >= start))


def _aggregate_hourly_segments(
    edits: DataFrame, boundaries: list[datetime]
) -> DataFrame:
    """Aggregate each issue and hour into two segments: the first timestamp (`leads`) and the rest.

    Only the first timestamp depends on earlier hours or can fall on a period boundary. To preserve
    this invariant, an hour is split in two when one of the period `boundaries` falls inside it.
    """
    opens = col("opens")
    closes = col("closes")
    changed_at = col("changed_at")
    hour = hour_index(changed_at)
    if mid_hour_bounds := [
        to_timestamp_ntz(bound)
        for bound in boundaries
        if bound.minute or bound.second or bound.microsecond
    ]:
        hour += size(
            F.filter(array(*mid_hour_bounds), lambda bound: bound <= changed_at)
        )
    hour_window = Window.partitionBy("issue_id", "hour").orderBy("changed_at")
    step_counts = (
        count_steps_by_timestamp(edits)
        .withColumn("hour", hour)
        .withColumn("previous", lag(struct(opens, closes)).over(hour_window))
        .withColumns(
            {
                "leads": isnull("previous"),
                "kept": ~is_repeated_step(opens, closes, col("previous")),
                "minute": minute_index(changed_at),
            }
        )
    )
    return step_counts.groupBy("issue_id", "hour", "leads").agg(
        expr("max(changed_at) AS changed_at"),
        expr("max_by(opens, changed_at) AS opens"),
        expr("max_by(closes, changed_at) AS closes"),
        expr("sum(opens * minute) FILTER (WHERE kept AND opens > 0) AS open_minutes"),
        expr(
            "sum(closes * minute) FILTER (WHERE kept AND closes > 0) AS close_minutes"
        ),
        expr("max(changed_at) FILTER (WHERE kept AND closes > 0) AS kept_close"),
        expr("max_by(opens, changed_at) FILTER (WHERE kept) AS left_open"),
    )


def _link_segments(segments: DataFrame) -> DataFrame:
    """Compare each hour's first step with the previous step, which may precede all periods."""
    opens, closes = col("opens"), col("closes")
    # Safe to partition by issue: pre-aggregation leaves at most two rows per issue and hour.
    issue_window = Window.partitionBy("issue_id").orderBy("changed_at")
    prior_step_time = greatest("earlier_open", "earlier_close")
    prior_step = struct(
        prior_step_time.eqNullSafe(col("earlier_open")).cast("long").alias("opens"),
        prior_step_time.eqNullSafe(col("earlier_close")).cast("long").alias("closes"),
    )
    previous = coalesce("previous", when(prior_step_time.isNotNull(), prior_step))
    lagged = segments.withColumn(
        "previous", lag(struct(opens, closes)).over(issue_window)
    )
    return lagged.withColumns(
        {
            "is_first": isnull("previous"),
            "begins_closed": previous.isNull() & (opens == 0) & (closes == 1),
            "kept": ~(col("leads") & is_repeated_step(opens, closes, previous)),
        }
    )


def _assign_active_periods(segments: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Join segments to periods. An issue's first row also covers active periods with no steps."""
    first_day = cast_to_date(expr("if(is_first, live_from, changed_at)"))
    last_day = cast_to_date(expr("if(is_first, live_until, changed_at)"))
    start = to_timestamp_ntz("period_start")
    end = to_timestamp_ntz("period_end")
    return (
        join_overlapping_periods(segments, periods, first_day, last_day)
        .filter(_is_active_in_period(start, end))
        .withColumn("counted", col("kept") & col("changed_at").between(start, end))
    )


def _aggregate_period_minutes(segments: DataFrame, issue_cols: list[str]) -> DataFrame:
    """Sum segments by issue and period, adding synthetic opens and closes at period boundaries."""
    keys = [*issue_cols, "period_start", "period_end"]
    period_totals = segments.groupBy(*keys).agg(
        expr("min(first_close) AS first_close"),
        expr("sum(open_minutes) FILTER (WHERE counted) AS open_minutes"),
        expr("sum(close_minutes) FILTER (WHERE counted) AS close_minutes"),
        expr("max(kept_close) FILTER (WHERE counted) AS kept_close"),
        expr("max(begins_closed) FILTER (WHERE counted) AS begins_closed"),
        expr(
            "max_by(left_open, changed_at) FILTER (WHERE counted AND left_open IS NOT NULL)"
        ).alias("left_open"),
    )
    start = minute_index(to_timestamp_ntz("period_start"))
    end = minute_index(to_timestamp_ntz("period_end"))
    opens_at_start = expr("if(begins_closed OR open_minutes IS NULL, 1, 0)")
    closes_at_end = expr(
        "if(left_open > 0, left_open, if(close_minutes IS NULL, 1, 0))"
    )
    net_minutes = expr("coalesce(close_minutes, 0) - coalesce(open_minutes, 0)")
    last_close = when(col("left_open") > 0, to_timestamp_ntz("period_end"))
    return period_totals.select(
        *keys,
        "first_close",
        opens_at_start.alias("opens_at_start"),
        closes_at_end.alias("closes_at_end"),
        (net_minutes + closes_at_end * end - opens_at_start * start).alias(
            "in_work_minutes"
        ),
        coalesce(last_close, "kept_close").alias("last_close"),
    ).withColumn("unbalanced", ~col("in_work_minutes").between(0, end - start))
