"""Reports that show engineers how their pay was calculated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from uptally.functions import pay
from uptally.operators import deadlines, downtime, issues, outages, tariffs
from uptally.operators.calendars import join_containing_periods
from uptally.operators.history import get_step_edits
from uptally.operators.keys import check_keys_in_background
from uptally.operators.minutes import compute_minutes_in_work
from uptally.periods import (
    DateLike,
    Months,
    Period,
    TimeLike,
    bounds,
    resolve_report_period,
)
from uptally.sources.inputs import Inputs

LOOKUP_KEY_RULES = ("responsible", "override", "tariff", "component_name")


def incident_report(
    inputs: Inputs,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    component: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Report each incident in a period with its downtime and its component's availability and pay.

    `start` and `end` may include a time of day; the period defaults to the month before `as_of`.
    If no `component` name is given, all are reported. Components without incidents have no rows.
    """
    period = resolve_report_period(start, end, as_of)
    with check_keys_in_background(inputs, *LOOKUP_KEY_RULES):
        return incident_rows(inputs, [period], component).drop("period_end")


def incident_rows(
    inputs: Inputs, periods: Sequence[Period], component: str | None = None
) -> DataFrame:
    """Build `incident_report` rows for any number of periods, including `period_end`."""
    components = issues.components(inputs, component)
    component_tariffs = tariffs.with_amounts(components, inputs, "scaled", "guaranteed")
    filtered_inputs = issues.restrict_to_component(inputs, component)
    incidents = downtime.compute_incident_downtime(
        filtered_inputs, periods, component_tariffs
    )
    component_pay = pay.availability_pay(col("q"), col("scaled"), col("guaranteed"))
    incidents_with_pay = downtime.with_availability(incidents, inputs.rules).withColumn(
        "money", component_pay
    )
    is_chargeable = issues.is_chargeable(inputs.rules)
    return _build_issue_report(
        incidents_with_pay,
        filtered_inputs,
        is_chargeable,
        "ti",
        "k",
        "q",
        "money",
        "period_end",
    )


def piece_rate_report(
    inputs: Inputs,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    component: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Report the price of each resolved incident and change in a period.

    A change earns its full price. An incident's price decreases as its component's availability
    nears the target, and is negative below it. Takes the same arguments as `incident_report`.
    """
    period = resolve_report_period(start, end, as_of)
    with check_keys_in_background(inputs, *LOOKUP_KEY_RULES):
        return piece_rate_rows(inputs, [period], component).drop("period_end")


def piece_rate_rows(
    inputs: Inputs, periods: Sequence[Period], component: str | None = None
) -> DataFrame:
    """Build `piece_rate_report` rows for any number of periods, including `period_end`."""
    filtered_inputs = issues.restrict_to_component(inputs, component)
    is_piece_work = issues.is_piece_work(inputs.rules)
    minutes = downtime.compute_issue_minutes(
        filtered_inputs, is_piece_work, periods, downtime.PRICE_COLUMNS
    )
    priced_issues = downtime.price_piece_work(
        minutes, inputs, issues.components(inputs, component)
    )
    price_cols = "issue_type", "issue_max_price", "ti", "k", "price"
    return _build_issue_report(
        priced_issues, filtered_inputs, is_piece_work, *price_cols, "period_end"
    )


def time_in_work_report(
    inputs: Inputs, start: TimeLike, end: TimeLike, component: str | None = None
) -> DataFrame:
    """Report in-work minutes per resolved incident in a period, sorted by responsible person."""
    filtered_inputs = issues.restrict_to_component(inputs, component)
    is_resolved = issues.is_resolved_incident(inputs.rules)
    incidents = (
        issues.get_typed_issues(filtered_inputs)
        .filter(is_resolved)
        .select("issue_id", "priority")
    )
    minutes = compute_minutes_in_work(
        incidents, get_step_edits(filtered_inputs), [Period.of(start, end)]
    )
    component_minutes = issues.join_components(
        minutes, inputs, issues.components(inputs, component)
    )
    minutes_with_factor = tariffs.with_priority_factor(component_minutes, inputs)
    return _build_issue_report(
        minutes_with_factor, filtered_inputs, is_resolved
    ).orderBy("otv", "id")


def deadline_report(
    inputs: Inputs, start: TimeLike, end: TimeLike, assignee: str | None = None
) -> DataFrame:
    """Report the reward or fine for each close from `start` through `end`, sorted by issue key.

    Dates are interpreted as midnight. An issue closed multiple times is priced once per close.
    """
    closes = deadline_rows(inputs, [Period.of(start, end)]).drop(
        "period_start", "period_end"
    )
    filtered_closes = closes.filter(
        issues.matches_optional_name("assignee", assignee, inputs.rules)
    )
    return filtered_closes.orderBy("pkey", "closed")


def deadline_rows(inputs: Inputs, periods: Sequence[Period]) -> DataFrame:
    """Build `deadline_report` rows for any number of periods, including the period bounds."""
    boundaries = bounds(periods)
    closes = deadlines.get_priced_closes(
        inputs, Period(boundaries[0], boundaries[-1]) if boundaries else None
    )
    return join_containing_periods(closes, periods, col("closed")).select(
        "pkey",
        "issue_type",
        "status",
        "created",
        "closed",
        "duedate",
        "reporter",
        "days_late",
        "issue_price",
        "assignee",
        "summary",
        "period_start",
        "period_end",
    )


def outage_report(inputs: Inputs, first_month: DateLike, as_of: DateLike) -> DataFrame:
    """Report the problems used for the uptime bonus and their same-month recoveries, latest first.

    Reads from the new monitor, up to and including the partial month containing `as_of`.
    """
    months = Months.begun(first_month, as_of)
    service_outages = outages.get_service_outages(inputs, months, cutover=months.start)
    return service_outages.orderBy(desc("starttime"), "check_name")


def _build_issue_report(
    df: DataFrame, inputs: Inputs, issue_filter: Column, *extra_cols: str
) -> DataFrame:
    """Select the columns shared by the three issue reports, followed by `extra_cols`.

    Amounts are computed on ids alone; text columns of the issues matching `issue_filter` are
    only joined here.
    """
    filtered_issues = issues.get_typed_issues(inputs).filter(issue_filter)
    issue_details = filtered_issues.select("issue_id", "pkey", "summary", "created")
    enriched_issues = issues.with_responsible(
        df.join(issue_details, "issue_id"), inputs
    )
    return issues.with_label(enriched_issues, inputs, "priority", "pname").select(
        "component_id",
        "component",
        "period_start",
        col("issue_id").alias("id"),
        "pkey",
        "summary",
        "pname",
        "in_work_minutes",
        "otv",
        "created",
        "factor",
        *extra_cols,
    )
