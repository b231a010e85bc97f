"""Component availability from tracker data, by month and over longer periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, isnotnull, row_number

from uptally.functions import pay
from uptally.functions.times import date_literal, month_index
from uptally.operators import downtime, tariffs
from uptally.operators.calendars import explode_months
from uptally.operators.joins import skew_join
from uptally.operators.ranking import get_top_n_per_group, compute_value_ranks
from uptally.periods import Months, Period, first_of_month
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

# A shortfall this small is floating-point noise, not a missed target.
BREACH_TOLERANCE = 1e-9


def weighted_downtime(inputs: Inputs, months: Months) -> DataFrame:
    """Build the penalty scheme's fact table: downtime per incident, component and month."""
    return downtime.compute_incident_downtime(inputs, months, details=["pkey"]).select(
        "issue_id",
        "component_id",
        "period_start",
        "pkey",
        "in_work_minutes",
        "last_close",
        "unbalanced",
        "factor",
        "k",
        isnotnull("override_minutes").alias("overridden"),
        "ti",
    )


def monthly_availability(inputs: Inputs, months: Months) -> DataFrame:
    """Compute availability, pay and quality vs. target per component and month with incidents."""
    totals = downtime.compute_availability(
        downtime.compute_incident_downtime(inputs, months), inputs.rules
    )
    availability = col("q")
    return tariffs.with_amounts(
        totals, inputs, "scaled", "guaranteed", "target"
    ).select(
        "component_id",
        "period_start",
        "incidents",
        "downtime",
        availability,
        "target",
        pay.availability_pay(availability, col("scaled"), col("guaranteed")).alias(
            "money"
        ),
        pay.normalized_quality(availability, col("target")).alias("quality"),
    )


def custom_period_availability(inputs: Inputs, periods: Sequence[Period]) -> DataFrame:
    """Compute component availability for arbitrary, possibly overlapping periods in one pass."""
    totals = downtime.compute_availability(
        downtime.compute_incident_downtime(inputs, periods), inputs.rules
    )
    return totals.select(
        "period_start", "period_end", "component_id", "incidents", "downtime", "q"
    )


def costliest_incidents(inputs: Inputs, months: Months, count: int = 5) -> DataFrame:
    """Return each component's top `count` incidents by cost, with their share of its downtime.

    Months with unbalanced minutes are excluded because they would dominate the totals.
    """
    incident_totals = materialize(
        weighted_downtime(inputs, months)
        .filter("ti IS NOT NULL AND NOT unbalanced")
        .groupBy("component_id", "issue_id", "pkey")
        .agg(F.count("*").alias("charged_months"), F.sum("ti").alias("total_ti"))
        .filter("total_ti > 0"),
        "incident-totals",
    )
    top_incidents = get_top_n_per_group(
        incident_totals, ["component_id"], [desc("total_ti"), "issue_id"], count
    )
    component_totals = incident_totals.groupBy("component_id").agg(
        F.sum("total_ti").alias("component_ti")
    )
    return tariffs.with_amounts(
        top_incidents.join(component_totals, "component_id"), inputs, "scaled"
    ).select(
        "component_id",
        "place",
        "issue_id",
        "pkey",
        "charged_months",
        "total_ti",
        (col("total_ti") / col("component_ti")).alias("share"),
        pay.downtime_cost(col("total_ti"), col("scaled"), inputs.rules).alias("cost"),
    )


def sla_breach_streaks(inputs: Inputs, months: Months) -> DataFrame:
    """Find streaks of consecutive months in which a component missed its availability target."""
    component_window = Window.partitionBy("component_id").orderBy("period_start")
    latest_month = date_literal(first_of_month(months.end, -1))
    return (
        monthly_availability(inputs, months)
        .filter(col("target") - col("q") > BREACH_TOLERANCE)
        .withColumn(
            "streak", month_index("period_start") - row_number().over(component_window)
        )
        .groupBy("component_id", "streak")
        .agg(
            F.min("period_start").alias("first_month"),
            F.max("period_start").alias("last_month"),
            F.count("*").cast("int").alias("breach_months"),
            F.min("q").alias("worst_q"),
            (F.max("period_start") == latest_month).alias("ongoing"),
        )
        .drop("streak")
    )


def rolling_availability(inputs: Inputs, months: Months) -> DataFrame:
    """Compute each component's rolling 3- and 12-month availability and rank within its project.

    Components are ranked by 3-month availability, highest first. Windows do not extend before
    the start of `months`.
    """
    totals = downtime.compute_availability(
        downtime.compute_incident_downtime(inputs, months), inputs.rules
    )
    component_months = explode_months(
        inputs["component"].selectExpr("id AS component_id", "project"), months
    )
    monthly_downtime = component_months.join(
        totals, ["component_id", "period_start"], "left"
    ).withColumn("downtime", pay.coalesce_zero("downtime"))

    component_window = Window.partitionBy("component_id").orderBy("period_start")
    window_3m = component_window.rowsBetween(-2, 0)
    window_12m = component_window.rowsBetween(-11, 0)
    rolling_metrics = monthly_downtime.select(
        "component_id",
        "project",
        "period_start",
        "downtime",
        F.sum("downtime").over(window_3m).alias("downtime_3m"),
        pay.availability(avg("downtime").over(window_3m), inputs.rules).alias("q_3m"),
        pay.availability(avg("downtime").over(window_12m), inputs.rules).alias("q_12m"),
    )
    rolling_metrics = materialize(rolling_metrics, "trailing-availability")

    partition_cols = ["project", "period_start"]
    ranks = compute_value_ranks(rolling_metrics, partition_cols, "downtime_3m")
    return skew_join(
        rolling_metrics, ranks, [*partition_cols, "downtime_3m"]
    ).selectExpr(
        "component_id",
        "period_start",
        "downtime",
        "q_3m",
        "q_12m",
        "below + 1 AS project_rank",
    )
