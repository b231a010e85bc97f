"""Service uptime from monitoring alerts, with each second of an outage counted only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    expr,
    greatest,
    isnull,
    last_day,
    least,
    lit,
    max_by,
    sequence,
    try_divide,
    when,
)

from uptally.functions import pay
from uptally.functions.times import (
    DAY_SECONDS,
    day_start_epoch,
    epoch_to_date,
    timestamp_to_epoch,
    date_to_epoch,
    month_of,
)
from uptally.operators import issues, ledger, outages, tariffs
from uptally.operators.alerts import get_event_alerts, build_reverse_timeline
from uptally.operators.calendars import explode_months, join_overlapping_periods
from uptally.operators.joins import skew_join
from uptally.operators.timeline import with_running_values
from uptally.periods import Months
from uptally.sources.inputs import Inputs

# Bonuses at or below this threshold are floating-point noise around the uptime target.
MIN_BONUS = 0.001


def outage_episodes(inputs: Inputs) -> DataFrame:
    """Return each check's outages, merged across reminders, months and the monitor cutover."""
    return outages.build_outage_episodes(
        get_event_alerts(inputs["alerts"], inputs.rules)
    )


def service_reliability(inputs: Inputs) -> DataFrame:
    """Compute mean time to recovery (MTTR) and mean time between failures (MTBF) per check."""
    # Episodes do not overlap, so the uptime between them is the elapsed time minus their durations.
    last_duration = pay.coalesce_zero(max_by("down_seconds", "start_clock"))
    up_seconds = (
        F.max("start_clock")
        - F.min("start_clock")
        - F.sum("down_seconds")
        + last_duration
    )
    return (
        outage_episodes(inputs)
        .groupBy("check_name")
        .agg(
            count("*").alias("episodes"),
            F.max(isnull("end_clock")).alias("still_down"),
            avg("down_seconds").alias("mttr_seconds"),
            F.max("down_seconds").alias("longest_seconds"),
            try_divide(up_seconds, count("*") - 1).alias("mtbf_seconds"),
        )
    )


def true_service_uptime(inputs: Inputs, months: Months) -> DataFrame:
    """Compute each service's actual monthly uptime and the bonus it would earn."""
    episode_months = join_overlapping_periods(
        _clip_episodes_to_months(inputs, months),
        months,
        epoch_to_date("down_from"),
        epoch_to_date("down_to"),
    )
    overlap = least("down_to", date_to_epoch("period_end")) - greatest(
        "down_from", date_to_epoch("period_start")
    )
    downtime = episode_months.groupBy("check_name", "period_start").agg(
        F.sum(greatest(overlap, lit(0))).alias("down_seconds")
    )
    service_months = explode_months(tariffs.get_monitored_services(inputs), months)
    down_seconds = pay.coalesce_zero("down_seconds")
    seconds_in_month = dayofmonth(last_day("period_start")) * DAY_SECONDS
    return service_months.join(downtime, ["check_name", "period_start"], "left").select(
        "check_name",
        "period_start",
        down_seconds.alias("down_seconds"),
        (1 - down_seconds / seconds_in_month).alias("uptime"),
        pay.uptime_bonus(down_seconds, inputs.rules).alias("bonus"),
    )


def uptime_bonus_discrepancies(inputs: Inputs, months: Months) -> DataFrame:
    """Return the service-months where ledger downtime differs from actual downtime.

    `cause` is 'unpriced' if no problem alert was paired, so even a month without downtime earned
    nothing; 'overcounted' if each reminder was counted in full; and 'undercounted' if an outage
    crossed a month boundary.
    """
    rules = inputs.rules
    paired_downtime = outages.sum_paired_downtime(
        outages.get_service_outages(inputs, months, rules.cutover)
    )
    counted_seconds = col("counted_seconds")
    true_seconds = col("down_seconds")
    cause = (
        when(counted_seconds.isNull(), "unpriced")
        .when(counted_seconds > true_seconds, "overcounted")
        .otherwise("undercounted")
    )
    join_keys = ["check_name", "period_start"]
    return (
        true_service_uptime(inputs, months)
        .join(
            paired_downtime.withColumnRenamed("down_seconds", "counted_seconds"),
            join_keys,
            "left",
        )
        .filter(~counted_seconds.eqNullSafe(true_seconds))
        .select(
            *join_keys,
            counted_seconds,
            true_seconds.alias("true_seconds"),
            pay.uptime_bonus(counted_seconds, rules).alias("paid_bonus"),
            col("bonus").alias("true_bonus"),
            cause.alias("cause"),
        )
    )


def error_budget_burn(inputs: Inputs, months: Months) -> DataFrame:
    """Compute each service's remaining monthly error budget for every day with downtime.

    The budget is the downtime allowed by the bonus target. `exhausted` marks the day it ran out.
    """
    rules = inputs.rules
    budget_seconds = round(rules.period_minutes * 60 * (1 - rules.uptime_target))
    outage_dates = sequence(
        epoch_to_date("down_from"), epoch_to_date(col("down_to") - 1)
    )
    day_start = date_to_epoch("burn_date")
    overlap = least("down_to", day_start + DAY_SECONDS) - greatest(
        "down_from", day_start
    )
    month_to_date = Window.partitionBy("check_name", month_of("burn_date")).orderBy(
        "burn_date"
    )
    return (
        _clip_episodes_to_months(inputs, months)
        .withColumn("burn_date", explode(outage_dates))
        .groupBy("check_name", "burn_date")
        .agg(F.sum(overlap).alias("down_seconds"))
        .withColumn("month_seconds", F.sum("down_seconds").over(month_to_date))
        .withColumn("budget_left", budget_seconds - col("month_seconds"))
        .withColumn(
            "exhausted", expr("budget_left <= 0 AND budget_left + down_seconds > 0")
        )
    )


def uptime_target_what_if(
    inputs: Inputs, months: Months, targets_permille: Sequence[int]
) -> DataFrame:
    """Compute the monthly cost of the uptime bonus under alternative availability targets."""
    rules = inputs.rules
    monthly_downtime = ledger.compute_monthly_service_downtime(
        inputs, months, outages.get_service_outages(inputs, months, rules.cutover)
    )
    targets = lit(sorted(set(targets_permille))).cast("array<int>")
    bonus = pay.uptime_bonus(col("down_seconds"), rules, col("target_permille") / 1000)
    is_paid = bonus > MIN_BONUS
    return (
        monthly_downtime.withColumn("target_permille", explode(targets))
        .groupBy("target_permille", "period_start")
        .agg(
            count_if(is_paid).alias("paid"),
            count_if(~is_paid).alias("unpaid"),
            count_if(bonus.isNull()).alias("unmeasured"),
            pay.coalesce_zero(F.sum(when(is_paid, bonus))).alias("total_bonus"),
        )
    )


def incident_outage_match(inputs: Inputs, grace_seconds: int = 1800) -> DataFrame:
    """Count the incidents raised on a service's components during each outage or its grace period.

    An outage with no `incidents` was never ticketed. Instead of a range join between outages and
    incidents, this uses a running total in reverse time order: the incidents at or after an
    outage's start, minus those after its grace period.
    """
    scopes = _get_incident_scopes(inputs)
    service_episodes = outages.build_outage_episodes(_get_service_alerts(inputs)).join(
        scopes.select("check_name", "scope").distinct(), "check_name"
    )
    boundaries = service_episodes.selectExpr(
        "scope",
        "struct(check_name, start_clock, end_clock) AS episode",
        f"stack(2, start_clock, 1, end_clock + {grace_seconds:d} + 1, -1) AS (clock, sign)",
    ).filter("clock IS NOT NULL")

    running_totals = with_running_values(
        boundaries.unionByName(
            _count_raised_incidents(inputs, scopes), allowMissingColumns=True
        ),
        build_reverse_timeline("scope", isnull("raised")),
        totals={"from_here": col("raised")},
        latest={
            "next_id": col("issue_id"),
            "next_clock": expr("if(raised > 0, clock, NULL)"),
        },
    )
    incident_counts = (
        running_totals.filter("episode IS NOT NULL")
        .groupBy("episode.check_name", "episode.start_clock", "episode.end_clock")
        .agg(
            expr("sum(sign * from_here) AS incidents"),
            expr("max_by(next_id, sign) AS next_id"),
            expr("max_by(next_clock, sign) AS next_clock"),
        )
    )
    return incident_counts.selectExpr(
        "check_name",
        "start_clock",
        "end_clock",
        "incidents",
        "if(incidents > 0, next_id, NULL) AS first_issue_id",
        "if(incidents > 0, next_clock - start_clock, NULL) AS lag_seconds",
    )


def _get_incident_scopes(inputs: Inputs) -> DataFrame:
    """Map each `check_name` and `component_id` to `scope`, the incident timeline's partition key.

    Services with the same single component share a scope to avoid duplicating its incidents.
    """
    monitored = inputs["sla_owner"].filter("check_name IS NOT NULL")
    links = monitored.select("check_name", "component_id").distinct()
    sole_component = when(
        F.min("component_id") == F.max("component_id"), F.min("component_id")
    )
    scope = coalesce(
        sole_component.cast("string"), concat(lit("service "), "check_name")
    )
    return skew_join(
        links, monitored.groupBy("check_name").agg(scope.alias("scope")), "check_name"
    )


def _count_raised_incidents(inputs: Inputs, scopes: DataFrame) -> DataFrame:
    """Return the incident count (`raised`) and minimum `issue_id` per `scope` and `clock`."""
    incidents = issues.get_all_issues(inputs).filter(issues.is_incident(inputs.rules))
    incident_times = incidents.select(
        "issue_id", timestamp_to_epoch("created").alias("clock")
    )
    component_incidents = skew_join(
        issues.get_component_links(inputs), incident_times, "issue_id"
    )
    return (
        skew_join(
            component_incidents,
            scopes.select("component_id", "scope").distinct(),
            "component_id",
        )
        .groupBy("scope", "clock")
        .agg(
            count_distinct("issue_id").alias("raised"),
            F.min("issue_id").alias("issue_id"),
        )
    )


def _get_service_alerts(inputs: Inputs) -> DataFrame:
    return tariffs.filter_monitored_services(
        get_event_alerts(inputs["alerts"], inputs.rules), inputs
    )


def _clip_episodes_to_months(inputs: Inputs, months: Months) -> DataFrame:
    """Clip service outage episodes to the month range, as [`down_from`, `down_to`) intervals."""
    start_epoch = day_start_epoch(months.start)
    end_epoch = day_start_epoch(months.end)
    return (
        outages.build_outage_episodes(
            _get_service_alerts(inputs).filter(col("clock") < end_epoch)
        )
        .select(
            "check_name",
            greatest("start_clock", lit(start_epoch)).alias("down_from"),
            least("end_clock", lit(end_epoch)).alias("down_to"),
        )
        .filter("down_from < down_to")
    )
