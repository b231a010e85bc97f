"""Monitoring health checks: noisy triggers, flapping, renamed checks and the monitor cutover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
    when,
)

from uptally.functions.pay import coalesce_zero
from uptally.functions.times import DAY_SECONDS, floor_div, epoch_to_month
from uptally.operators import alerts, tariffs
from uptally.operators.alerts import NEW_MONITOR, OLD_MONITOR, SLICE_SECONDS
from uptally.operators.joins import flag_matches, skew_join
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

# Floating-point tolerance: a count must exceed its threshold by more than this to be flagged.
ANOMALY_TOLERANCE = 1e-6


def flapping_bursts(
    inputs: Inputs, max_gap_seconds: int = 600, min_flips: int = 6
) -> DataFrame:
    """Find bursts of closely spaced events in which a check repeatedly fails and recovers.

    Events are first sessionized within time slices. Only bursts near a slice boundary are then
    merged per check, so a continuously flapping check does not cause partition skew.
    """
    events = alerts.deduplicate_events(
        alerts.get_event_alerts(inputs["alerts"], inputs.rules)
    )
    single_event_bursts = events.withColumn(
        "lane", floor_div("clock", SLICE_SECONDS)
    ).selectExpr(
        "check_name",
        "lane",
        "clock AS start_clock",
        "clock AS end_clock",
        "is_ok AS starts_ok",
        "is_ok AS ends_ok",
        "if(is_ok, 0, 1) AS problems",
        "0 AS flips",
    )
    near_boundary = (
        floor_div(col("start_clock") - max_gap_seconds, SLICE_SECONDS) != col("lane")
    ) | (floor_div(col("end_clock") + max_gap_seconds, SLICE_SECONDS) != col("lane"))
    is_flapping = col("flips") >= min_flips
    slice_bursts = _merge_bursts(single_event_bursts, max_gap_seconds).filter(
        near_boundary | is_flapping
    )
    bursts = _merge_bursts(
        slice_bursts.withColumn("lane", when(~near_boundary, col("lane"))),
        max_gap_seconds,
    )
    return bursts.filter(is_flapping).select(
        "check_name", "start_clock", "end_clock", "problems", "flips"
    )


def _merge_bursts(bursts: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge consecutive bursts at most `max_gap_seconds` apart, per check and `lane`."""
    window = Window.partitionBy("check_name", "lane").orderBy(
        "start_clock", "starts_ok"
    )
    gap = col("start_clock") - lag("end_clock").over(window)
    return (
        bursts.withColumns(
            {
                "position": row_number().over(window),
                "joins": coalesce(gap <= max_gap_seconds, lit(False)),
                "turns": col("starts_ok") != lag("ends_ok").over(window),
            }
        )
        .withColumn("burst", count_if(~col("joins")).over(window))
        .groupBy("check_name", "lane", "burst")
        .agg(
            expr("min(start_clock) AS start_clock"),
            expr("max(end_clock) AS end_clock"),
            expr("min_by(starts_ok, position) AS starts_ok"),
            expr("max_by(ends_ok, position) AS ends_ok"),
            expr("sum(problems) AS problems"),
            expr("sum(flips) + count_if(joins AND turns) AS flips"),
        )
    )


def monitor_cutover_compare(inputs: Inputs, tolerance_seconds: int = 60) -> DataFrame:
    """Count each monitor's total and unmatched events per check while both monitors ran.

    An event is matched if the other monitor has one of the same kind within the tolerance.
    """
    if not 0 <= tolerance_seconds <= SLICE_SECONDS:
        raise ValueError(
            f"the tolerance must lie between 0 and {SLICE_SECONDS} seconds"
        )
    raw_alerts = inputs["alerts"]
    clock = col("clock")
    monitor = col("monitor")
    overlap_start, overlap_end = raw_alerts.agg(
        F.min(when(monitor == NEW_MONITOR, clock)),
        F.max(when(monitor == OLD_MONITOR, clock)),
    ).first()
    overlap_start = lit(overlap_start).cast("long")
    overlap_end = lit(overlap_end).cast("long")

    candidates = raw_alerts.filter(
        clock.between(
            overlap_start - tolerance_seconds, overlap_end + tolerance_seconds
        )
    )
    events = (
        alerts.classify_alerts(candidates)
        .filter(alerts.has_check_name())
        .groupBy("check_name", "kind", "clock")
        .agg(
            F.max(monitor == OLD_MONITOR).alias("old"),
            F.max(monitor == NEW_MONITOR).alias("new"),
        )
    )
    # Replicate events near a slice boundary into the adjacent slice so they can match across it.
    slices = sequence(
        floor_div(clock - tolerance_seconds, SLICE_SECONDS),
        floor_div(clock + tolerance_seconds, SLICE_SECONDS),
    )
    match_window = (
        Window.partitionBy("check_name", "kind", "slice")
        .orderBy("clock")
        .rangeBetween(-tolerance_seconds, tolerance_seconds)
    )
    return (
        events.withColumn("slice", explode(slices))
        .withColumn(
            "matched", F.max("old").over(match_window) & F.max("new").over(match_window)
        )
        .filter(
            (col("slice") == floor_div(clock, SLICE_SECONDS))
            & clock.between(overlap_start, overlap_end)
        )
        .groupBy("check_name")
        .agg(
            expr("count_if(old) AS old_events"),
            expr("count_if(new) AS new_events"),
            expr("count_if(old AND NOT matched) AS old_only"),
            expr("count_if(new AND NOT matched) AS new_only"),
        )
        .withColumn(
            "agreement",
            expr(
                "(old_events + new_events - old_only - new_only) / (old_events + new_events)"
            ),
        )
    )


def renamed_check_audit(inputs: Inputs) -> DataFrame:
    """Find triggers with multiple check names. Outages under a `missed` name reduce no bonus.

    The few renamed triggers are found first, so that only their alerts are shuffled for counting.
    """
    named_alerts = alerts.classify_alerts(inputs["alerts"]).filter(
        alerts.has_check_name()
    )
    renamed_triggers = (
        named_alerts.groupBy("triggerid")
        .agg(count_distinct("check_name").alias("names"))
        .filter("names > 1")
    )
    name_stats = (
        skew_join(
            named_alerts,
            materialize(renamed_triggers, "renamed-triggers"),
            "triggerid",
            "left_semi",
        )
        .groupBy("triggerid", "check_name")
        .agg(
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            count_distinct("monitor", "alertid").alias("deliveries"),
        )
    )
    services = tariffs.get_monitored_services(inputs).select("check_name")
    flagged_names = materialize(
        flag_matches(name_stats, services, "is_service"), "trigger-names"
    )
    paid_triggers = flagged_names.filter("is_service").select("triggerid").distinct()
    return flag_matches(flagged_names, paid_triggers, "is_paid").selectExpr(
        *name_stats.columns, "is_service", "is_paid AND NOT is_service AS missed"
    )


def alert_volume_anomalies(
    inputs: Inputs,
    baseline_days: int = 28,
    deviations: float = 3.0,
    min_deliveries: int = 10,
) -> DataFrame:
    """Find days on which a trigger's alert count is far above its rolling baseline.

    Days without alerts count as zero in the baseline. Days whose baseline window would start
    before the first alert are never flagged.
    """
    active_monitor_alerts = inputs["alerts"].filter(
        alerts.is_from_active_monitor(inputs.rules)
    )
    day = floor_div("clock", DAY_SECONDS)
    # The cutover is at midnight, so each day has one monitor and `alertid` suffices to deduplicate.
    daily_counts = active_monitor_alerts.groupBy("triggerid", day.alias("day")).agg(
        count_distinct("alertid").alias("deliveries")
    )

    # After aggregation, each trigger has at most one row per day.
    window = (
        Window.partitionBy("triggerid").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    count = col("deliveries").cast("double")
    total = coalesce_zero(F.sum(count).over(window))
    sum_squares = coalesce_zero(F.sum(count * count).over(window))
    scaled_stddev = sqrt(
        greatest(baseline_days * sum_squares - total * total, lit(0.0))
    )
    excess = count - (col("base_mean") + deviations * col("base_stddev"))
    return (
        daily_counts.withColumns(
            {
                "base_mean": total / baseline_days,
                "base_stddev": scaled_stddev / baseline_days,
            }
        )
        .filter((count >= min_deliveries) & (excess > ANOMALY_TOLERANCE))
        .filter(
            col("day") >= active_monitor_alerts.agg(F.min(day)).scalar() + baseline_days
        )
        .selectExpr(
            "triggerid",
            "date_from_unix_date(int(day)) AS alert_date",
            "deliveries",
            "base_mean",
            "base_stddev",
        )
    )


def noisy_triggers(inputs: Inputs, min_permille: int = 5) -> DataFrame:
    """Find triggers that send at least the given share of a monitor's monthly alerts.

    Partial aggregation keeps the shuffle small enough that no approximate sketch is needed, so
    `est_rows` is exact.
    """
    join_keys = ["monitor", "period_start"]
    counts = (
        inputs["alerts"]
        .groupBy("monitor", epoch_to_month("clock").alias("period_start"), "triggerid")
        .agg(F.count("*").alias("est_rows"))
    )
    totals = counts.groupBy(*join_keys).agg(F.sum("est_rows").alias("total_rows"))
    is_noisy = col("est_rows") * 1000 >= col("total_rows") * min_permille
    return skew_join(counts, totals, join_keys).filter(is_noisy)
