"""Forecast the number of problems per check, for budgeting the uptime bonuses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, expm1, greatest, lit, when

from uptally.functions.times import DAY_SECONDS, day_start_epoch
from uptally.operators import alerts
from uptally.periods import DateLike, Period, as_date
from uptally.sources.inputs import Inputs

# Lower bound on a check's observation period, so that one early burst does not inflate its rate.
MIN_OBSERVED_DAYS = 30


def problem_forecast(
    inputs: Inputs, start: DateLike, end: DateLike, half_life_days: float = 120.0
) -> DataFrame:
    """Return each check's `predicted_problems` and `actual_problems` for a period.

    The forecast uses the check's exponentially smoothed daily rate before the period: its past
    problems divided by the days since the first one, both decayed by age.
    """
    period = Period(as_date(start), as_date(end))
    decay = math.log(2) / half_life_days
    start_epoch = day_start_epoch(period.start)
    end_epoch = day_start_epoch(period.end)
    problems = alerts.get_event_alerts(inputs["alerts"], inputs.rules).filter(
        (col("kind") == alerts.PROBLEM) & (col("clock") < end_epoch)
    )
    age_days = when(
        col("clock") < start_epoch, (start_epoch - col("clock")) / DAY_SECONDS
    )
    observed_days = greatest(F.max(age_days), lit(MIN_OBSERVED_DAYS))
    daily_rate = F.sum(exp(-decay * age_days)) * decay / -expm1(-decay * observed_days)
    return (
        alerts.deduplicate_events(problems)
        .groupBy("check_name")
        .agg(
            count_if(age_days.isNull()).alias("actual_problems"),
            (daily_rate * (period.end - period.start).days).alias("predicted_problems"),
        )
        .filter("predicted_problems IS NOT NULL")
    )
