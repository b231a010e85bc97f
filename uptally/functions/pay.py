"""Pay formulas. Amounts are not rounded, and null inputs propagate to the result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, try_divide, when

from uptally.rules import Rules


def charged_downtime(weighted_minutes: Column, override: Column) -> Column:
    """Return the unweighted manual override if set (even to 0), otherwise the weighted minutes."""
    return coalesce(override, weighted_minutes)


def availability(downtime: Column, rules: Rules) -> Column:
    """Return uptime as a fraction of the standard period; negative if downtime exceeds it."""
    return 1 - downtime / rules.period_minutes


def availability_pay(
    availability_ratio: Column, scaled_pay: Column, guaranteed_pay: Column
) -> Column:
    """Compute a component's pay for a period at the given availability."""
    return scaled_pay * availability_ratio + guaranteed_pay


def normalized_quality(availability_ratio: Column, target: Column) -> Column:
    """Rescale availability so that the target maps to 0 and full availability to 1.

    The result is negative below the target, and null if the target is 1.
    """
    return try_divide(availability_ratio - target, 1 - target)


def issue_price(is_change: Column, max_price: Column, quality: Column) -> Column:
    """Return the full price for a change, or the price scaled by quality for an incident."""
    return when(is_change, max_price).otherwise(quality * max_price)


def downtime_cost(downtime: Column, scaled_pay: Column, rules: Rules) -> Column:
    """Compute the availability-scaled pay lost to downtime."""
    return scaled_pay * downtime / rules.period_minutes


def owner_share(amount: Column, owner_count: Column) -> Column:
    """Split an amount equally among a component's owners, dividing by 1 if it has none."""
    return amount / greatest(owner_count, lit(1))


def incident_penalty(
    downtime: Column, scaled_pay: Column, owner_count: Column, rules: Rules
) -> Column:
    """Compute the per-owner penalty for an incident, as a negative amount."""
    return owner_share(-downtime_cost(downtime, scaled_pay, rules), owner_count)


def uptime_bonus(
    downtime_seconds: Column, rules: Rules, target: Column | None = None
) -> Column:
    """Compute a monitored service's monthly bonus, floored at 0; null if nothing was measured."""
    target = lit(rules.uptime_target) if target is None else target
    margin = availability(downtime_seconds / 60, rules) - target
    bonus = try_divide(rules.uptime_max_bonus * margin, 1 - target)
    return when(bonus < 0, 0.0).otherwise(bonus)


def deadline_price(days_late: Column, rules: Rules) -> Column:
    """Return the on-time reward or the (negative) late fine; null if `days_late` is null."""
    return when(days_late <= 0, rules.on_time_reward).when(
        days_late > 0, -rules.late_fine
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount or count with 0, preserving the data type."""
    return coalesce(amount, lit(0))
