"""The bonus ledger: payments and deductions per person, scheme and month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from uptally.operators import issues, ledger, outages
from uptally.operators.keys import check_keys_in_background
from uptally.periods import DateLike, Months, as_date
from uptally.rules import Rules
from uptally.sources.inputs import Inputs

# Maps each scheme to the lookup keys that its pay depends on.
SCHEME_KEY_RULES = {
    "penalty": ("override", "tariff", "component_name"),
    "piece_rate": ("responsible", "override", "tariff", "component_name", "username"),
    "fixed": ("tariff",),
    "uptime": ("service",),
}
SCHEMES = tuple(SCHEME_KEY_RULES)
# The schemes that read the change log.
HISTORY_SCHEMES = ("penalty", "piece_rate")


@dataclass(frozen=True)
class PayRun:
    """The months to pay under each scheme, and the cutover date from the old to the new monitor."""

    months: dict[str, Months]
    cutover: date

    @classmethod
    def of(
        cls,
        rules: Rules,
        as_of: DateLike,
        schemes: Sequence[str] = SCHEMES,
        start: DateLike | None = None,
        cutover: DateLike | None = None,
    ) -> PayRun:
        """Create a run for all complete months since `start` (default: each scheme's first month).

        The uptime scheme also includes the first incomplete month.
        """
        if not schemes or set(schemes) - set(SCHEMES):
            raise ValueError(
                f"choose schemes among {', '.join(SCHEMES)}; got {list(schemes)}"
            )
        uptime_months = Months.begun(start or rules.uptime_pay_start, as_of)
        tracker_months = Months.complete(start or rules.tracker_pay_start, as_of)
        months = {
            scheme: uptime_months if scheme == "uptime" else tracker_months
            for scheme in schemes
        }
        return cls(months, as_date(cutover or rules.cutover))

    @property
    def partitions(self) -> list[tuple[str, date]]:
        return [
            (scheme, start)
            for scheme, pay_months in self.months.items()
            for start in pay_months.starts
        ]

    @property
    def key_rules(self) -> list[str]:
        return sorted(
            {rule for scheme in self.months for rule in SCHEME_KEY_RULES[scheme]}
        )


def build_bonus_ledger(inputs: Inputs, run: PayRun) -> DataFrame:
    """Build all ledger entries for a pay run, tagged with their `scheme`."""
    minutes_by_scheme = _compute_tracker_minutes(inputs, run)

    def build_entries(scheme: str, months: Months) -> DataFrame:
        if scheme == "penalty":
            return ledger.build_penalty_entries(
                inputs, months, minutes_by_scheme[scheme]
            )
        if scheme == "piece_rate":
            return ledger.build_enrolled_piece_rate_entries(
                inputs, minutes_by_scheme[scheme]
            )
        if scheme == "fixed":
            return ledger.build_fixed_entries(inputs, months)
        return _build_uptime_entries(inputs, months, run.cutover)

    scheme_entries = (
        build_entries(scheme, months).withColumn("scheme", lit(scheme))
        for scheme, months in run.months.items()
    )
    return reduce(DataFrame.unionByName, scheme_entries)


def penalty_ledger(
    inputs: Inputs, month: DateLike, component: str | None = None
) -> DataFrame:
    """Build one month's penalty ledger: owners share a component's pay, minus incident costs."""
    months = Months.single(month)
    with check_keys_in_background(inputs, *SCHEME_KEY_RULES["penalty"]):
        minutes = ledger.compute_penalty_minutes(
            issues.restrict_to_component(inputs, component), months
        )
        return ledger.build_penalty_entries(inputs, months, minutes, component)


def piece_rate_ledger(
    inputs: Inputs, month: DateLike, component: str | None = None
) -> DataFrame:
    """Build one month's piece-rate ledger, ignoring component enrollment in the owner table."""
    months = Months.single(month)
    with check_keys_in_background(inputs, *SCHEME_KEY_RULES["piece_rate"]):
        minutes = ledger.compute_piece_rate_minutes(
            issues.restrict_to_component(inputs, component), months
        )
        return ledger.build_piece_rate_entries(
            inputs, minutes, issues.components(inputs, component)
        )


def fixed_ledger(
    inputs: Inputs, month: DateLike, pattern: str | None = None
) -> DataFrame:
    """Build one month's fixed-scheme ledger, optionally filtered by a component name pattern."""
    with check_keys_in_background(inputs, *SCHEME_KEY_RULES["fixed"]):
        return ledger.build_fixed_entries(inputs, Months.single(month), pattern)


def uptime_ledger_v1(
    inputs: Inputs, first_month: DateLike, cutover: DateLike | None = None
) -> DataFrame:
    """Compute monthly uptime bonuses per service from the old monitor, before the cutover month."""
    months = Months.between(first_month, cutover or inputs.rules.cutover)
    return _build_uptime_entries(inputs, months, cutover=months.end)


def uptime_ledger_v2(
    inputs: Inputs, first_month: DateLike, as_of: DateLike
) -> DataFrame:
    """Compute monthly uptime bonuses per service from the new monitor.

    Includes the first incomplete month. `reports.outage_report` takes the same arguments and lists
    the underlying outages.
    """
    months = Months.begun(first_month, as_of)
    return _build_uptime_entries(inputs, months, cutover=months.start)


def _build_uptime_entries(inputs: Inputs, months: Months, cutover: date) -> DataFrame:
    service_outages = outages.get_service_outages(inputs, months, cutover)
    return ledger.build_uptime_entries(
        ledger.compute_monthly_service_downtime(inputs, months, service_outages),
        inputs.rules,
    )


def _compute_tracker_minutes(inputs: Inputs, run: PayRun) -> dict[str, DataFrame]:
    """Compute in-work minutes for each scheme in the run whose pay depends on them."""
    penalty_months = run.months.get("penalty")
    piece_rate_months = run.months.get("piece_rate")
    if penalty_months is not None and penalty_months == piece_rate_months:
        penalty_minutes, piece_rate_minutes = (
            ledger.compute_penalty_and_piece_rate_minutes(inputs, penalty_months)
        )
        return {"penalty": penalty_minutes, "piece_rate": piece_rate_minutes}
    minutes_by_scheme = {}
    if penalty_months is not None:
        minutes_by_scheme["penalty"] = ledger.compute_penalty_minutes(
            inputs, penalty_months
        )
    if piece_rate_months is not None:
        minutes_by_scheme["piece_rate"] = ledger.compute_piece_rate_minutes(
            inputs, piece_rate_months
        )
    return minutes_by_scheme
