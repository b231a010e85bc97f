"""Pay runs that compute the ledger for multiple months, partitioned by scheme and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from uptally.operators import ledger, outages
from uptally.operators.keys import check_keys_in_background
from uptally.periods import DateLike, Months
from uptally.plans.ledgers import SCHEME_KEY_RULES, SCHEMES, PayRun, build_bonus_ledger
from uptally.plans.payroll import build_pay_slips
from uptally.sources.inputs import Inputs
from uptally.sources.tables import Table


def ledger_table(spark: SparkSession, path: str) -> Table:
    """Return the published ledger, partitioned by `scheme` and `period_start` (not `date_uid`)."""
    return Table(
        spark,
        path,
        ["scheme", "period_start"],
        f"{ledger.LEDGER_SCHEMA}, scheme string",
    )


def publish_ledger(
    inputs: Inputs,
    target: str,
    as_of: DateLike,
    schemes: Sequence[str] = SCHEMES,
    start: DateLike | None = None,
    cutover: DateLike | None = None,
) -> DataFrame:
    """Publish the given schemes for the months from `start` to `as_of` and return the full ledger.

    The matching partitions are overwritten atomically, so reruns are idempotent and a failed run
    leaves the table unchanged. Other partitions are not affected.
    """
    _publish_ledger(
        inputs, target, PayRun.of(inputs.rules, as_of, schemes, start, cutover)
    )
    return ledger_table(inputs.spark, target).read()


def backfill(
    inputs: Inputs,
    target: str,
    scheme: str,
    start: DateLike,
    as_of: DateLike,
    cutover: DateLike | None = None,
) -> DataFrame:
    """Backfill one scheme's ledger from `start` onward and return the rows written.

    Dates may be given as day.month.year. `cutover` applies only to the uptime scheme.
    """
    pay_run = PayRun.of(inputs.rules, as_of, [scheme], start, cutover)
    return _publish_ledger(inputs, target, pay_run).drop("scheme")


def publish_uptime_with_outages(
    inputs: Inputs, target: str, first_month: DateLike, as_of: DateLike
) -> DataFrame:
    """Write the new monitor's outages by month and return the uptime ledger derived from them."""
    months = Months.begun(first_month, as_of)
    with check_keys_in_background(inputs, *SCHEME_KEY_RULES["uptime"]):
        service_outages = outages.get_service_outages(
            inputs, months, cutover=months.start
        )
    stored_df = Table(inputs.spark, target, ["period_start"]).replace(
        service_outages, months.partitions
    )
    return ledger.build_uptime_entries(
        ledger.compute_monthly_service_downtime(inputs, months, stored_df), inputs.rules
    )


def publish_payroll(
    inputs: Inputs, target: str, as_of: DateLike, start: DateLike | None = None
) -> DataFrame:
    """Write and return each person's pay slip across all five schemes for every complete month."""
    pay_run = PayRun.of(inputs.rules, as_of, start=start)
    months = pay_run.months["penalty"]
    with check_keys_in_background(inputs, *pay_run.key_rules):
        pay_slips = build_pay_slips(inputs, build_bonus_ledger(inputs, pay_run), months)
    return Table(inputs.spark, target, ["period_start"]).replace(
        pay_slips, months.partitions
    )


def _publish_ledger(inputs: Inputs, target: str, pay_run: PayRun) -> DataFrame:
    with check_keys_in_background(inputs, *pay_run.key_rules):
        ledger_df = build_bonus_ledger(inputs, pay_run)
    return ledger_table(inputs.spark, target).replace(ledger_df, pay_run.partitions)
