"""Payroll aggregates: per engineer, per person across schemes, and for the whole budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    grouping,
    isnull,
    when,
    year,
)

from uptally.functions.pay import coalesce_zero
from uptally.operators import deadlines, issues
from uptally.operators.calendars import explode_months, join_containing_periods
from uptally.periods import DateLike, Months
from uptally.plans.ledgers import SCHEMES, PayRun, build_bonus_ledger
from uptally.plans.lookups import group_members
from uptally.sources.inputs import Inputs


def deadline_monthly_pay(inputs: Inputs, months: Months) -> DataFrame:
    """Compute deadline pay for every engineer and month, including months without closes.

    A close exactly on a month boundary counts in both months, matching separate monthly runs of
    the deadline report.
    """
    closes = join_containing_periods(
        deadlines.get_priced_closes(inputs, months), months, col("closed")
    )
    totals = deadlines.aggregate_deadline_pay(closes).withColumnRenamed(
        "assignee", "user_name"
    )
    engineers = group_members(inputs, inputs.rules.engineer_group).distinct()
    engineer_months = explode_months(engineers, months)
    return engineer_months.join(totals, ["user_name", "period_start"], "left").fillna(0)


def build_pay_slips(inputs: Inputs, ledger: DataFrame, months: Months) -> DataFrame:
    """Compute each person's monthly pay from a bonus ledger and the deadline scheme.

    Pay with no matching person is grouped under a null `person_uid`. `unpriced_rows` counts the
    ledger rows whose amount could not be computed.
    """
    deadline_pay = deadline_monthly_pay(inputs, months).filter(
        "on_time + late + undated > 0"
    )
    deadline_entries = issues.with_person_uid(
        deadline_pay, inputs, "user_name"
    ).selectExpr(
        "person_uid", "period_start", "'deadline' AS scheme", "double(pay) AS bonus"
    )
    ledger_entries = ledger.filter(col("period_start").isin(*months.starts))
    scheme_pay = {
        f"{scheme}_pay": coalesce_zero(
            F.sum(when(col("scheme") == scheme, col("bonus")))
        )
        for scheme in (*SCHEMES, "deadline")
    }
    return (
        ledger_entries.select(*deadline_entries.columns)
        .union(deadline_entries)
        .groupBy("person_uid", "period_start")
        .agg(
            *(amount.alias(name) for name, amount in scheme_pay.items()),
            sum(scheme_pay.values()).alias("total_pay"),
            count_if(isnull("bonus")).alias("unpriced_rows"),
        )
    )


def payout_rollup(inputs: Inputs, as_of: DateLike) -> DataFrame:
    """Roll up bonus costs by scheme, year and month, with subtotals and a grand total."""
    return roll_up_ledger(build_bonus_ledger(inputs, PayRun.of(inputs.rules, as_of)))


def roll_up_ledger(ledger: DataFrame) -> DataFrame:
    """Apply the `payout_rollup` aggregation to any ledger, such as a published one."""
    person_totals = ledger.groupBy("scheme", "period_start", "person_uid").agg(
        expr("count(*) AS entries"),
        expr("sum(if(bonus > 0, bonus, 0)) AS credit"),
        expr("sum(if(bonus < 0, bonus, 0)) AS debit"),
    )
    grain = (
        when(grouping("scheme") == 1, "total")
        .when(grouping("pay_year") == 1, "scheme")
        .when(grouping("period_start") == 1, "year")
        .otherwise("month")
    )
    totals = (
        person_totals.withColumn("pay_year", year("period_start"))
        .rollup("scheme", "pay_year", "period_start")
        .agg(
            grain.alias("grain"),
            F.sum("entries").alias("ledger_rows"),
            count_distinct("person_uid").alias("persons"),
            F.sum("credit").alias("credits"),
            F.sum("debit").alias("debits"),
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)", "credits + debits AS net")
