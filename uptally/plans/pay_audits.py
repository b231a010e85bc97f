"""Audits that check whether the right people were paid the right amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    least,
    lit,
    substr,
    when,
    xxhash64,
)

from uptally.functions import pay
from uptally.functions.times import month_of
from uptally.operators import deadlines, downtime, history, issues, ledger
from uptally.operators.holders import with_assignee_as_of
from uptally.operators.joins import skew_join
from uptally.operators.ranking import get_top_n_per_group
from uptally.periods import Months
from uptally.plans.worktime import true_minutes_in_work
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

# Totals within the tolerance count as equal; only bonuses below the threshold count as negative.
BALANCE_TOLERANCE = 0.01
NEGATIVE_PAY_THRESHOLD = -0.001


def ledger_reconciliation(inputs: Inputs, months: Months) -> DataFrame:
    """Reconcile penalty ledger totals with the availability report per component and month.

    They diverge when the owner table has different rows for a component's name and its id, or
    contains a duplicate owner.
    """
    rules = inputs.rules
    minutes = materialize(ledger.compute_penalty_minutes(inputs, months), "pay-minutes")
    ledger_totals = (
        ledger.build_penalty_entries(inputs, months, minutes)
        .groupBy("component", "period_start")
        .agg(F.sum("bonus").alias("ledger_total"))
    )
    availability = downtime.compute_availability(
        downtime.charge_downtime(minutes, inputs), rules
    )
    expected_pay = pay.availability_pay(
        coalesce("q", lit(1.0)), col("scaled"), col("guaranteed")
    )
    totals_with_tariffs = ledger_totals.join(
        ledger.get_penalty_components(inputs), "component"
    )
    return skew_join(
        totals_with_tariffs, availability, ["component_id", "period_start"], "left"
    ).select(
        "component",
        "period_start",
        "ledger_total",
        expected_pay.alias("report_money"),
        (F.abs(col("ledger_total") - expected_pay) <= BALANCE_TOLERANCE).alias(
            "balanced"
        ),
    )


def repeat_payment_audit(inputs: Inputs, months: Months) -> DataFrame:
    """Find issues paid or fined more than once across months, components or close events."""
    piece_rate_payments = _get_piece_rate_payments(inputs, months).select(
        lit("piece_rate").alias("scheme"),
        substr("issuetype_uid", lit(len(ledger.PIECE_RATE_PREFIX) + 1)).alias("pkey"),
        "period_start",
        "bonus",
    )
    deadline_payments = deadlines.get_priced_closes(inputs, months).select(
        lit("deadline"), "pkey", month_of("closed"), col("issue_price").cast("double")
    )
    return (
        piece_rate_payments.union(deadline_payments)
        .filter("bonus IS NOT NULL")
        .groupBy("scheme", "pkey")
        .agg(
            count("*").alias("payments"),
            count_distinct("period_start").alias("paid_months"),
            F.min("period_start").alias("first_month"),
            F.max("period_start").alias("last_month"),
            F.sum("bonus").alias("total_paid"),
        )
        .filter("payments > 1")
    )


def override_audit(inputs: Inputs, months: Months) -> DataFrame:
    """Summarize manual downtime overrides and their effect per responsible person and month."""
    return (
        downtime.compute_incident_downtime(inputs, months, details=["otv"])
        .filter("override_minutes IS NOT NULL AND NOT unbalanced")
        .groupBy("otv", "period_start")
        .agg(
            expr("count(*) AS overrides"),
            expr("count_if(ti < k) AS lowered"),
            expr("count_if(ti > k) AS raised"),
            expr("count_if(k IS NULL) AS unweighted"),
            expr("count_if(ti = 0) AS zeroed"),
            expr("coalesce(sum(k - ti), 0) AS minutes_removed"),
        )
    )


def penalty_correction(inputs: Inputs, months: Months) -> DataFrame:
    """Compare applied deductions with deductions based on the incidents' actual open time.

    Returns one row per component, owner and month where the two differ. A positive `correction` is
    owed to the owner; a single unbalanced incident can make it many times the monthly pay.
    """
    incidents = downtime.select_issues(
        inputs, issues.is_chargeable(inputs.rules), ["pkey"]
    )
    true_minutes = true_minutes_in_work(inputs, months).withColumns(
        {"in_work_minutes": col("true_minutes"), "last_close": lit(None)}
    )
    components = ledger.get_penalty_components(inputs)
    applied_deductions = ledger.penalty_deductions(
        inputs, ledger.compute_penalty_minutes(inputs, months), components
    )
    true_deductions = ledger.penalty_deductions(
        inputs, true_minutes.join(incidents, "issue_id"), components
    )
    return (
        applied_deductions.withColumn("is_real", lit(False))
        .union(true_deductions.withColumn("is_real", lit(True)))
        .groupBy("component", "person_uid", "period_start")
        .agg(
            expr("coalesce(sum(bonus) FILTER (WHERE NOT is_real), 0) AS deducted"),
            expr("coalesce(sum(bonus) FILTER (WHERE is_real), 0) AS true_deduction"),
        )
        .withColumn("correction", col("true_deduction") - col("deducted"))
        .filter(F.abs("correction") > BALANCE_TOLERANCE)
    )


def assignee_at_close(inputs: Inputs) -> DataFrame:
    """Return the assignee as of each close; deadline pay goes to the current assignee instead."""
    close_edits = history.get_step_edits(inputs).filter("closes > 0")
    closes = close_edits.selectExpr("issue_id", "changed_at AS closed").distinct()
    assignees = issues.get_all_issues(inputs).select("issue_id", "assignee")
    return with_assignee_as_of(
        skew_join(closes, assignees, "issue_id"), inputs, "closed"
    ).selectExpr(
        "issue_id",
        "closed",
        "holder",
        "assignee",
        "NOT holder <=> assignee AS reassigned",
    )


def misdirected_deadline_pay(inputs: Inputs, months: Months) -> DataFrame:
    """Sum the rewards and fines that went to someone other than the assignee at close time."""
    closes = deadlines.get_priced_closes(inputs, months)
    payments = closes.select("issue_id", "closed", "assignee", "issue_price")
    return (
        with_assignee_as_of(payments, inputs, "closed")
        .filter("NOT holder <=> assignee")
        .groupBy("assignee", "holder", month_of("closed").alias("period_start"))
        .agg(
            count("*").alias("closes"),
            pay.coalesce_zero(F.sum("issue_price")).alias("pay"),
        )
    )


def payout_audit_sample(
    inputs: Inputs, months: Months, seed: int = 0, size: int = 10
) -> DataFrame:
    """Draw a stratified sample of each month's regular, negative and unpriced piece-rate payments.

    Rows are ranked by a seeded hash of their key, so the sample is deterministic for a given
    seed. `weight` is the number of payments that each sampled row represents.
    """
    bonus = col("bonus")
    strata_cols = ["period_start", "stratum"]
    stratum = (
        when(bonus.isNull(), "unpriced")
        .when(bonus < NEGATIVE_PAY_THRESHOLD, "negative")
        .otherwise("regular")
    )
    payments = _get_piece_rate_payments(inputs, months).withColumn("stratum", stratum)
    key_hash = xxhash64(lit(seed), "period_start", "component", "issueid")
    sample = get_top_n_per_group(
        payments, strata_cols, [key_hash, "component", "issueid"], size
    )
    stratum_sizes = payments.groupBy(*strata_cols).agg(count("*").alias("stratum_rows"))
    return sample.join(stratum_sizes, strata_cols).select(
        "period_start",
        "component",
        "issueid",
        "stratum",
        "person_uid",
        "bonus",
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(size))).alias("weight"),
    )


def _get_piece_rate_payments(inputs: Inputs, months: Months) -> DataFrame:
    return ledger.build_enrolled_piece_rate_entries(
        inputs, ledger.compute_piece_rate_minutes(inputs, months)
    )
