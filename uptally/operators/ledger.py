"""Build bonus ledger entries for each pay scheme, for any number of months in one query plan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from uptally.functions import pay
from uptally.functions.text import ledger_label, name_matches
from uptally.functions.times import to_timestamp_ntz
from uptally.operators import downtime, issues, outages, tariffs
from uptally.operators.calendars import explode_months
from uptally.operators.joins import skew_join
from uptally.periods import Months
from uptally.rules import Rules
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

LEDGER_SCHEMA = (
    "date_uid timestamp_ntz, person_uid bigint, issuetype_uid string, bonustype_uid int, "
    "bonus double, issueid bigint, period_start date, component string"
)

# Labels and sentinel values that payroll expects. Only the piece-rate prefix has a trailing space.
MONTH_LABEL = "type of: month bonus"
PENALTY_PREFIX = "type of:"
PIECE_RATE_PREFIX = "type of: "
NO_ISSUE_ID = -1
NO_CLOSE_DATE = date(1899, 12, 31)

_PIECE_WORK_COLUMNS = ["pkey", "otv", *downtime.PRICE_COLUMNS]


def compute_penalty_minutes(inputs: Inputs, months: Months) -> DataFrame:
    """Compute the issue minutes used for penalty deductions."""
    return downtime.compute_issue_minutes(
        inputs, issues.is_chargeable(inputs.rules), months, ["pkey"]
    )


def compute_piece_rate_minutes(inputs: Inputs, months: Months) -> DataFrame:
    """Compute the issue minutes used for piece-rate pricing."""
    return downtime.compute_issue_minutes(
        inputs, issues.is_piece_work(inputs.rules), months, _PIECE_WORK_COLUMNS
    )


def compute_penalty_and_piece_rate_minutes(
    inputs: Inputs, months: Months
) -> tuple[DataFrame, DataFrame]:
    """Compute penalty and piece-rate minutes in a single pass over the change log."""
    is_chargeable = issues.is_chargeable(inputs.rules)
    is_piece_work = issues.is_piece_work(inputs.rules)
    detail_cols = [*_PIECE_WORK_COLUMNS, "resolution"]
    minutes = downtime.compute_issue_minutes(
        inputs, is_chargeable | is_piece_work, months, detail_cols
    )
    materialized = materialize(minutes, "pay-minutes")
    return materialized.filter(is_chargeable), materialized.filter(is_piece_work)


def build_penalty_entries(
    inputs: Inputs, months: Months, minutes: DataFrame, component: str | None = None
) -> DataFrame:
    """Build each owner's share of a component's full pay, along with per-incident deductions."""
    paid = get_penalty_components(inputs, component)
    return build_penalty_base_entries(inputs, months, paid).unionByName(
        penalty_deductions(inputs, minutes, paid)
    )


def get_penalty_components(inputs: Inputs, name: str | None = None) -> DataFrame:
    """Return the penalty scheme's components with their `scaled` and `guaranteed` pay."""
    scheme_components = tariffs.get_scheme_components(
        inputs, inputs.rules.penalty_sla_type, name
    )
    return tariffs.with_amounts(scheme_components, inputs, "scaled", "guaranteed")


def build_penalty_base_entries(
    inputs: Inputs, months: Months, paid: DataFrame
) -> DataFrame:
    """Build one monthly share of the full pay per distinct owner, joined on component name."""
    rules = inputs.rules
    owners = (
        tariffs.get_scheme_owners(inputs, rules.penalty_sla_type)
        .drop("component_id")
        .distinct()
    )
    share = pay.owner_share(col("scaled") + col("guaranteed"), col("owners"))
    owner_months = explode_months(skew_join(owners, paid, "component"), months)
    return _build_month_entries(owner_months, rules.tracker_bonus_type, share)


def penalty_deductions(
    inputs: Inputs, minutes: DataFrame, paid: DataFrame
) -> DataFrame:
    """Build one deduction per incident and owner row, joined on component id."""
    rules = inputs.rules
    incidents = downtime.charge_downtime(minutes, inputs, paid)
    owners = tariffs.get_scheme_owners(inputs, rules.penalty_sla_type).drop("component")
    penalty = pay.incident_penalty(col("ti"), col("scaled"), col("owners"), rules)
    owner_incidents = skew_join(incidents, owners, "component_id")
    return _build_issue_entries(
        owner_incidents, PENALTY_PREFIX, rules.tracker_bonus_type, penalty
    )


def build_piece_rate_entries(
    inputs: Inputs, minutes: DataFrame, scope: DataFrame
) -> DataFrame:
    """Build piece-rate entries for each issue's responsible person, retaining `component_id`."""
    return _build_issue_entries(
        issues.with_person_uid(
            downtime.price_piece_work(minutes, inputs, scope), inputs, "otv"
        ),
        PIECE_RATE_PREFIX,
        inputs.rules.tracker_bonus_type,
        col("price"),
        "component_id",
    )


def build_enrolled_piece_rate_entries(inputs: Inputs, minutes: DataFrame) -> DataFrame:
    """Build piece-rate entries for the components enrolled in that scheme in the owner table."""
    enrolled = tariffs.get_scheme_components(
        inputs, inputs.rules.piece_rate_sla_type
    ).drop("owners")
    return build_piece_rate_entries(inputs, minutes, enrolled).drop("component_id")


def build_fixed_entries(
    inputs: Inputs, months: Months, pattern: str | None = None
) -> DataFrame:
    """Split a component's fixed amount across its owner rows, once per name listed for its id."""
    owners = tariffs.get_scheme_owners(inputs, inputs.rules.fixed_sla_type)
    component_names = owners.select("component_id", "component").dropna().distinct()
    if pattern is not None:
        component_names = component_names.filter(
            name_matches(col("component"), pattern, inputs.rules)
        )
    amounts = tariffs.with_amounts(
        tariffs.count_owners(owners, "component_id"), inputs, "fixed_amount"
    )
    priced = component_names.join(amounts, "component_id")
    owner_months = explode_months(
        skew_join(owners.drop("component"), priced, "component_id"), months
    )
    share = pay.owner_share(col("fixed_amount"), col("owners"))
    return _build_month_entries(owner_months, inputs.rules.fixed_bonus_type, share)


def compute_monthly_service_downtime(
    inputs: Inputs, months: Months, outage_pairs: DataFrame
) -> DataFrame:
    """Return the owner and total `down_seconds` for every service and month.

    `outage_pairs` is the output of `get_service_outages`.
    """
    service_months = explode_months(tariffs.get_monitored_services(inputs), months)
    return service_months.join(
        outages.sum_paired_downtime(outage_pairs),
        ["check_name", "period_start"],
        "left",
    )


def build_uptime_entries(monthly_downtime: DataFrame, rules: Rules) -> DataFrame:
    """Build uptime bonus entries from the output of `compute_monthly_service_downtime`.

    The bonus is null for a month with no paired outage.
    """
    bonus = pay.uptime_bonus(col("down_seconds"), rules)
    renamed = monthly_downtime.withColumnRenamed("check_name", "component")
    return _build_month_entries(renamed, rules.uptime_bonus_type, bonus)


def _build_month_entries(rows: DataFrame, bonus_type: int, bonus: Column) -> DataFrame:
    booked_at = to_timestamp_ntz("period_start")
    issue_id = lit(NO_ISSUE_ID).cast("long")
    return _build_entries(
        rows, booked_at, lit(MONTH_LABEL), bonus_type, bonus, issue_id
    )


def _build_issue_entries(
    rows: DataFrame, prefix: str, bonus_type: int, bonus: Column, *extra_cols: str
) -> DataFrame:
    booked_at = coalesce("last_close", to_timestamp_ntz(NO_CLOSE_DATE))
    label = ledger_label(prefix, col("pkey"))
    return _build_entries(
        rows, booked_at, label, bonus_type, bonus, col("issue_id"), *extra_cols
    )


def _build_entries(
    rows: DataFrame,
    booked_at: Column,
    label: Column,
    bonus_type: int,
    bonus: Column,
    issue_id: Column,
    *extra_cols: str,
) -> DataFrame:
    return rows.select(
        booked_at.alias("date_uid"),
        "person_uid",
        label.alias("issuetype_uid"),
        lit(bonus_type).alias("bonustype_uid"),
        bonus.alias("bonus"),
        issue_id.alias("issueid"),
        "period_start",
        "component",
        *extra_cols,
    )
