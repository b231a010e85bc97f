"""Compute weighted downtime, availability and piece-rate prices from minutes in work.

`k` is an issue's minutes multiplied by its priority factor. `ti` is its charged downtime: the
override if there is one, otherwise `k`. `q` is a component's availability in a period.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from uptally.functions import pay
from uptally.functions.times import to_timestamp_ntz
from uptally.operators import issues, tariffs
from uptally.operators.history import get_step_edits
from uptally.operators.joins import skew_join
from uptally.operators.minutes import compute_minutes_in_work
from uptally.periods import Period
from uptally.rules import Rules
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

COMPONENT_PERIOD_KEY = ["component_id", "period_start", "period_end"]
# Issue columns required by `price_piece_work`.
PRICE_COLUMNS = ["issuetype", "issue_type"]


def compute_issue_minutes(
    inputs: Inputs,
    condition: Column,
    periods: Iterable[Period],
    details: Sequence[str] = (),
) -> DataFrame:
    """Compute minutes in work per period for the issues matching `condition`."""
    return compute_minutes_in_work(
        select_issues(inputs, condition, details), get_step_edits(inputs), periods
    )


def select_issues(
    inputs: Inputs, condition: Column, details: Sequence[str] = ()
) -> DataFrame:
    """Filter typed issues and select the columns `charge_downtime` needs, plus `details`.

    `details` may include `otv` in addition to the issue's own columns.
    """
    issues_df = issues.with_override(
        issues.get_typed_issues(inputs).filter(condition), inputs
    )
    if "otv" in details:
        issues_df = issues.with_responsible(issues_df, inputs)
    return issues_df.select("issue_id", "priority", "override_minutes", *details)


def charge_downtime(
    minutes_df: DataFrame, inputs: Inputs, scope_df: DataFrame | None = None
) -> DataFrame:
    """Add `factor`, `k` and `ti` to the output of `compute_issue_minutes`.

    Each of an issue's components in `scope_df` is charged the full downtime.
    """
    joined_df = issues.join_components(minutes_df, inputs, scope_df)
    return _with_weighted_downtime(tariffs.with_priority_factor(joined_df, inputs))


def compute_incident_downtime(
    inputs: Inputs,
    periods: Iterable[Period],
    scope_df: DataFrame | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return charged downtime with one row per incident, component and period."""
    minutes_df = compute_issue_minutes(
        inputs, issues.is_chargeable(inputs.rules), periods, details
    )
    return charge_downtime(minutes_df, inputs, scope_df)


def compute_availability(downtime_df: DataFrame, rules: Rules) -> DataFrame:
    """Compute `incidents`, `downtime` and `q` per component and period.

    Issues without a priority factor add no weighted downtime.
    """
    totals_df = downtime_df.groupBy(*COMPONENT_PERIOD_KEY).agg(
        count("*").alias("incidents"), F.sum("ti").alias("downtime")
    )
    return totals_df.withColumn("q", pay.availability(col("downtime"), rules))


def with_availability(downtime_df: DataFrame, rules: Rules) -> DataFrame:
    """Add the availability `q` for each row's component and period.

    A window would shuffle all rows of a catch-all component into one partition, so the rows are
    materialized once, aggregated, and joined back to the totals.
    """
    materialized_df = materialize(downtime_df, "downtime")
    availability_df = compute_availability(materialized_df, rules).select(
        *COMPONENT_PERIOD_KEY, "q"
    )
    return skew_join(materialized_df, availability_df, COMPONENT_PERIOD_KEY, "left")


def price_piece_work(
    minutes_df: DataFrame, inputs: Inputs, scope_df: DataFrame
) -> DataFrame:
    """Charge piece work as in `charge_downtime`, and add `issue_max_price` and `price`.

    A change is payable only once closed, and its minutes have zero weight. Work with a maximum
    price of 0 is filtered out, but still lowers the availability that scales the other prices.
    """
    rules = inputs.rules
    is_incident = issues.is_incident(rules)
    is_change = issues.is_change(rules)
    is_open_change = is_change & (col("first_close") >= to_timestamp_ntz("period_end"))
    payable_df = minutes_df.filter(~coalesce(is_open_change, lit(False)))

    tariffs_df = tariffs.with_amounts(
        scope_df, inputs, "target", "incident_price", "change_price"
    )
    joined_df = tariffs.with_priority_factor(
        issues.join_components(payable_df, inputs, tariffs_df), inputs
    )
    factor = when(is_incident, col("factor")).when(is_change, 0.0)
    max_price = when(is_incident, col("incident_price")).when(
        is_change, col("change_price")
    )
    charged_df = _with_weighted_downtime(
        joined_df.withColumns({"factor": factor, "issue_max_price": max_price})
    )
    availability_df = with_availability(
        charged_df.drop("incident_price", "change_price"), rules
    )

    price = pay.issue_price(
        col("issue_type") == rules.change_name,
        col("issue_max_price"),
        pay.normalized_quality(col("q"), col("target")),
    )
    return availability_df.filter(~col("issue_max_price").eqNullSafe(0.0)).withColumn(
        "price", price
    )


def _with_weighted_downtime(df: DataFrame) -> DataFrame:
    weighted_minutes = col("factor") * col("in_work_minutes")
    return df.withColumns(
        {
            "k": weighted_minutes,
            "ti": pay.charged_downtime(weighted_minutes, col("override_minutes")),
        }
    )
