"""Lookup tables for choosing report parameters and interpreting report results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)

from uptally.functions.text import name_key, name_matches
from uptally.functions.times import backfill_horizon, format_ymd, month_bounds
from uptally.operators import issues, tariffs
from uptally.operators.joins import skew_join
from uptally.sources.inputs import Inputs


def max_money(inputs: Inputs, component: str | None = None) -> DataFrame:
    """Return each component's monthly pay with no downtime, or 0 for an unknown component name."""
    selected_components = issues.components(inputs, component)
    if component is not None and selected_components.isEmpty():
        selected_components = inputs.spark.range(1).select(
            lit(None).cast("long").alias("component_id"),
            lit(component).alias("component"),
        )
    component_amounts = tariffs.with_amounts(
        selected_components, inputs, "scaled", "guaranteed"
    )
    return component_amounts.selectExpr(
        "component_id", "component", "scaled + guaranteed AS max_money"
    )


def project_components(inputs: Inputs, project: int) -> DataFrame:
    """Return the sorted component names of a project."""
    return (
        inputs["component"]
        .filter(col("project") == project)
        .select("cname")
        .orderBy("cname")
    )


def group_members(inputs: Inputs, group: str) -> DataFrame:
    """Return the usernames in a group, including duplicates."""
    return (
        inputs["membershipbase"].filter(col("group_name") == group).select("user_name")
    )


def default_period(inputs: Inputs) -> DataFrame:
    """Return the default period and backfill horizon for each date with tracker activity."""
    activity_dates = (
        inputs["changegroup"].selectExpr("date(created) AS as_of").distinct()
    )
    return with_default_period(activity_dates)


def with_default_period(df: DataFrame, as_of: str = "as_of") -> DataFrame:
    """Add the previous month's bounds (`def_ddate`, `def_ddatee`) and the `horizon` for `as_of`."""
    previous_month_start, current_month_start = month_bounds(add_months(as_of, -1))
    return df.withColumns(
        {
            "def_ddate": previous_month_start,
            "def_ddatee": current_month_start,
            "horizon": backfill_horizon(as_of),
            "period_label": format_ymd(previous_month_start),
        }
    )


def component_tariffs(inputs: Inputs) -> DataFrame:
    """Return each component's tariff amounts and the owner counts used to split them."""
    rules = inputs.rules
    keyed_components = issues.components(inputs).withColumn(
        "component", name_key(col("component"), rules)
    )
    tariff_summary = tariffs.with_amounts(keyed_components, inputs, *rules.amount_codes)
    owner_count_specs = {
        "penalty_owners": (rules.penalty_sla_type, "component"),
        "fixed_owners": (rules.fixed_sla_type, "component_id"),
    }
    for col_name, (sla_type, join_key) in owner_count_specs.items():
        owner_counts = tariffs.count_owners(
            tariffs.get_scheme_owners(inputs, sla_type), join_key
        )
        joined = skew_join(tariff_summary, owner_counts, join_key, "left")
        tariff_summary = joined.withColumn(col_name, greatest("owners", lit(1))).drop(
            "owners"
        )
    return tariff_summary.select(
        "component_id", *rules.amount_codes, *owner_count_specs
    )


def component_pattern_match(inputs: Inputs, patterns: Sequence[str]) -> DataFrame:
    """Return the fixed-scheme components matching each name pattern, with matched row counts.

    As in SQL LIKE, '%' matches any sequence of characters and '_' matches a single character.
    """
    rules = inputs.rules
    owners = tariffs.get_scheme_owners(inputs, rules.fixed_sla_type)
    match_counts = [
        struct(lit(pattern), count_if(name_matches(col("component"), pattern, rules)))
        for pattern in dict.fromkeys(patterns)
    ]
    match_counts_array = array(*match_counts).cast(
        "array<struct<pattern: string, matched_rows: bigint>>"
    )
    return (
        owners.filter("component_id IS NOT NULL")
        .groupBy("component_id")
        .agg(match_counts_array.alias("matches"), count("*").alias("owner_rows"))
        .select("component_id", "owner_rows", inline("matches"))
        .filter("matched_rows > 0")
        .select("pattern", "component_id", "matched_rows", "owner_rows")
    )


def issue_facts(inputs: Inputs) -> DataFrame:
    """Build one denormalized row per issue: labels, components, responsible person and override."""
    issue_components = skew_join(
        issues.get_component_links(inputs), issues.components(inputs), "component_id"
    )
    sorted_components = sort_array(collect_list(struct("component_id", "component")))
    component_names = issue_components.groupBy("issue_id").agg(
        sorted_components["component"].alias("components")
    )

    facts = issues.get_all_issues(inputs).join(component_names, "issue_id", "left")
    facts = issues.with_override(issues.with_responsible(facts, inputs), inputs)
    facts = issues.with_person_uid(facts, inputs, "otv")
    labels = {
        "issuetype": "issue_type",
        "priority": "priority_name",
        "issuestatus": "status_name",
    }
    for kind, label in labels.items():
        facts = issues.with_label(facts, inputs, kind, label)
    return facts.select(
        "issue_id",
        *labels.values(),
        coalesce("components", array()).alias("components"),
        "otv",
        "person_uid",
        "override_minutes",
    )
