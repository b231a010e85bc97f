"""Data quality checks for input errors that silently affect pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from uptally.functions.text import normalize_name
from uptally.operators import history, issues, tariffs
from uptally.operators.joins import flag_matches, skew_join
from uptally.operators.timeline import with_previous
from uptally.sources.inputs import Inputs


def status_history_audit(inputs: Inputs) -> DataFrame:
    """Find issues whose status history makes their in-work minutes unreliable.

    An issue is reported if it has no status changes, a change whose old value differs from the
    previous new value (`broken`), changes with the same timestamp (`tied`), or a latest change
    that does not match its current status (`stale`).
    """
    grouped_changes = history.get_field_changes(inputs, "status").groupBy(
        "groupid", "newvalue", "oldvalue"
    )
    changes = history.join_edit_headers(
        grouped_changes.agg(count("*").alias("copies")), inputs
    )
    timeline = history.build_edit_timeline("newvalue", "oldvalue")

    # Compare the first copy of a change with the previous change, and each duplicate with itself.
    duplicate_count = col("copies") - 1
    breaks_chain = expr("previous IS NOT NULL AND NOT oldvalue <=> previous.newvalue")
    broken_duplicate_count = when(expr("oldvalue <=> newvalue"), 0).otherwise(
        duplicate_count
    )
    issue_stats = (
        with_previous(changes, timeline, "changed_at", "newvalue")
        .groupBy("issue_id")
        .agg(
            F.sum("copies").alias("n_changes"),
            (count_if(breaks_chain) + F.sum(broken_duplicate_count)).alias("broken"),
            (
                expr("count_if(changed_at = previous.changed_at)")
                + F.sum(duplicate_count)
            ).alias("tied"),
            expr("max((changed_at, groupid, newvalue)).newvalue AS last_status"),
        )
    )
    return (
        issues.get_all_issues(inputs)
        .join(issue_stats, "issue_id", "left")
        .fillna(0, ["n_changes", "broken", "tied"])
        .withColumn(
            "stale", expr("n_changes > 0 AND NOT last_status <=> string(issuestatus)")
        )
        .filter("n_changes = 0 OR broken > 0 OR tied > 0 OR stale")
        .select("issue_id", "n_changes", "broken", "tied", "stale")
    )


def loose_name_matches(inputs: Inputs) -> DataFrame:
    """Find unmatched free-text names, with the ID each would match under `Rules.loose_names`."""
    is_responsible_field = col("customfield") == inputs.rules.responsible_field
    unmatched_people = _find_unmatched_names(
        "person",
        inputs["customfieldvalue"].filter(is_responsible_field).select("stringvalue"),
        inputs["userbase"].select("username", "id"),
    )
    unmatched_components = _find_unmatched_names(
        "component",
        inputs["sla_owner"].select("component_info"),
        inputs["component"].select("cname", "id"),
    )
    return unmatched_people.union(unmatched_components)


def _find_unmatched_names(
    kind: str, entered_names: DataFrame, reference_names: DataFrame
) -> DataFrame:
    reference_names = reference_names.toDF("given_name", "id")
    normalized_name = normalize_name(col("given_name")).alias("loose")
    name_counts = (
        entered_names.toDF("given_name").dropna().groupBy("given_name").count()
    )
    unmatched = name_counts.join(
        reference_names.select("given_name").distinct(), "given_name", "left_anti"
    )
    min_ids = reference_names.groupBy(normalized_name).agg(
        F.min("id").alias("loose_id")
    )
    return skew_join(
        unmatched.select("*", normalized_name), min_ids, "loose", "left"
    ).select(
        lit(kind).alias("kind"), "given_name", col("count").alias("n_rows"), "loose_id"
    )


def tariff_gaps(inputs: Inputs) -> DataFrame:
    """Find component and priority pairs whose incidents cost nothing due to a missing weight."""
    rules = inputs.rules
    incidents = issues.get_all_issues(inputs).filter(
        issues.is_non_rejected_incident(rules)
    )
    incident_counts = (
        issues.join_components(issues.with_override(incidents, inputs), inputs)
        .groupBy("component_id", "priority")
        .agg(
            count("*").alias("incidents"),
            count("override_minutes").alias("overridden"),
            F.max("created").alias("last_created"),
        )
    )
    gaps = tariffs.with_priority_factor(incident_counts, inputs).filter(
        "factor IS NULL"
    )
    is_weighted_scheme = col("sla_type").isin(
        rules.penalty_sla_type, rules.piece_rate_sla_type
    )
    paid_components = (
        inputs["sla_owner"].filter(is_weighted_scheme).select("component_id").distinct()
    )
    return flag_matches(gaps, paid_components, "affects_pay").select(
        *incident_counts.columns, "affects_pay"
    )


def find_config_problems(inputs: Inputs) -> DataFrame:
    """Count rows per component and problem in the manually maintained tariff and owner tables."""
    findings = _find_tariff_problems(inputs).union(_find_owner_problems(inputs))
    return findings.groupBy("table_name", "component_id", "problem").agg(
        count("*").alias("n_rows")
    )


def _find_tariff_problems(inputs: Inputs) -> DataFrame:
    rules = inputs.rules
    code = col("priority_id")
    factor = col("factor")
    priorities = (
        inputs["issue_codes"]
        .filter("kind = 'priority'")
        .selectExpr("code AS priority_id")
    )
    tariff_rows = flag_matches(inputs["sla_factor"], priorities, "is_priority")
    checks = {
        "null_value": isnull("component_id") | code.isNull() | factor.isNull(),
        "unknown_code": ~col("is_priority") & ~code.isin(*rules.amount_codes.values()),
        "negative_factor": factor < 0,
        "bad_target": (code == rules.target_code) & (factor >= 1),
    }
    return _build_findings(inputs, "sla_factor", tariff_rows, checks)


def _find_owner_problems(inputs: Inputs) -> DataFrame:
    accounts = inputs["userbase"].selectExpr("id AS owner_id")
    owner_rows = flag_matches(inputs["sla_owner"], accounts, "has_account")
    checks = {
        "null_value": expr(
            "component_id IS NULL OR component_info IS NULL OR sla_type IS NULL OR owner_id IS NULL"
        ),
        "name_mismatch": col("component_info") != col("component"),
        "unknown_owner": isnotnull("owner_id") & ~col("has_account"),
    }
    return _build_findings(inputs, "sla_owner", owner_rows, checks)


def _build_findings(
    inputs: Inputs, table_name: str, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    """Return one row per violation. Checks may use `component`, the canonical component name."""
    is_unknown_component = isnotnull("component_id") & isnull("component")
    all_checks = {**checks, "unknown_component": is_unknown_component}
    violations = array(
        *(when(condition, name) for name, condition in all_checks.items())
    )
    return (
        skew_join(df, issues.components(inputs), "component_id", "left")
        .select(
            lit(table_name).alias("table_name"),
            "component_id",
            explode(violations).alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )
