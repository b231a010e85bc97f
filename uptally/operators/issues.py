"""Issue filters and lookups for labels, components, custom fields and users.

When manually maintained data has multiple values for a key, lookups take the maximum value or
the minimum id, so results never depend on row order.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from uptally.functions.text import name_key
from uptally.operators.joins import skew_join
from uptally.rules import Rules
from uptally.sources.inputs import Inputs

# Maximum number of codes to inline as literals in the query plan instead of joining.
INLINE_CODES = 200

_first_codes_cache: WeakKeyDictionary[DataFrame, list[Row]] = WeakKeyDictionary()


def get_all_issues(inputs: Inputs) -> DataFrame:
    """Return the issues table with `id` renamed to `issue_id`, the key used downstream."""
    return inputs["issues"].withColumnRenamed("id", "issue_id")


def is_not_rejected(rules: Rules) -> Column:
    """Match issues that were not rejected, including unresolved ones."""
    return ~col("resolution").eqNullSafe(rules.rejected_resolution)


def is_resolved(rules: Rules) -> Column:
    """Match resolved issues, excluding rejected ones."""
    return col("resolution") != rules.rejected_resolution


def is_incident(rules: Rules) -> Column:
    return col("issuetype") == rules.incident_type


def is_change(rules: Rules) -> Column:
    return col("issuetype") == rules.change_type


def is_non_rejected_incident(rules: Rules) -> Column:
    return is_incident(rules) & is_not_rejected(rules)


def get_typed_issues(inputs: Inputs) -> DataFrame:
    """Return issues of a known type, adding the type name as `issue_type` for the pay filters."""
    return with_label(
        get_all_issues(inputs), inputs, "issuetype", "issue_type", "inner"
    )


def is_chargeable(rules: Rules) -> Column:
    """Match typed issues that reduce availability: all non-rejected incidents."""
    return (col("issue_type") == rules.incident_name) & is_not_rejected(rules)


def is_resolved_incident(rules: Rules) -> Column:
    return (col("issue_type") == rules.incident_name) & is_resolved(rules)


def is_piece_work(rules: Rules) -> Column:
    """Match typed issues that earn a piece rate: resolved incidents and changes."""
    return col("issue_type").isin(rules.incident_name, rules.change_name) & is_resolved(
        rules
    )


def with_label(
    rows: DataFrame, inputs: Inputs, kind: str, label_col: str, how: str = "left"
) -> DataFrame:
    """Add the label for the code in column `kind`: 'issuetype', 'priority' or 'issuestatus'."""
    codes = inputs["issue_codes"]
    if codes not in _first_codes_cache:
        _first_codes_cache[codes] = codes.take(INLINE_CODES + 1)
    labels = {
        row.code: row.pname for row in _first_codes_cache[codes] if row.kind == kind
    }
    if not labels or len(_first_codes_cache[codes]) > INLINE_CODES:
        lookup = codes.filter(col("kind") == kind)
        return skew_join(
            rows,
            lookup.selectExpr(f"code AS {kind}", f"pname AS {label_col}"),
            kind,
            how,
        )
    code = col(kind)
    label = coalesce(
        *(when(code == code_value, pname) for code_value, pname in labels.items())
    )
    return (rows.filter(code.isin(*labels)) if how == "inner" else rows).withColumn(
        label_col, label
    )


def components(inputs: Inputs, name: str | None = None) -> DataFrame:
    """Return each `component_id` and its `component` name, optionally filtered by name."""
    all_components = inputs["component"].selectExpr(
        "id AS component_id", "cname AS component"
    )
    return all_components.filter(matches_optional_name("component", name, inputs.rules))


def matches_optional_name(column: str, name: str | None, rules: Rules) -> Column:
    """Match rows whose `column` has the given name, or all rows if `name` is None."""
    if name is None:
        return lit(True)
    return name_key(col(column), rules) == name_key(lit(name), rules)


def get_component_links(inputs: Inputs) -> DataFrame:
    """Return distinct (`issue_id`, `component_id`) pairs, including orphaned links."""
    links = inputs["nodeassociation"].filter(
        col("association_type") == inputs.rules.component_link
    )
    pairs = links.selectExpr(
        "source_node_id AS issue_id", "sink_node_id AS component_id"
    )
    # Repartition first so that deduplication and the later join to issues share one shuffle.
    return pairs.repartition("issue_id").distinct()


def join_components(
    rows: DataFrame, inputs: Inputs, scope: DataFrame | None = None
) -> DataFrame:
    """Join issue rows to their components in `scope`, which defaults to all existing components.

    `scope` must have one row per `component_id`. Its columns are included in the result.
    """
    scope = components(inputs).select("component_id") if scope is None else scope
    # Issues have few rows, often already partitioned by issue. Only `component_id` is skewed.
    linked = rows.join(get_component_links(inputs), "issue_id")
    return skew_join(linked, scope, "component_id")


def with_responsible(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Add `otv`, the username of the person responsible for the issue."""
    return _with_custom_field(
        rows, inputs, inputs.rules.responsible_field, "stringvalue", "otv"
    )


def with_override(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Add `override_minutes`, the issue's manual downtime override."""
    field_id = inputs.rules.override_field
    return _with_custom_field(rows, inputs, field_id, "numbervalue", "override_minutes")


def _with_custom_field(
    rows: DataFrame, inputs: Inputs, field_id: int, value_col: str, output_col: str
) -> DataFrame:
    field_values = (
        inputs["customfieldvalue"]
        .filter((col("customfield") == field_id) & isnotnull(value_col))
        .groupBy(col("issue").alias("issue_id"))
        .agg(F.max(value_col).alias(output_col))
    )
    return rows.join(field_values, "issue_id", "left")


def with_person_uid(rows: DataFrame, inputs: Inputs, username_col: str) -> DataFrame:
    """Add `person_uid`, the minimum account id for the username, or null if there is no match."""
    accounts = _get_min_id_by_name(inputs["userbase"], "username", inputs.rules).toDF(
        "_name", "person_uid"
    )
    keyed = rows.withColumn("_name", name_key(col(username_col), inputs.rules))
    return skew_join(keyed, accounts, "_name", "left").drop("_name")


def with_component_id(rows: DataFrame, inputs: Inputs, name_col: str) -> DataFrame:
    """Add `component_id`, the minimum id for the name, or null. Expects one row per name."""
    component_ids = _get_min_id_by_name(
        inputs["component"], "cname", inputs.rules
    ).toDF("_name", "component_id")
    keyed = rows.withColumn("_name", name_key(col(name_col), inputs.rules))
    return keyed.join(component_ids, "_name", "left").drop("_name")


def _get_min_id_by_name(df: DataFrame, name_col: str, rules: Rules) -> DataFrame:
    return df.groupBy(name_key(col(name_col), rules)).agg(F.min("id"))


def restrict_to_component(inputs: Inputs, name: str | None) -> Inputs:
    """Filter issues and edits to the named component to avoid shuffling unrelated history."""
    if name is None:
        return inputs
    component_ids = components(inputs, name).select("component_id")
    links = skew_join(
        get_component_links(inputs), component_ids, "component_id", "left_semi"
    )
    issue_ids = links.select("issue_id").distinct()
    filtered_inputs = inputs.with_tables(
        issues=inputs["issues"].join(issue_ids.toDF("id"), "id", "left_semi")
    )
    if inputs.steps is not None:
        return filtered_inputs.with_steps(
            skew_join(inputs.steps, issue_ids, "issue_id", "left_semi")
        )
    edits = skew_join(
        inputs["changegroup"], issue_ids.toDF("issueid"), "issueid", "left_semi"
    )
    return filtered_inputs.with_tables(changegroup=edits)
