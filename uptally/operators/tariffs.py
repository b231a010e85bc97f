"""Lookups for component rates and owners in the manually maintained pay tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from uptally.functions.pay import coalesce_zero
from uptally.functions.text import name_key
from uptally.operators.issues import matches_optional_name, with_component_id
from uptally.operators.joins import skew_join
from uptally.sources.inputs import Inputs


def with_amounts(df: DataFrame, inputs: Inputs, *amount_names: str) -> DataFrame:
    """Add the requested amounts from `Rules.amount_codes`. Expects few rows per `component_id`.

    Duplicate entries resolve to the maximum. Missing amounts default to 0, except `fixed_amount`,
    which stays null to distinguish a component with no price from one that pays nothing.
    """
    codes = {name: inputs.rules.amount_codes[name] for name in amount_names}
    code = col("priority_id")
    factor = col("factor")
    amounts = (
        inputs["sla_factor"]
        .filter(code.isin(*codes.values()))
        .groupBy("component_id")
        .agg(
            *(
                F.max(when(code == value, factor)).alias(name)
                for name, value in codes.items()
            )
        )
    )
    defaults = {
        name: coalesce_zero(name) for name in amount_names if name != "fixed_amount"
    }
    return df.join(amounts, "component_id", "left").withColumns(defaults)


def with_priority_factor(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add `factor`, the per-minute weight for the row's component and `priority`, or null."""
    weights = (
        inputs["sla_factor"]
        .groupBy("component_id", col("priority_id").alias("priority"))
        .agg(F.max("factor").alias("factor"))
    )
    return skew_join(df, weights, ["component_id", "priority"], "left")


def get_scheme_owners(inputs: Inputs, sla_type: int) -> DataFrame:
    """Return a scheme's owners (`component_id`, `component`, `person_uid`), keeping duplicates."""
    owners = inputs["sla_owner"].filter(col("sla_type") == sla_type)
    component_name = name_key(col("component_info"), inputs.rules).alias("component")
    return owners.select(
        "component_id", component_name, col("owner_id").alias("person_uid")
    )


def count_owners(owners: DataFrame, group_col: str) -> DataFrame:
    """Count owner rows per non-null `component` or `component_id`, as `owners`."""
    return (
        owners.filter(isnotnull(group_col))
        .groupBy(group_col)
        .agg(count("*").alias("owners"))
    )


def get_scheme_components(
    inputs: Inputs, sla_type: int, name: str | None = None
) -> DataFrame:
    """Return a scheme's distinct `component` names with `owners` and a nullable `component_id`.

    The id is looked up by name, not taken from the owner rows.
    """
    owners = get_scheme_owners(inputs, sla_type).filter(
        matches_optional_name("component", name, inputs.rules)
    )
    return with_component_id(count_owners(owners, "component"), inputs, "component")


def get_monitored_services(inputs: Inputs) -> DataFrame:
    """Return each monitored `check_name` with `person_uid`, its minimum owner id across schemes."""
    monitored = inputs["sla_owner"].filter("check_name IS NOT NULL")
    return monitored.groupBy("check_name").agg(F.min("owner_id").alias("person_uid"))


def filter_monitored_services(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Keep rows whose `check_name` matches a monitored service."""
    return skew_join(
        df,
        get_monitored_services(inputs).select("check_name"),
        "check_name",
        "left_semi",
    )
