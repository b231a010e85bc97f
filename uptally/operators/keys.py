"""Uniqueness checks for lookup keys.

Lookups resolve duplicate keys deterministically, so pay is still defined, but the selected value
may not be the intended one. Runs therefore report duplicate keys before publishing pay.
"""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from uptally.session import meanwhile
from uptally.sources.inputs import Inputs

log = logging.getLogger(__name__)

KEY_RULES = (
    "responsible",
    "override",
    "tariff",
    "component_name",
    "username",
    "service",
)

_KEY_COLUMN_TYPES = {"key_id": "bigint", "key_code": "int", "key_name": "string"}


class DuplicateKeysError(ValueError):
    """Raised when duplicate lookup keys are found in strict mode."""


def find_duplicate_keys(inputs: Inputs, *key_rules: str) -> DataFrame:
    """Return the row count and distinct value count for each rule and duplicate key."""
    rule_dfs = [_get_rows_for_key_rule(inputs, rule) for rule in key_rules or KEY_RULES]
    return (
        reduce(DataFrame.unionByName, rule_dfs)
        .groupBy("rule", *_KEY_COLUMN_TYPES)
        .agg(count("*").alias("n_rows"), count_distinct("value").alias("n_values"))
        .filter("n_rows > 1")
    )


def check_unique_keys(inputs: Inputs, *key_rules: str) -> None:
    """Handle duplicate keys according to `Rules.on_repeated_keys`: warn, fail or ignore."""
    mode = inputs.rules.on_repeated_keys
    if mode != "ignore":
        report_duplicate_keys(
            find_duplicate_keys(inputs, *key_rules), strict=mode == "fail"
        )


def check_keys_in_background(
    inputs: Inputs, *key_rules: str
) -> AbstractContextManager[None]:
    """Run `check_unique_keys` concurrently with a `with` block and wait for it on exit.

    The block must not publish any output.
    """
    return meanwhile(inputs.spark, lambda: check_unique_keys(inputs, *key_rules))


def report_duplicate_keys(duplicates: DataFrame, strict: bool) -> None:
    """Log the number of duplicate keys per rule, or raise `DuplicateKeysError` if `strict`."""
    counts_by_rule = sorted(duplicates.groupBy("rule").count().collect())
    if counts_by_rule:
        message = "repeated lookup keys: " + ", ".join(
            f"{n} {rule}" for rule, n in counts_by_rule
        )
        if strict:
            raise DuplicateKeysError(message)
        log.warning("%s; key_validation lists them", message)


def _get_rows_for_key_rule(inputs: Inputs, rule: str) -> DataFrame:
    def select_key_values(df: DataFrame, value_expr: str, **key_cols: str) -> DataFrame:
        key_exprs = [
            f"CAST({key_cols.get(k, 'NULL')} AS {dtype}) AS {k}"
            for k, dtype in _KEY_COLUMN_TYPES.items()
        ]
        non_null = df.dropna(subset=list(key_cols.values()))
        return non_null.selectExpr(
            f"'{rule}' AS rule", *key_exprs, f"string({value_expr}) AS value"
        )

    def get_custom_field(field_id: int) -> DataFrame:
        return inputs["customfieldvalue"].filter(col("customfield") == field_id)

    rules = inputs.rules
    match rule:
        case "responsible":
            return select_key_values(
                get_custom_field(rules.responsible_field), "stringvalue", key_id="issue"
            )
        case "override":
            # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
            return select_key_values(
                get_custom_field(rules.override_field),
                "numbervalue + 0",
                key_id="issue",
            )
        case "tariff":
            tariffs = inputs["sla_factor"]
            return select_key_values(
                tariffs, "factor + 0", key_id="component_id", key_code="priority_id"
            )
        case "component_name":
            return select_key_values(inputs["component"], "id", key_name="cname")
        case "username":
            return select_key_values(inputs["userbase"], "id", key_name="username")
        case "service":
            return select_key_values(
                inputs["sla_owner"], "owner_id", key_name="check_name"
            )
    raise ValueError(f"no such key rule: {rule}")
