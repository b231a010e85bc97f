"""Column expressions for name matching, normalization and ledger labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, rtrim

from uptally.rules import Rules


def name_matches(name: Column, pattern: str, rules: Rules) -> Column:
    """Match the entire name against a LIKE pattern in which only '%' and '_' are special."""
    escaped = pattern.replace("\\", "\\\\")
    return name.ilike(escaped) if rules.loose_names else name.like(escaped)


def normalize_name(name: Column) -> Column:
    """Lowercase a name and trim trailing spaces."""
    return lower(rtrim(name))


def name_key(name: Column, rules: Rules) -> Column:
    """Return a manually entered name's comparison key, normalized if `rules.loose_names` is set."""
    return normalize_name(name) if rules.loose_names else name


def ledger_label(prefix: str, issue_key: Column) -> Column:
    """Build the issue label for a ledger row; null if the issue key is null."""
    return concat(lit(prefix), issue_key)
