"""Shared training data, feature engineering and persistence helpers for the issue models."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, struct

from uptally.models.effects import INTERCEPT
from uptally.operators import history, issues
from uptally.operators.joins import skew_join
from uptally.sources.inputs import Inputs
from uptally.sources.tables import Table

# Feature families that apply to any issue, from coarsest to finest.
FEATURE_FAMILIES = ("urgency", "project", "component", "assignee", "reporter")


def get_closed_issues(inputs: Inputs, condition: Column) -> DataFrame:
    """Return the issues that match `condition` and were ever closed, with `first_close`.

    Status and resolution are dropped to prevent target leakage.
    """
    candidates = (
        issues.get_all_issues(inputs)
        .filter(condition)
        .drop("issuestatus", "resolution", "summary")
    )
    return candidates.join(history.get_first_closes(inputs), "issue_id")


def build_features(
    examples: DataFrame, inputs: Inputs, **extra_features: Column
) -> DataFrame:
    """Return `issue_id`, `family`, `trait`, `share` for `FEATURE_FAMILIES` and `extra_features`."""
    feature_columns = {
        INTERCEPT: lit(""),
        "urgency": to_category("issuetype", "priority"),
        **{name: to_category(name) for name in ("project", "assignee", "reporter")},
        **extra_features,
    }
    feature_map = create_map(
        *chain.from_iterable(
            (lit(name), value) for name, value in feature_columns.items()
        )
    )
    issue_features = examples.select(
        "issue_id", explode(feature_map).alias("family", "trait")
    )
    links = skew_join(
        issues.get_component_links(inputs), examples, "issue_id", "left_semi"
    )
    component_features = skew_join(
        links, links.groupBy("issue_id").count(), "issue_id"
    ).select(
        "issue_id", lit("component"), to_category("component_id"), 1 / col("count")
    )
    return issue_features.withColumn("share", lit(1.0)).union(component_features)


def to_category(*values: Column | str) -> Column:
    """Encode values as a category string, treating null as its own category."""
    return struct(*values).cast("string")


def save_and_reload(model: DataFrame, path: str) -> DataFrame:
    """Write a model table and read it back, so it matches what later runs will load."""
    table = Table(model.sparkSession, path)
    table.overwrite(model)
    return table.read()
