"""Additive models with one effect per feature, stored as a table to allow any number of features.

Each feature (`trait`) belongs to a `family`, such as assignee or component. An issue's features
within one family have equal weights (`share`), so their effects are averaged rather than summed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, ln

from uptally.functions.pay import coalesce_zero
from uptally.operators.joins import skew_join
from uptally.sources.workspace import materialize, release, staged

FEATURE_KEY = ["family", "trait"]
# The intercept is a family with a single feature shared by every issue.
INTERCEPT = "everyone"


@dataclass(frozen=True)
class LinkFunction:
    """A GLM link (`margin`), its inverse (`mean`) and the inverse's derivative at a mean (`slope`)."""

    mean: Callable[[Column], Column]
    margin: Callable[[Column], Column]
    slope: Callable[[Column], Column]


IDENTITY_LINK = LinkFunction(
    lambda margin: margin, lambda mean: mean, lambda mean: lit(1.0)
)
LOGIT_LINK = LinkFunction(
    lambda margin: 1 / (1 + exp(-margin)),
    lambda mean: ln(mean / (1 - mean)),
    lambda mean: mean * (1 - mean),
)


def fit_effects(
    labels: DataFrame,
    features: DataFrame,
    backfit_order: Sequence[str],
    link: LinkFunction,
    prior_label: float,
    shrinkage: float,
) -> DataFrame:
    """Fit a ridge regression to each `issue_id`'s `label`; return `family`, `trait` and `effect`.

    Uses backfitting: each family in `backfit_order` takes one Newton step for all its features at
    once. One pseudo-observation with `prior_label` keeps the model defined even without data.
    """
    smoothed_mean = (coalesce_zero(F.sum("label")) + prior_label) / (count("label") + 1)
    intercept = labels.agg(lit(INTERCEPT), lit(""), link.margin(smoothed_mean))
    effects = intercept.toDF(*FEATURE_KEY, "effect")
    with staged(skew_join(features, labels, "issue_id"), "labelled-traits") as examples:
        for family in backfit_order:
            prediction = link.mean(col("margin"))
            family_df = examples.filter(col("family") == family)
            stats = (
                skew_join(family_df, margins(examples, effects), "issue_id")
                .groupBy(*FEATURE_KEY)
                .agg(
                    F.sum(col("share") * (col("label") - prediction)).alias("pull"),
                    F.sum(col("share") * link.slope(prediction)).alias("stiffness"),
                )
            )
            old_effect = coalesce_zero("effect")
            step = (col("pull") - shrinkage * old_effect) / (
                col("stiffness") + shrinkage
            )
            updated = effects.join(stats, FEATURE_KEY, "full").withColumn(
                "effect", old_effect + coalesce_zero(step)
            )
            previous, effects = effects, materialize(
                updated.select(*effects.columns), "effects"
            )
            release(previous)
    return effects


def margins(features: DataFrame, effects: DataFrame) -> DataFrame:
    """Return each `issue_id`'s weighted sum of effects as `margin`, ignoring unseen features."""
    matched = skew_join(features, effects, FEATURE_KEY)
    return matched.groupBy("issue_id").agg(expr("sum(share * effect) AS margin"))
