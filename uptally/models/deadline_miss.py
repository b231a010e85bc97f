"""Predict which issues will miss their due date and incur a fine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, floor, greatest, isnotnull, lit, log2

from uptally.functions.times import (
    cast_to_date,
    days_late,
    to_timestamp_ntz,
    minutes_between,
)
from uptally.models import effects, training
from uptally.operators import issues
from uptally.periods import DateLike, as_date
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

# The precision of the Gaussian prior on each coefficient.
L2_PENALTY = 2.0
# Fitting order of the feature families. The strongest are refitted to adjust for the others.
BACKFIT_ORDER = (
    "allowance",
    *training.FEATURE_FAMILIES,
    "allowance",
    "urgency",
    "assignee",
    "allowance",
)


def deadline_miss_model(inputs: Inputs, target: str, split: DateLike) -> DataFrame:
    """Train on the issues closed before `split`, save the model, and score those created since.

    Returns the predicted probability `p_late` and the actual `late` label for each incident and
    change. The model is a logistic regression on the issue's features and the time until its due
    date, saved as a table with one coefficient per feature.
    """
    rules = inputs.rules
    split_ts = to_timestamp_ntz(as_date(split))
    is_eligible = (issues.is_incident(rules) | issues.is_change(rules)) & isnotnull(
        "duedate"
    )
    closed_issues = training.get_closed_issues(inputs, is_eligible)
    is_late = days_late("duedate", "first_close") > 0
    examples = materialize(
        closed_issues.withColumn("late", is_late), "deadline-examples"
    )

    train_df = examples.filter(greatest("created", "first_close") < split_ts)
    labels = train_df.selectExpr("issue_id", "double(late) AS label")
    features = training.build_features(
        examples, inputs, allowance=_time_allowance_feature()
    )
    model = effects.fit_effects(
        labels, features, BACKFIT_ORDER, effects.LOGIT_LINK, 0.5, L2_PENALTY
    )
    margins = effects.margins(features, training.save_and_reload(model, target))
    scored = examples.filter(col("created") >= split_ts).join(margins, "issue_id")
    return scored.select(
        "issue_id", "late", effects.LOGIT_LINK.mean(col("margin")).alias("p_late")
    )


def _time_allowance_feature() -> Column:
    """Cross the issue type with the log2 bucket of minutes from creation to the due date's end."""
    allowed_minutes = minutes_between(
        "created", to_timestamp_ntz(date_add(cast_to_date("duedate"), 1))
    )
    return training.to_category(
        "issuetype", floor(log2(greatest(allowed_minutes, lit(0)) + 1))
    )
