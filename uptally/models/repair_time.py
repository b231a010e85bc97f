"""Predict how long a new incident will take to close."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p

from uptally.functions.times import to_timestamp_ntz, minutes_between
from uptally.models import effects, training
from uptally.operators import issues
from uptally.periods import DateLike, as_date
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

# The effect of a person or component with about this many incidents is shrunk by half.
L2_PENALTY = 6.0
PRIOR_REPAIR_MINUTES = 60
# Fitting order of the feature families. The strongest are refitted to adjust for the others.
BACKFIT_ORDER = (*training.FEATURE_FAMILIES, "urgency", "component")


def repair_time_model(inputs: Inputs, target: str, split: DateLike) -> DataFrame:
    """Train on the incidents closed before `split`, save the model, and score those created since.

    Returns the `predicted_minutes` and `actual_minutes` from creation to first close. Repair times
    span orders of magnitude, so the model is a ridge regression on log-transformed times, saved
    as a table with one coefficient per priority, project, component and person.
    """
    split_ts = to_timestamp_ntz(as_date(split))
    examples = materialize(
        training.get_closed_issues(inputs, issues.is_incident(inputs.rules))
        .filter("first_close >= created")
        .withColumn("actual_minutes", minutes_between("created", "first_close")),
        "repair-examples",
    )

    train_df = examples.filter(col("first_close") < split_ts)
    labels = train_df.select("issue_id", log1p("actual_minutes").alias("label"))
    features = training.build_features(examples, inputs)
    prior = math.log1p(PRIOR_REPAIR_MINUTES)
    model = effects.fit_effects(
        labels, features, BACKFIT_ORDER, effects.IDENTITY_LINK, prior, L2_PENALTY
    )
    margins = effects.margins(features, training.save_and_reload(model, target))
    scored = examples.filter(col("created") >= split_ts).join(margins, "issue_id")
    predicted_minutes = greatest(expm1("margin"), lit(0))
    return scored.select(
        "issue_id", "actual_minutes", predicted_minutes.alias("predicted_minutes")
    )
