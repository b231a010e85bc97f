"""Predict an incident's priority from its summary. Without a priority, downtime has no weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    ln,
    regexp_extract_all,
    when,
)

from uptally.functions.pay import coalesce_zero
from uptally.functions.times import to_timestamp_ntz
from uptally.models import training
from uptally.operators import issues
from uptally.operators.joins import skew_join
from uptally.periods import DateLike, as_date
from uptally.sources.inputs import Inputs

WORD_PATTERN = r"[\p{L}\p{M}]+"
# Sentinel token added to every summary, so its counts give the class priors.
PRIOR_TOKEN = ""
# Additive smoothing: pseudo-count per word, split across priorities in proportion to their priors.
SMOOTHING = 5.0


def priority_from_summary(inputs: Inputs, target: str, split: DateLike) -> DataFrame:
    """Train on the prioritised incidents from before `split`, save the model, and score the rest.

    Returns each incident's original `priority` and a `suggested_priority`. The model is naive Bayes
    over the summary's words in any script, saved as a table of word counts per priority. With no
    known words it falls back to the most frequent priority. Ties go to the first priority.
    """
    priorities = inputs.rules.priorities
    incidents = issues.get_all_issues(inputs).filter(issues.is_incident(inputs.rules))
    is_train = coalesce(col("priority").isin(*priorities), lit(False)) & (
        col("created") < to_timestamp_ntz(as_date(split))
    )
    class_counts = array(*(count_if(col("priority") == code) for code in priorities))
    word_counts = (
        _tokenize_summaries(incidents.filter(is_train))
        .groupBy("word")
        .agg(class_counts.alias("counts"))
    )
    return predict_priority(
        incidents.filter(~is_train),
        training.save_and_reload(word_counts, target),
        priorities,
    )


def predict_priority(
    incidents: DataFrame, model: DataFrame, priorities: tuple[int, ...]
) -> DataFrame:
    """Score incidents by joining their words to a saved model."""
    prior_row = model.filter(col("word") == PRIOR_TOKEN).first()
    totals = [
        count + 1
        for count in (prior_row.counts if prior_row else [0] * len(priorities))
    ]
    scores = []
    for index, total in enumerate(totals):
        count, prior = col("counts")[index], total / sum(totals)
        factor = when(col("word") == PRIOR_TOKEN, prior).otherwise(
            count / prior + SMOOTHING
        )
        # Decimal sums are order-independent, so identical summaries get identical predictions.
        scores.append(coalesce_zero(F.sum(ln(factor).cast("decimal(18,9)"))))
    words_with_counts = skew_join(_tokenize_summaries(incidents), model, "word", "left")
    scored = words_with_counts.groupBy("issue_id", "priority").agg(
        array(*scores).alias("scores")
    )
    best_position = array_position("scores", array_max("scores")).cast("int")
    prediction = element_at(lit(list(priorities)), best_position)
    return scored.select("issue_id", "priority", prediction.alias("suggested_priority"))


def _tokenize_summaries(incidents: DataFrame) -> DataFrame:
    words = regexp_extract_all(
        expr("lower(coalesce(summary, ''))"), lit(WORD_PATTERN), 0
    )
    distinct_words = array_append(array_distinct(words), PRIOR_TOKEN)
    return incidents.select(
        "issue_id", "priority", explode(distinct_words).alias("word")
    )
