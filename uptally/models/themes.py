"""Identify recurring problems by grouping incidents on their normalized summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from uptally.functions import pay
from uptally.operators import downtime, issues, tariffs
from uptally.operators.joins import skew_join
from uptally.operators.ranking import compute_value_ranks
from uptally.periods import Months
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

# Known summary prefixes, such as '[prod]' or 'URGENT:'. Others are kept: they may name what failed.
TAG_PATTERN = r"(?:urgent|critical|important|alert|asap|prod|staging|test|re|fwd?|срочно|важно|внимание)"
LEADING_TAGS_PATTERN = (
    rf"(?U)^(?:\s*(?:\[\s*{TAG_PATTERN}\s*\]|{TAG_PATTERN}[:!]+))+(?=\W*\p{{L}})"
)
# Strip a location only if it is a standalone clause: 'office is flooded' describes a problem.
LOCATION_PATTERN = (
    r"(?:(?:north|south|east|west|hill|main)\s+)?(?:annex|depot|dock|office|room|warehouse|yard)"
    r"|(?:каб\.?|кабинет|офис|склад|цех)(?:\s+\w+[иоы]й)?"
)
# The same rule applies to file paths and ticket-handling remarks.
REMARK_PATTERN = (
    r"path\s+[a-z]:\\\S*|copied|duplicate|see\s+notes?|(?:first|second)\s+line"
)
LOCATION_OR_REMARK_PATTERN = (
    rf"(?U)[,;(\\\t\n]\s*(?:(?:{LOCATION_PATTERN})(?:\s*\d[\w-]*|\s+\p{{L}})?|{REMARK_PATTERN})"
    r"(?= *(?:$|[^\w -]))"
)
# A token with a digit or an underscore is a host, a room or a count. Strip it along with its domain
# and any preceding preposition.
IDENTIFIER_PATTERN = (
    r"(?U)(\b(on|at|in|на|в)\s+)?(?<![\w-])[\w-]*[\d_][\w-]*(?:\.[\w-]+)*"
)
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*(?:['-]\p{L}[\p{L}\p{M}]*)*"
# Stop words that indicate recurrence without identifying the problem.
RECURRENCE_WORDS = ("again", "still", "опять", "снова")


def recurring_incident_themes(
    inputs: Inputs, months: Months, min_incidents: int = 2
) -> DataFrame:
    """Group incidents by normalized summary and rank the groups by downtime.

    Each `theme` is a full `normalize_summary` result: subject and symptom, regardless of location.
    It needs at least `min_incidents` incidents, independent of the rest of the data. All other
    incidents are aggregated under a null theme with no `place`. Unbalanced minutes add no downtime.
    """
    scope = tariffs.with_amounts(
        issues.components(inputs).drop("component"), inputs, "scaled"
    )
    charged = downtime.compute_incident_downtime(
        inputs, months, scope, ["summary", "created"]
    )
    valid_downtime = expr("if(unbalanced, override_minutes, ti)")
    facts = materialize(
        charged.select(
            "issue_id",
            "component_id",
            "created",
            normalize_summary(col("summary")).alias("text"),
            valid_downtime.alias("downtime"),
            pay.downtime_cost(valid_downtime, col("scaled"), inputs.rules).alias(
                "cost"
            ),
        ),
        "incident-texts",
    )
    text_counts = facts.groupBy("text").agg(
        count_distinct("issue_id").alias("incidents")
    )
    is_recurring = (col("incidents") >= min_incidents) & (col("text") != "")
    recurring_texts = text_counts.filter(is_recurring).selectExpr(
        "text", "text AS theme"
    )

    themes = materialize(
        skew_join(facts, recurring_texts, "text", "left")
        .groupBy("theme")
        .agg(
            count_distinct("issue_id").alias("incidents"),
            count_distinct("component_id").alias("components"),
            pay.coalesce_zero(F.sum("downtime")).alias("downtime"),
            pay.coalesce_zero(F.sum("cost")).alias("cost"),
            F.min("created").alias("first_seen"),
            F.max("created").alias("last_seen"),
        ),
        "themes",
    )
    # Ranks are ascending, so negate the downtime to rank the worst theme first.
    scored = themes.withColumn("score", when(isnotnull("theme"), -col("downtime")))
    ranks = compute_value_ranks(scored.filter("score IS NOT NULL"), [], "score")
    ranked = skew_join(scored, ranks, "score", "left").withColumn(
        "place", col("below") + 1
    )
    return ranked.select("place", *themes.columns).orderBy(
        asc_nulls_last("place"), "theme"
    )


def normalize_summary(summary: Column) -> Column:
    """Lowercase a summary and strip tags, locations, hosts and numbers.

    For example, 'URGENT: Tunnel is slow again on vpn7, dock 2' becomes 'tunnel is slow'.
    Unrecognised tags, locations and remarks are kept, so they produce a different result.
    """
    text = lower(coalesce(summary, lit("")))
    for pattern in (
        LEADING_TAGS_PATTERN,
        LOCATION_OR_REMARK_PATTERN,
        IDENTIFIER_PATTERN,
    ):
        text = regexp_replace(text, pattern, " ")
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return array_join(F.filter(words, lambda word: ~word.isin(*RECURRENCE_WORDS)), " ")
