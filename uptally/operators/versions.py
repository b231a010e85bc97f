"""Point-in-time versions of issue fields, reconstructed from the change log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from uptally.functions.times import floor_div
from uptally.operators import history, issues
from uptally.operators.joins import skew_join
from uptally.operators.timeline import Timeline, with_previous, with_running_values
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

# Maps each change log field name to the issue column that holds its current value.
VERSIONED_FIELDS = {
    "status": "issuestatus",
    "assignee": "assignee",
    "priority": "priority",
    "resolution": "resolution",
}
CHANGE_ORDER = ("changed_at", "groupid", "newvalue", "oldvalue")
VERSIONS_PER_SLICE = 100_000
# Issues with at most this many timestamps skip slicing, which takes ten shuffles instead of one.
SHORT_HISTORY = 20_000


def get_version_starts(inputs: Inputs, *fields: str) -> DataFrame:
    """Return `issue_id`, `valid_from` and `fields` (as strings) at creation and each value change.

    A field takes the new value of its latest change as of that time. Before its first change it
    takes that change's old value; if it never changed, it takes the issue's current value. Null is
    treated as a regular value. `is_first` flags the creation row, which already reflects any
    changes dated before creation.
    """
    short_df, long_df = (
        _detect_version_starts(*subset, fields)
        for subset in _split_histories_by_size(inputs, fields)
    )
    return short_df.union(long_df)


def issue_versions(inputs: Inputs) -> DataFrame:
    """Build the SCD Type 2 history of `VERSIONED_FIELDS`, with one row per issue and version.

    A version is a maximal interval in which none of the fields change. Versions are numbered
    from 1. `valid_to` is exclusive, and null for an issue's latest version.
    """
    short_df, long_df = (
        _build_versions(*subset)
        for subset in _split_histories_by_size(inputs, list(VERSIONED_FIELDS))
    )
    return short_df.union(long_df)


def _split_histories_by_size(
    inputs: Inputs, fields: Sequence[str]
) -> list[tuple[DataFrame, Timeline]]:
    """Split field values into short and long issue histories, each paired with its timeline."""
    field_values = materialize(
        _get_field_values_by_timestamp(inputs, fields), "instants"
    )
    history_sizes = field_values.groupBy("issue_id").count()
    long_history_ids = materialize(
        history_sizes.filter(col("count") > SHORT_HISTORY).drop("count"), "busy-issues"
    )
    timeline = history.build_issue_timeline(time="valid_from")
    return [
        (
            skew_join(field_values, long_history_ids, "issue_id", "left_anti"),
            replace(timeline, short=True),
        ),
        (skew_join(field_values, long_history_ids, "issue_id", "left_semi"), timeline),
    ]


def _get_field_values_by_timestamp(inputs: Inputs, fields: Sequence[str]) -> DataFrame:
    """Return the `value` of each field set at each timestamp, per issue from creation onward."""

    def when_field(field: str, value: Column) -> Column:
        return when(col("field") == field, value)

    def wrap_in_struct(value: Column) -> Column:
        """Wrap a value in a struct so that it is forward-filled even when null."""
        return struct(value.alias("value"))

    def get_initial_value(field: str) -> Column:
        first_change = col(f"first_{field}")
        current_value = col(VERSIONED_FIELDS[field]).cast("string")
        return wrap_in_struct(
            when(first_change.isNull(), current_value).otherwise(first_change.oldvalue)
        ).alias(field)

    def get_latest_value(field: str) -> Column:
        last_change = F.max(when_field(field, col("change")))
        return (
            when(last_change.isNull(), F.max(field))
            .otherwise(wrap_in_struct(last_change.newvalue))
            .alias(field)
        )

    changes = history.join_edit_headers(
        history.get_field_changes(inputs, *fields), inputs
    ).select("issue_id", "field", struct(*CHANGE_ORDER).alias("change"))
    first_changes = changes.groupBy("issue_id").agg(
        *(
            F.min(when_field(field, col("change"))).alias(f"first_{field}")
            for field in fields
        )
    )
    all_issues = issues.get_all_issues(inputs)
    initial_values = all_issues.join(first_changes, "issue_id", "left").select(
        "issue_id", "created", *map(get_initial_value, fields)
    )
    return (
        skew_join(changes, all_issues.select("issue_id", "created"), "issue_id")
        .unionByName(initial_values, allowMissingColumns=True)
        .groupBy(
            "issue_id", greatest("created", "change.changed_at").alias("valid_from")
        )
        .agg(*map(get_latest_value, fields))
    )


def _detect_version_starts(
    field_values: DataFrame, timeline: Timeline, fields: Sequence[str]
) -> DataFrame:
    forward_filled = with_running_values(
        field_values, timeline, latest={field: col(field) for field in fields}
    )
    return (
        with_previous(forward_filled, timeline, *fields)
        .filter(~col("previous").eqNullSafe(struct(*fields)))
        .select(
            "issue_id",
            "valid_from",
            isnull("previous").alias("is_first"),
            *(col(field).value.alias(field) for field in fields),
        )
    )


def _build_versions(field_values: DataFrame, timeline: Timeline) -> DataFrame:
    version_starts = _detect_version_starts(
        field_values, timeline, list(VERSIONED_FIELDS)
    )
    numbered_versions = with_running_values(
        version_starts, timeline, totals={"version": lit(1)}
    )
    negated_version = -col("version")
    reversed_timeline = replace(
        timeline,
        order=[negated_version],
        slice=floor_div(negated_version, VERSIONS_PER_SLICE),
    )
    return with_previous(numbered_versions, reversed_timeline, "valid_from").select(
        "issue_id",
        "version",
        "valid_from",
        col("previous.valid_from").alias("valid_to"),
        *VERSIONED_FIELDS,
    )
