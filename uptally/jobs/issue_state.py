"""Maintain issue field tables: the current state, upserted in batches, and the version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, inline, struct, when

from uptally.operators import history, versions
from uptally.operators.increments import get_column_bounds, restrict_to_edits
from uptally.sources.inputs import Inputs
from uptally.sources.keyed import KeyedTable, id_range_partition
from uptally.sources.tables import Table

TRACKED_FIELDS = tuple(versions.VERSIONED_FIELDS)
SCHEMA = "issueid bigint, field string, newvalue string, changed_at timestamp_ntz, groupid bigint"

# Sort key that determines the latest change.
RECENCY_COLUMNS = ("changed_at", "groupid", "newvalue")


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        SCHEMA,
        ["issueid", "field"],
        id_range_partition("issueid"),
        RECENCY_COLUMNS,
    )


def merge_issue_state(inputs: Inputs, target: str) -> DataFrame:
    """Upsert the edits from the `changegroup` input into the state table and return the table.

    The most recent change is kept regardless of merge order, so batches can be replayed or arrive
    out of order. Only the issue ID range partitions with changed values are rewritten.
    """
    # Leave the batch unmaterialized so Spark can propagate its ID filter to the change items.
    table = state_table(inputs.spark, target)
    edits = inputs["changegroup"]
    min_id, max_id, partitions = get_column_bounds(
        edits, "id", collect_set(struct(table.part))
    )
    changes = _get_field_changes(restrict_to_edits(inputs, edits, (min_id, max_id)))
    latest_df = changes.groupBy(col("issue_id").alias("issueid"), "field").agg(
        F.max(struct(*RECENCY_COLUMNS)).alias("latest")
    )
    table.merge(
        latest_df.select("issueid", "field", "latest.*"),
        parts={part for (part,) in partitions},
    )
    return table.read()


def publish_issue_versions(inputs: Inputs, target: str) -> DataFrame:
    """Write and return the SCD Type 2 history of issue status, assignee, priority and resolution.

    There is one row per issue and maximal interval in which all four fields are unchanged,
    starting at issue creation.
    """
    return Table(inputs.spark, target).overwrite(versions.issue_versions(inputs))


def _get_field_changes(inputs: Inputs) -> DataFrame:
    """Return one row per edit and changed tracked field, with the maximum `newvalue`.

    Change items are aggregated to one row per edit before the join to avoid shuffling duplicates.
    """
    item = struct("field", "newvalue")
    max_per_field = array(
        *(F.max(when(col("field") == name, item)) for name in TRACKED_FIELDS)
    )
    items = history.get_field_changes(inputs, *TRACKED_FIELDS)
    items_per_edit = items.groupBy("groupid").agg(max_per_field.alias("items"))
    edits = items_per_edit.join(history.get_edit_headers(inputs), "groupid")
    return edits.select("*", inline("items")).filter("field IS NOT NULL")
