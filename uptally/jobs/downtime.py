"""Publish the weighted downtime table and restate it when source history changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from uptally.periods import Months
from uptally.plans.availability import weighted_downtime
from uptally.sources.inputs import Inputs
from uptally.sources.tables import Table
from uptally.sources.workspace import materialize

KEY_COLUMNS = ["issue_id", "component_id", "period_start"]


def downtime_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, ["period_start"])


def changes_table(spark: SparkSession, path: str) -> Table:
    """Return the change log table, partitioned by the downtime table version that was restated."""
    return Table(spark, f"{path}/changes", ["restated_version"], gather=False)


def publish_downtime(inputs: Inputs, target: str, months: Months) -> DataFrame:
    """Write and return weighted downtime for the given months, overwriting their partitions."""
    table = downtime_table(inputs.spark, target)
    return table.replace(weighted_downtime(inputs, months), months.partitions)


def restate_downtime(inputs: Inputs, target: str, months: Months) -> DataFrame:
    """Recompute stored downtime for the given months and return the changes that affect pay.

    A change is an 'insert', a 'delete', or an 'update' of the minutes or the downtime. Only changed
    partitions are rewritten. The change log is written before the downtime table, so if a run fails
    between the two writes, a retry detects the same changes and none are lost.
    """
    table = downtime_table(inputs.spark, target)
    version = table.version().number
    stored_df = table.read(version).filter(col("period_start").isin(*months.starts))
    recomputed_df = weighted_downtime(inputs, months)
    diff_df = materialize(_diff_rows(stored_df, recomputed_df), "restatement")

    changes = diff_df.filter(
        "NOT (old.in_work_minutes <=> new.in_work_minutes AND old.ti <=> new.ti)"
    ).selectExpr(
        *KEY_COLUMNS,
        "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change",
        "old.in_work_minutes AS old_minutes",
        "new.in_work_minutes AS new_minutes",
        "old.ti AS old_ti",
        "new.ti AS new_ti",
        f"{version} AS restated_version",
    )
    change_log = changes_table(inputs.spark, target).replace(changes, [(version,)])

    changed_partitions = diff_df.select("period_start").distinct().collect()
    if changed_partitions:
        affected_df = stored_df.filter(
            col("period_start").isin(*(month for (month,) in changed_partitions))
        )
        unchanged_df = affected_df.join(diff_df, KEY_COLUMNS, "left_anti")
        upserts = diff_df.filter("new IS NOT NULL").select(*KEY_COLUMNS, "new.*")
        table.replace(unchanged_df.unionByName(upserts), changed_partitions)
    return change_log.drop("restated_version")


def _diff_rows(stored_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return keys whose rows differ in any column, with `old` and `new` structs (null if absent)."""
    values = struct(*(name for name in stored_df.columns if name not in KEY_COLUMNS))
    old_df = stored_df.select(*KEY_COLUMNS, values.alias("old"))
    new_df = recomputed_df.select(*KEY_COLUMNS, values.alias("new"))
    return old_df.join(new_df, KEY_COLUMNS, "full").filter("NOT old <=> new")
