"""Materialize issue open and close events (steps) as a separate table.

Joining the edits to their items is the largest shuffle in every plan that reads the history.
When several runs share a tracker snapshot, store its steps once and pass them to
`Inputs.with_steps`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptally.functions.times import month_of
from uptally.operators.history import get_step_edits
from uptally.sources.inputs import Inputs
from uptally.sources.tables import Table


def store_steps(inputs: Inputs, target: str) -> DataFrame:
    """Write the edits that open or close an issue, partitioned by month, and return them."""
    steps_df = get_step_edits(inputs).withColumn("month", month_of("changed_at"))
    return Table(inputs.spark, target, ["month"]).overwrite(steps_df).drop("month")


def read_steps(spark: SparkSession, path: str) -> DataFrame:
    return Table(spark, path).read().drop("month")
