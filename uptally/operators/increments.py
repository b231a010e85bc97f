"""Filter the input tables to the rows that an incremental batch can affect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from uptally.operators.joins import skew_join
from uptally.sources.inputs import Inputs

# Maps each issue-related table to its issue id column.
ISSUE_ID_COLUMNS = {
    "issues": "id",
    "nodeassociation": "source_node_id",
    "customfieldvalue": "issue",
}


def get_column_bounds(df: DataFrame, column: str, *extra_aggs: Column) -> tuple:
    """Return the min and max of an integer column, for use in file skipping.

    Both are None if there are no values. `extra_aggs` are computed in the same pass and appended.
    """
    return tuple(df.agg(F.min(column), F.max(column), *extra_aggs).first())


def restrict_to_edits(
    inputs: Inputs, edits: DataFrame, bounds: tuple | None = None
) -> Inputs:
    """Return the inputs with `edits` as the change log, skipping items outside its id range.

    Pass `bounds` to reuse an existing `get_column_bounds` result for those ids.
    """
    min_id, max_id = bounds or get_column_bounds(edits, "id")
    items = inputs["changeitem"].filter(col("groupid").between(min_id, max_id))
    return inputs.with_tables(changegroup=edits, changeitem=items)


def restrict_to_issues(inputs: Inputs, issue_ids: DataFrame, *tables: str) -> Inputs:
    """Return the inputs with `tables` filtered to `issue_ids`, which must be unique by `issue_id`."""
    min_id, max_id = get_column_bounds(issue_ids, "issue_id")

    def filter_table(table: str) -> DataFrame:
        column = ISSUE_ID_COLUMNS[table]
        in_range = inputs[table].filter(col(column).between(min_id, max_id))
        return skew_join(in_range, issue_ids.toDF(column), column, "left_semi")

    return inputs.with_tables(**{table: filter_table(table) for table in tables})
