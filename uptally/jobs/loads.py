"""Load the tracker and pay tables, quarantining or reporting invalid rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from uptally.operators.joins import flag_matches
from uptally.operators.keys import find_duplicate_keys, report_duplicate_keys
from uptally.plans.data_quality import find_config_problems
from uptally.rules import Rules
from uptally.session import run_concurrently
from uptally.sources.inputs import Inputs
from uptally.sources.schemas import TRACKER_SCHEMAS
from uptally.sources.tables import Table

LOADED = "loaded"


@dataclass(frozen=True)
class LoadedSource:
    """Input source for the tables that `tracker_load` and `sla_config_load` write to a folder.

    Alerts are not included; pass their source to `Inputs.with_tables`.
    """

    folder: str

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        df = Table(spark, f"{self.folder}/{table}").read()
        if table in TRACKER_SCHEMAS:
            return df.filter(col("outcome") == LOADED).drop("outcome")
        return df

    def quarantine(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the quarantined rows of a tracker table, with their `outcome`."""
        return (
            Table(spark, f"{self.folder}/{table}")
            .read()
            .filter(col("outcome") != LOADED)
        )


def tracker_load(inputs: Inputs, target: str) -> DataFrame:
    """Load the tracker tables and return row counts per table and outcome.

    Rows that reference a missing issue, component or edit get the outcome 'no_issue',
    'no_component' or 'no_group'. Each table is partitioned by outcome, so one pass writes both
    valid and quarantined rows; `LoadedSource` reads either. All schemas are validated before any
    write.
    """
    spark = inputs.spark
    verified_inputs = inputs.verified()
    tables = _with_outcomes(
        {name: verified_inputs[name] for name in TRACKER_SCHEMAS}, inputs.rules
    )

    def write_table(name: str) -> DataFrame:
        stored_df = Table(
            spark, f"{target}/{name}", ["outcome"], gather=False
        ).overwrite(tables[name])
        return stored_df.select(lit(name).alias("table_name"), "outcome")

    outcomes = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(write_table, name) for name in tables)),
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("n_rows"))


def sla_config_load(inputs: Inputs, target: str) -> DataFrame:
    """Load all tariffs and owners; write and return the entries that would cause incorrect pay."""
    spark = inputs.spark
    verified_inputs = inputs.verified()
    outputs = {
        "sla_factor": verified_inputs["sla_factor"],
        "sla_owner": verified_inputs["sla_owner"],
        "config_problems": find_config_problems(verified_inputs),
    }
    writes = (
        partial(Table(spark, f"{target}/{name}").overwrite, df)
        for name, df in outputs.items()
    )
    return run_concurrently(spark, *writes)[-1]


def key_validation(inputs: Inputs, target: str, strict: bool = False) -> DataFrame:
    """Write and return all duplicate lookup keys. If `strict`, fail after writing if any exist."""
    duplicates = Table(inputs.spark, target).overwrite(find_duplicate_keys(inputs))
    report_duplicate_keys(duplicates, strict)
    return duplicates


def _with_outcomes(tables: dict[str, DataFrame], rules: Rules) -> dict[str, DataFrame]:
    """Check the tracker tables' referential integrity and add an `outcome` column to each."""
    flagged_tables = {
        name: df.withColumn("outcome", lit(LOADED)) for name, df in tables.items()
    }

    def flag_orphans(
        child: str,
        foreign_key: str,
        parent: str,
        reason: str,
        condition: Column | bool = True,
    ):
        """Flag `child` rows whose `foreign_key` does not match the ID of a loaded `parent` row."""
        is_loaded = col("outcome") == LOADED
        parent_ids = (
            flagged_tables[parent]
            .filter(is_loaded)
            .select(col("id").alias(foreign_key))
        )
        is_orphan = is_loaded & ~col("found") & condition
        outcome = when(is_orphan, reason).otherwise(col("outcome")).alias("outcome")
        flagged_tables[child] = flag_matches(
            flagged_tables[child], parent_ids, "found"
        ).select(*tables[child].columns, outcome)

    is_component_link = col("association_type") == rules.component_link
    flag_orphans("customfieldvalue", "issue", "issues", "no_issue")
    flag_orphans("nodeassociation", "source_node_id", "issues", "no_issue")
    flag_orphans(
        "nodeassociation",
        "sink_node_id",
        "component",
        "no_component",
        is_component_link,
    )
    flag_orphans("changegroup", "issueid", "issues", "no_issue")
    flag_orphans("changeitem", "groupid", "changegroup", "no_group")
    return flagged_tables
