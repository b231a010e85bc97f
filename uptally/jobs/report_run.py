"""Publish the availability, piece-rate and deadline reports for arbitrary pay periods."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, rpad, translate

from uptally.functions.times import to_timestamp_ntz
from uptally.operators.history import get_step_edits
from uptally.operators.keys import check_unique_keys
from uptally.periods import Period, to_datetime
from uptally.plans import reports
from uptally.session import run_concurrently
from uptally.sources.inputs import Inputs
from uptally.sources.tables import Table
from uptally.sources.workspace import staged

PERIOD_COLUMNS = ["period_start", "period_end"]
REPORTS = {
    "incident": reports.incident_rows,
    "piece_rate": reports.piece_rate_rows,
    "deadline": reports.deadline_rows,
}


def report_table(spark: SparkSession, target: str, report: str) -> Table:
    """Return a report's table, partitioned by `period` (the digits of its start and end times)."""
    return Table(spark, f"{target}/{report}", ["period"])


def publish_reports(
    inputs: Inputs, target: str, periods: Sequence[Period]
) -> DataFrame:
    """Write the three reports for the given periods and return their totals.

    Periods may start and end at any time of day. A rerun overwrites whole period partitions.
    Totals are grouped by report, period and component (assignee for the deadline report):
    `n_rows`, `minutes` in work, and the `amount` earned.
    """

    def publish_report(shared_inputs: Inputs, report: str) -> DataFrame:
        report_df = REPORTS[report](shared_inputs, periods).withColumns(
            {c: to_timestamp_ntz(c) for c in PERIOD_COLUMNS}
        )
        keyed_df = report_df.withColumn(
            "period", concat_ws("-", *map(_format_period_bound, PERIOD_COLUMNS))
        )
        stored_df = report_table(inputs.spark, target, report).replace(
            keyed_df, map(_period_partition, periods)
        )
        return stored_df.withColumn("report", lit(report))

    check_unique_keys(inputs, *reports.LOOKUP_KEY_RULES)
    with staged(get_step_edits(inputs), "steps") as steps_df:
        jobs = (
            partial(publish_report, inputs.with_steps(steps_df), report)
            for report in REPORTS
        )
        incident_df, piece_rate_df, deadline_df = run_concurrently(inputs.spark, *jobs)

    def aggregate_totals(
        df: DataFrame, key: str, amount: Column, *extra_aggs: Column
    ) -> DataFrame:
        aggs = (
            count("*").alias("n_rows"),
            amount.cast("double").alias("amount"),
            *extra_aggs,
        )
        return df.groupBy("report", *PERIOD_COLUMNS, key).agg(*aggs)

    minutes = F.sum("in_work_minutes").alias("minutes")
    return (
        aggregate_totals(incident_df, "component_id", F.max("money"), minutes)
        .unionByName(
            aggregate_totals(piece_rate_df, "component_id", F.sum("price"), minutes)
        )
        .unionByName(
            aggregate_totals(deadline_df, "assignee", F.sum("issue_price")),
            allowMissingColumns=True,
        )
        .select(
            "report",
            *PERIOD_COLUMNS,
            "component_id",
            "assignee",
            "n_rows",
            "minutes",
            "amount",
        )
    )


def _period_partition(period: Period) -> tuple[str]:
    return (
        "-".join(
            f"{to_datetime(bound):%Y%m%d%H%M%S%f}"
            for bound in (period.start, period.end)
        ),
    )


def _format_period_bound(bound: str) -> Column:
    return rpad(translate(col(bound).cast("string"), "-: .", ""), 20, "0")
