"""An idempotent ledger backfill that resumes after interruption without duplicating payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from uptally.functions.pay import coalesce_zero
from uptally.jobs.publish import ledger_table
from uptally.jobs.steps import store_steps, read_steps
from uptally.operators.calendars import explode_months
from uptally.operators.keys import check_unique_keys
from uptally.periods import DateLike, Months, first_of_month
from uptally.plans.ledgers import (
    HISTORY_SCHEMES,
    SCHEME_KEY_RULES,
    PayRun,
    build_bonus_ledger,
)
from uptally.sources.inputs import Inputs
from uptally.sources.tables import Table

PROGRESS_SCHEMA = "scheme string, period_start date, finished_by int"


class ResumableBackfill:
    """Compute and publish a scheme's months in batches, recording progress after each write.

    A month with no progress record is incomplete, even if it has ledger rows, and the next run
    overwrites it. The ledger is stored at `target` and progress at `<target>/progress`. The change
    log is joined once and materialized under `<target>/steps`; a restart with the same last month
    reuses that snapshot.
    """

    def __init__(
        self,
        inputs: Inputs,
        target: str,
        scheme: str,
        start: DateLike,
        as_of: DateLike,
        months_per_step: int = 6,
    ) -> None:
        self.inputs = inputs
        self.scheme = scheme
        self.months_per_step = months_per_step
        self.target = target
        self.months = PayRun.of(inputs.rules, as_of, [scheme], start).months[scheme]
        self.ledger = ledger_table(inputs.spark, target)
        self.progress = Table(
            inputs.spark, f"{target}/progress", schema=PROGRESS_SCHEMA
        )

    def run(self) -> DataFrame:
        """Write all pending months and return `status()`."""
        run_by_month = dict(self._finished().collect())
        pending_months = [
            month for month in self.months.starts if month not in run_by_month
        ]
        if pending_months:
            run_number = max(run_by_month.values(), default=0) + 1
            check_unique_keys(self.inputs, *SCHEME_KEY_RULES[self.scheme])
            inputs = (
                self._with_stored_steps()
                if self.scheme in HISTORY_SCHEMES
                else self.inputs
            )
            for batch in batched(pending_months, self.months_per_step):
                self.write_months(self.compute_months(inputs, batch), batch)
                self._record(batch, run_number)
        return self.status()

    def compute_months(self, inputs: Inputs, months: Sequence[date]) -> DataFrame:
        month_range = Months(months[0], first_of_month(months[-1], 1))
        ledger_df = build_bonus_ledger(
            inputs, PayRun({self.scheme: month_range}, inputs.rules.cutover)
        )
        return ledger_df.filter(col("period_start").isin(*months))

    def write_months(self, ledger_df: DataFrame, months: Sequence[date]) -> None:
        self.ledger.replace(ledger_df, [(self.scheme, month) for month in months])

    def status(self) -> DataFrame:
        """Return, per month, the run that completed it and its current row count and bonus."""
        totals_df = (
            self.ledger.read()
            .filter(col("scheme") == self.scheme)
            .groupBy("period_start")
            .agg(count("*").alias("n_rows"), F.sum("bonus").alias("total_bonus"))
        )
        return (
            self._month_rows()
            .join(self._finished(), "period_start", "left")
            .join(totals_df, "period_start", "left")
            .withColumns(
                {name: coalesce_zero(name) for name in ("n_rows", "total_bonus")}
            )
        )

    def _with_stored_steps(self) -> Inputs:
        spark = self.inputs.spark
        path = f"{self.target}/steps/{self.scheme}-{self.months.end}"
        is_stored = Table(spark, path).exists()
        steps_df = (
            read_steps(spark, path) if is_stored else store_steps(self.inputs, path)
        )
        return self.inputs.with_steps(steps_df)

    def _finished(self) -> DataFrame:
        """Return `period_start` and `finished_by`, with one row per completed month."""
        return self.progress.read().filter(col("scheme") == self.scheme).drop("scheme")

    def _record(self, months: Sequence[date], run_number: int) -> None:
        completed_df = self._month_rows().filter(col("period_start").isin(*months))
        self.progress.append(
            completed_df.withColumns(
                {"scheme": lit(self.scheme), "finished_by": lit(run_number)}
            )
        )

    def _month_rows(self) -> DataFrame:
        return explode_months(
            self.inputs.spark.range(1, numPartitions=1), self.months
        ).drop("id")


def resume_backfill(
    inputs: Inputs, target: str, scheme: str, start: DateLike, as_of: DateLike
) -> DataFrame:
    """Backfill a scheme's ledger, skipping months completed by an earlier run."""
    return ResumableBackfill(inputs, target, scheme, start, as_of).run()
