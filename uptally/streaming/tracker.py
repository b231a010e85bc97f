"""Streaming jobs that consume the issue tracker's change log."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, xxhash64

from uptally.functions.times import month_of
from uptally.operators import deadlines, history, issues, ledger
from uptally.operators.increments import (
    ISSUE_ID_COLUMNS,
    restrict_to_edits,
    restrict_to_issues,
)
from uptally.operators.joins import flag_matches, skew_join
from uptally.periods import Months
from uptally.plans.ledgers import SCHEME_KEY_RULES
from uptally.session import run_concurrently
from uptally.sources.inputs import Inputs
from uptally.sources.keyed import KeyedTable, BatchLog, id_range_partition
from uptally.sources.tables import Table
from uptally.sources.workspace import staged, staged_with_values
from uptally.streaming.job import StreamJob


class StatusHistory(StreamJob):
    """Joins the edit and change item streams into a history of status changes.

    Either side of the join may arrive first, with no bound on the delay between them.
    """

    def __init__(self, inputs: Inputs, target: str) -> None:
        super().__init__(inputs, target)
        edit_ddl = "issueid bigint, changed_at timestamp_ntz"
        item_ddl = "oldvalue string, newvalue string"
        partition = id_range_partition("groupid")
        self.edits = BatchLog(
            self.spark, f"{self.target}/edits", f"groupid bigint, {edit_ddl}", partition
        )
        self.items = BatchLog(
            self.spark, f"{self.target}/items", f"groupid bigint, {item_ddl}", partition
        )
        self.history = KeyedTable(
            self.spark,
            f"{self.target}/history",
            f"groupid bigint, {item_ddl}, {edit_ddl}, is_step boolean",
            key=self.items.columns,
            part=partition,
        )

    def arrivals(self) -> DataFrame:
        edits = self.inputs.stream("changegroup").selectExpr(
            "true AS is_edit", "id AS groupid", "issueid", "created AS changed_at"
        )
        items = (
            self.inputs.stream("changeitem")
            .filter("field = 'status'")
            .selectExpr("false AS is_edit", "groupid", "oldvalue", "newvalue")
        )
        return edits.unionByName(items, allowMissingColumns=True)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_edits, new_items = run_concurrently(
            self.spark,
            lambda: self.edits.add(batch.filter("is_edit"), batch_id),
            lambda: self.items.add(batch.filter("NOT is_edit"), batch_id),
        )
        group_ids = new_edits.select("groupid").union(new_items.select("groupid"))
        edits, items = (
            log.matching(group_ids).distinct() for log in (self.edits, self.items)
        )

        rules = self.inputs.rules
        is_step = col("newvalue").isin(str(rules.open_status), str(rules.closed_status))
        changes = skew_join(items, edits, "groupid")
        self.history.merge(changes.withColumn("is_step", coalesce(is_step, lit(False))))

    def result(self) -> DataFrame:
        return self.history.read()


class EditJob(StreamJob):
    """Base class for jobs that stream edits and recompute the issues affected by each batch.

    An edit, its items and its issue may arrive in any order. File-based items and `issue_tables`
    are therefore streamed too, but only for their IDs; their contents are re-read for each batch.
    Other sources must already contain an edit's items and issue when the edit arrives.
    """

    issue_tables: tuple[str, ...] = ("issues",)
    # Schema of the DataFrame returned by `extract`. Must include `issue_id`.
    facts_schema: str

    def __init__(self, inputs: Inputs, target: str) -> None:
        super().__init__(inputs, target)
        schema = "id bigint, issueid bigint, created timestamp_ntz"
        self.edits = BatchLog(
            self.spark, f"{self.target}/edits", schema, id_range_partition("id")
        )
        self.facts = BatchLog(
            self.spark,
            f"{self.target}/facts",
            self.facts_schema,
            id_range_partition("issue_id"),
        )

    @abstractmethod
    def extract(self, inputs: Inputs) -> DataFrame:
        """Extract the facts to persist from edits. An edit is reprocessed if it gains an item."""

    @abstractmethod
    def refresh(self, inputs: Inputs, issue_ids: DataFrame, facts: DataFrame) -> None:
        """Update the output for the affected issues, given their tables and all their facts."""

    def arrivals(self) -> DataFrame:
        events = self.inputs.stream("changegroup").select("id", "issueid", "created")
        id_exprs = {
            table: f"{ISSUE_ID_COLUMNS[table]} AS issueid"
            for table in self.issue_tables
        }
        for table, id_expr in {"changeitem": "groupid AS id", **id_exprs}.items():
            if self.inputs.is_in_files(table):
                ids = self.inputs.stream(table).selectExpr(id_expr)
                events = events.unionByName(ids, allowMissingColumns=True)
        return events

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        # Each action on a batch rescans all its files, so stage the IDs from items and issues.
        id_events = batch.filter("created IS NULL OR id IS NULL").drop("created")
        with self.edits.staging(id_events, "signals") as (staged_ids, edit_partitions):
            # Look up before logging the batch, to match only earlier edits that gained an item.
            updated_edits = self.edits.matching(
                staged_ids.select("id").dropna(), edit_partitions
            )
            new_facts = self._remember(batch, batch_id, updated_edits)
            affected_ids = new_facts.select("issue_id").union(
                staged_ids.filter("id IS NULL").select("issueid")
            )
            with self.facts.staging(
                affected_ids.dropna().distinct(), "touched-issues"
            ) as (issue_ids, partitions):
                affected_inputs = restrict_to_issues(
                    self.inputs, issue_ids, *self.issue_tables
                )
                self.refresh(
                    affected_inputs,
                    issue_ids,
                    self.facts.matching(issue_ids, partitions),
                )

    def _remember(
        self, batch: DataFrame, batch_id: int, updated_edits: DataFrame | None = None
    ) -> DataFrame:
        """Log the batch's edits, then log and return the facts for them and any `updated_edits`."""
        edits = self.edits.add(batch.filter("created IS NOT NULL"), batch_id)
        if updated_edits is not None:
            edits = edits.union(updated_edits)
        return self.facts.add(
            self.extract(restrict_to_edits(self.inputs, edits)), batch_id
        )


class StatusTransitionJob(EditJob):
    """An `EditJob` that persists each issue's open and close transitions."""

    facts_schema = "groupid bigint, issue_id bigint, changed_at timestamp_ntz, opens bigint, closes bigint"

    def extract(self, inputs: Inputs) -> DataFrame:
        return history.get_step_edits(inputs)

    @staticmethod
    def steps(facts: DataFrame) -> DataFrame:
        """Return each edit's latest counts. Items are append-only, so the maximum is the latest."""
        edits = facts.groupBy("groupid", "issue_id", "changed_at")
        return edits.agg(F.max("opens").alias("opens"), F.max("closes").alias("closes"))


class OpenIncidents(StatusTransitionJob):
    """Maintains a table of open incidents with their latest open time and reopen count."""

    def __init__(self, inputs: Inputs, target: str) -> None:
        super().__init__(inputs, target)
        self.board = KeyedTable(
            self.spark,
            f"{self.target}/board",
            "issue_id bigint, pkey string, assignee string, open_since timestamp_ntz, "
            "reopenings bigint",
            key=["issue_id"],
            part=id_range_partition("issue_id"),
        )

    def refresh(self, inputs: Inputs, issue_ids: DataFrame, facts: DataFrame) -> None:
        states = (
            history.get_open_spans(inputs.with_steps(self.steps(facts)))
            .groupBy("issue_id")
            .agg(
                expr("max(opened) FILTER (WHERE closed IS NULL) AS open_since"),
                expr("count(*) - 1 AS reopenings"),
            )
        )
        incidents = issues.get_all_issues(inputs).filter(
            issues.is_non_rejected_incident(inputs.rules)
        )
        self.board.merge(
            states.join(incidents, "issue_id"), delete=isnull("open_since")
        )

    def result(self) -> DataFrame:
        return self.board.read()


class DeadlinePay(EditJob):
    """Maintains deadline pay totals per assignee and calendar month."""

    issue_tables = ("issues", "nodeassociation")
    facts_schema = "issue_id bigint, closed timestamp_ntz"

    def __init__(self, inputs: Inputs, target: str) -> None:
        super().__init__(inputs, target)
        self.closes = KeyedTable(
            self.spark,
            f"{self.target}/closes",
            "issue_id bigint, closed timestamp_ntz, assignee string, days_late int, "
            "issue_price int, period_start date",
            key=["issue_id", "closed"],
            part=col("period_start"),
        )
        self.totals = KeyedTable(
            self.spark,
            f"{self.target}/totals",
            "assignee string, period_start date, on_time bigint, late bigint, undated bigint, "
            "pay bigint",
            key=["assignee", "period_start"],
            part=col("period_start"),
        )

    def extract(self, inputs: Inputs) -> DataFrame:
        return deadlines.closes(inputs)

    def refresh(self, inputs: Inputs, issue_ids: DataFrame, facts: DataFrame) -> None:
        # Deduplicate: an edit saved twice may arrive in two batches but counts as one close.
        priced_closes = deadlines.price_closes(facts.distinct(), inputs)
        updates = priced_closes.withColumn("period_start", month_of("closed")).select(
            *self.closes.columns
        )
        with staged(updates, "closes") as closes:
            self.closes.merge(closes)
            affected_closes = self.closes.matching(
                closes.select("period_start", "assignee")
            )
            self.totals.merge(deadlines.aggregate_deadline_pay(affected_closes))

    def result(self) -> DataFrame:
        return self.totals.read()


class PenaltyRefresh(StatusTransitionJob):
    """Maintains the penalty ledger for the given months, rewriting only changed partitions.

    One status transition can change an issue's deductions in any month, so affected issues are
    recomputed over all months and compared with stored checksums of their monthly deductions.
    """

    issue_tables = tuple(ISSUE_ID_COLUMNS)
    key_rules = SCHEME_KEY_RULES["penalty"]
    ISSUE_MONTHS_PER_TASK = 1_000_000

    def __init__(self, inputs: Inputs, target: str, months: Months) -> None:
        super().__init__(inputs, target)
        self.months = months
        self.ledger = Table(
            self.spark, f"{self.target}/ledger", ["period_start"], ledger.LEDGER_SCHEMA
        )
        self.charges = KeyedTable(
            self.spark,
            f"{self.target}/charges",
            "issueid bigint, period_start date, digest decimal(38,0)",
            key=["issueid", "period_start"],
            part=id_range_partition("issueid"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.exists() or self.edits.table.exists():
            super().absorb(batch, batch_id)
        else:
            # The first batch has no earlier edits to update, and the full build covers all issues.
            self._remember(batch, batch_id)
            self._build()

    def refresh(self, inputs: Inputs, issue_ids: DataFrame, facts: DataFrame) -> None:
        if not self.ledger.exists():
            self._build()
            return
        issue_ids = issue_ids.toDF("issueid")
        with (
            self._deductions(inputs, facts, issue_ids.count()) as deductions,
            self._changed_charges(deductions, issue_ids) as (
                changed_checksums,
                months,
                partitions,
            ),
        ):
            if months:
                existing_rows = flag_matches(
                    self.ledger.read_partitions(months.__contains__), issue_ids, "hit"
                )
                unchanged_rows = existing_rows.filter(
                    ~col("hit") | (col("issuetype_uid") == ledger.MONTH_LABEL)
                )
                new_rows = deductions.filter(
                    col("period_start").cast("string").isin(*months)
                )
                self.ledger.replace(
                    new_rows.union(unchanged_rows.select(*deductions.columns)),
                    zip(months),
                )
                self.charges.merge(
                    changed_checksums,
                    delete=isnull("digest"),
                    parts=partitions,
                    compared=True,
                )

    def catch_up(self) -> DataFrame:
        result = super().catch_up()
        # Owners receive base pay even if the stream is empty.
        return result if self.ledger.exists() else self._build()

    def result(self) -> DataFrame:
        return self.ledger.read()

    def _build(self) -> DataFrame:
        base = ledger.build_penalty_base_entries(
            self.inputs, self.months, ledger.get_penalty_components(self.inputs)
        )
        n_issues = self.inputs["issues"].count()
        with self._deductions(self.inputs, self.facts.read(), n_issues) as deductions:
            self.charges.merge(_compute_checksums(deductions))
            return self.ledger.overwrite(base.unionByName(deductions))

    def _changed_charges(
        self, deductions: DataFrame, issue_ids: DataFrame
    ) -> AbstractContextManager[tuple[DataFrame, set[str], set[str]]]:
        """Stage the issues' changed checksums and collect their months and partitions."""
        previous = self.charges.matching(issue_ids).withColumnRenamed("digest", "old")
        joined = _compute_checksums(deductions).join(
            previous, ["issueid", "period_start"], "full"
        )
        changed_checksums = joined.filter("digest IS DISTINCT FROM old").drop("old")
        month = col("period_start").cast("string")
        return staged_with_values(
            changed_checksums, "changed-charges", month, self.charges.part
        )

    @contextmanager
    def _deductions(
        self, inputs: Inputs, facts: DataFrame, n_issues: int
    ) -> Iterator[DataFrame]:
        """Compute and yield the staged penalty deductions.

        Transitions and minutes are materialized first; otherwise a single task would hold the
        sort and aggregation state of all three computations.
        """
        with staged(self.steps(facts), "steps") as transitions:
            repartitioned = self._spread(inputs, n_issues)
            minutes = ledger.compute_penalty_minutes(
                repartitioned.with_steps(transitions), self.months
            )
            components = ledger.get_penalty_components(inputs)
            with (
                staged(minutes, "minutes") as staged_minutes,
                staged(
                    ledger.penalty_deductions(inputs, staged_minutes, components),
                    "deductions",
                ) as deductions,
            ):
                yield deductions

    def _spread(self, inputs: Inputs, n_issues: int) -> Inputs:
        """Repartition issues for their worst-case row fan-out, which Spark cannot estimate.

        An issue whose status transitions have not arrived yet counts in every month.
        """
        issue_months = n_issues * len(self.months.starts)
        n_partitions = math.ceil(issue_months / self.ISSUE_MONTHS_PER_TASK)
        if n_partitions <= 1:
            return inputs
        n_partitions = max(
            n_partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return inputs.with_tables(
            issues=inputs["issues"].repartition(n_partitions, "id")
        )


def _compute_checksums(deductions: DataFrame) -> DataFrame:
    """Compute a checksum of the ledger rows per issue and month, for change detection."""
    checksum = F.sum(xxhash64(*deductions.columns).cast("decimal(28,0)"))
    return deductions.groupBy("issueid", "period_start").agg(checksum.alias("digest"))
