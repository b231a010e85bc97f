"""Base class for streaming jobs.

Alerts can arrive days late and edits months late, and pay calculations must include all of them.
A watermark would drop late rows, and without one Spark's state store would have to hold the full
history on the executors. These jobs keep their state in tables instead. For each micro-batch, a job

1. appends the data it needs to a log, once per batch ID;
2. reads back the part of the log affected by the batch and recomputes those results;
3. merges the results into its output table, rewriting only the partitions that change.

Every step is idempotent, so a job can stop at any point and restart from its checkpoint, and
the final result does not depend on the order or batching of the rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from uptally.operators.keys import check_unique_keys
from uptally.session import use_small_tasks
from uptally.sources.inputs import Inputs


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, logs and output under the `target` folder."""

    # Uniqueness rules for the lookup keys that the job's pay calculation depends on.
    key_rules: tuple[str, ...] = ()

    def __init__(self, inputs: Inputs, target: str) -> None:
        self.inputs = inputs
        self.spark = inputs.spark
        self.target = str(target)

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the input stream with only the rows and columns that the job needs."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent: the last batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def prepare(self) -> None:
        """Write any initial state required before the first batch."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query with the given `DataStreamWriter.trigger` args (default: every minute)."""
        self.inputs = self.inputs.reopened()
        if self.key_rules:
            check_unique_keys(self.inputs, *self.key_rules)
        self.prepare()
        return (
            self.arrivals()
            .writeStream.foreachBatch(self._absorb_with_current_tables)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _absorb_with_current_tables(self, batch_df: DataFrame, batch_id: int) -> None:
        self.inputs = self.inputs.reopened()
        if self.key_rules and self.inputs.rules.on_repeated_keys == "fail":
            check_unique_keys(self.inputs, *self.key_rules)
        # The micro-batch uses the streaming query's cloned session, so configure both sessions.
        with use_small_tasks(self.spark), use_small_tasks(batch_df.sparkSession):
            self.absorb(batch_df, batch_id)
