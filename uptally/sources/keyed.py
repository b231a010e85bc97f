"""Tables with partition-pruned reads and partition-level updates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, struct, when
from pyspark.sql.types import StructType

from uptally.operators.joins import skew_join
from uptally.sources.tables import Table
from uptally.sources.workspace import staged_with_values

# Consecutive IDs share a partition. Partition numbers wrap around after ID_RANGES ranges.
ID_RANGE_BITS, ID_RANGES = 16, 4096


def id_range_partition(column: str) -> Column:
    return pmod(shiftright(column, ID_RANGE_BITS), lit(ID_RANGES))


class PartitionedTable:
    """A table partitioned by the column expression `part`. Only requested partitions are read."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column
    ) -> None:
        self.table = Table(spark, path, ["part"], f"{schema}, part string")
        self.columns = StructType.fromDDL(schema).names
        self.part = part.cast("string").alias("part")

    def read(
        self, partition_filter: Callable[[str], bool] = lambda part: True
    ) -> DataFrame:
        return self.table.read_partitions(partition_filter).drop("part")

    def staging(
        self, df: DataFrame, label: str
    ) -> AbstractContextManager[tuple[DataFrame, set[str]]]:
        """Stage `df`, yielding the staged rows and their partition values for this table."""
        return staged_with_values(df, label, self.part)

    def matching(self, keys: DataFrame, parts: set[str] | None = None) -> DataFrame:
        """Semi-join the table with `keys`, whose columns must determine the partition.

        Pass the keys' partition values as `parts` to avoid an extra scan of `keys`.
        """
        parts = self._parts_of(keys) if parts is None else parts
        candidates = self.read(parts.__contains__)
        return skew_join(candidates, keys.distinct(), keys.columns, "left_semi").select(
            *self.columns
        )

    def _parts_of(self, df: DataFrame) -> set[str]:
        return {part for (part,) in df.select(self.part).distinct().collect()}


class BatchLog(PartitionedTable):
    """An append-only log of the state that a streaming job persists across micro-batches."""

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        return self.table.append_once(df.select("*", self.part), batch_id).drop("part")


class KeyedTable(PartitionedTable):
    """A table with one row per `key`, which must determine the partition.

    A merge overwrites the existing row for a key. If `newest_by` is set, it does so only when the
    incoming row is greater in those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        part: Column,
        newest_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, part)
        self._key = struct(*key).alias("_key")
        self._newest_by = list(newest_by)

    def merge(
        self,
        df: DataFrame,
        delete: Column | None = None,
        note: Mapping[str, Any] | None = None,
        *,
        parts: set[str] | None = None,
        compared: bool = False,
    ) -> None:
        """Upsert `df`, which must have one row per key. Rows matching `delete` remove their key.

        Only changed partitions are rewritten, so repeating a merge writes no rows.
        To skip a scan, pass `parts` covering every row of `df`. To skip another, set `compared` if
        `df` has already been filtered to the rows that change the table.
        """
        is_deleted = lit(False) if delete is None else coalesce(delete, lit(False))
        changes = df.select(*self.columns, is_deleted.alias("_deleted"))
        is_initial_load = delete is None and not self.table.exists()
        with ExitStack() as stack:
            if parts is None or is_initial_load:
                changes, parts = stack.enter_context(self.staging(changes, "offered"))
            if parts and not (compared or is_initial_load):
                effective_changes = self._effective(changes, parts)
                changes, parts = stack.enter_context(
                    self.staging(effective_changes, "changes")
                )
            if parts:
                existing = self.read(parts.__contains__).select("*", self._key)
                unchanged = existing.join(
                    changes.select(self._key), "_key", "left_anti"
                ).drop("_key")
                merged = unchanged.union(
                    changes.filter("NOT _deleted").drop("_deleted")
                )
                self.table.replace(merged.select("*", self.part), zip(parts), note)
            elif note:
                self.table.annotate(note)

    def _effective(self, incoming: DataFrame, parts: set[str]) -> DataFrame:
        row = struct(*self.columns)
        old_row = col("_old")
        existing = self.read(parts.__contains__)
        joined = incoming.select("*", self._key).join(
            existing.select(self._key, row.alias("_old")), "_key", "left"
        )
        should_update = row != old_row
        if self._newest_by:
            old_version = struct(
                *(old_row[name].alias(name) for name in self._newest_by)
            )
            should_update = struct(*self._newest_by) > old_version
        should_apply = when(col("_deleted"), old_row.isNotNull()).otherwise(
            old_row.isNull() | should_update
        )
        return joined.filter(should_apply).select(*incoming.columns)
