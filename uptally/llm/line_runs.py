"""An LSM-style index of seen lines, stored as levels of sorted hash runs on shared storage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from uptally.sources.files import Folder

HASH_COLUMNS = ["high", "low"]


class LineHashIndex:
    """Maps the 128-bit hash of each line (`high`, `low`) to the `doc_id` that owns the line.

    A run is a Parquet table, bucketed and sorted by hash. All runs use the same bucketing, so a
    batch is shuffled once and sort-merge joined against them without shuffling the runs. When a
    level reaches `fanout` runs, they are compacted into one run on the next level. The number of
    runs therefore grows logarithmically, and each hash is rewritten once per level.

    A batch is committed by publishing a small manifest of the current runs, so a failed batch
    leaves the index unchanged, and a later application can resume from the same `path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fanout = fanout
        manifest_files = sorted(self._folder.glob("runs-*.json"))
        manifest = (
            json.loads(self._folder.read_text(manifest_files[-1]))
            if manifest_files
            else {}
        )
        default_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._batches: int = manifest.get("batches", 0)
        self._buckets: int = manifest.get("buckets", default_buckets)
        self.levels: list[list[str]] = manifest.get("levels", [[]])

    def unclaimed(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose line hash is not already owned by another document."""
        unmatched = candidates.repartition(self._buckets, *HASH_COLUMNS)
        owned_by_other = "held_high = high AND held_low = low AND holder != doc_id"
        for level in self.levels:
            for name in level:
                run = self._read(name).toDF("held_high", "held_low", "holder")
                unmatched = unmatched.join(
                    run.hint("merge"), expr(owned_by_other), "left_anti"
                )
        return unmatched

    def claim(self, candidates: DataFrame) -> DataFrame:
        """Insert and return the `unclaimed` candidates. The input must have one row per hash.

        A document does not conflict with its own earlier entries, so a batch is safe to retry.
        """
        new_run = self._write(self.unclaimed(candidates))
        levels = [list(level) for level in self.levels]
        levels[0].append(new_run)
        for depth, level in enumerate(levels):
            if len(level) >= self._fanout:
                if depth + 1 == len(levels):
                    levels.append([])
                levels[depth + 1].append(self._compact(level))
                level.clear()
        manifest = {
            "batches": self._batches + 1,
            "buckets": self._buckets,
            "levels": levels,
        }
        self._folder.publish_text(
            f"runs-{self._batches:010}.json", json.dumps(manifest)
        )
        self._batches, self.levels = self._batches + 1, levels
        return self._read(new_run)

    def _compact(self, names: list[str]) -> str:
        runs = reduce(DataFrame.union, map(self._read, names))
        return self._write(runs.repartition(self._buckets, *HASH_COLUMNS).distinct())

    def _write(self, entries: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(
            *HASH_COLUMNS
        )
        with self._table_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=f"{self._folder.path}/{name}"
            )
        return name

    def _read(self, name: str) -> DataFrame:
        location = f"{self._folder.path}/{name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (high BIGINT, low BIGINT, doc_id BIGINT) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark reads bucketing metadata only from its catalog.

        The table is dropped on exit, but its data files remain.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
