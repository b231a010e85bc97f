"""Versioned Parquet output tables with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones are fully written, and
leaves stale data in a month partition that has become empty. Neither is acceptable for pay tables,
so every write goes to a new folder and a numbered manifest then lists the table's folders:

    data/write=<id>/scheme=penalty/period_start=2013-10-01/*.parquet
    versions/00000007.json

Nothing is ever deleted, so every committed version stays readable. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from uptally.sources.files import Folder

# Compact a partition's writes into one once it has this many at the same compaction level.
APPENDS_PER_REWRITE = 16


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. `note` holds custom metadata committed by the writer."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    note: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table, optionally partitioned.

    `schema` allows reads before the first write. `gather` rebalances rows by the partition columns
    to avoid small files; the shuffle is wasted when one partition holds nearly all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
        gather: bool = True,
    ) -> None:
        self.spark = spark
        self.partition_by = list(partition_by)
        self._declared = StructType.fromDDL(schema) if schema else None
        self._gather = gather
        self._root = Folder(spark, path)

    def exists(self) -> bool:
        return self._root.exists(_get_version_path(1))

    def version(self, number: int | None = None) -> Version:
        """Load a version's manifest (default: latest). Version 0 precedes the first write."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version()
        return Version(**json.loads(self._root.read_text(_get_version_path(number))))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version (default: latest), unaffected by later writes."""
        return self.read_partitions(lambda *values: True, version)

    def read_partitions(
        self, predicate: Callable[..., bool], version: int | None = None
    ) -> DataFrame:
        """Read partitions whose string values match `predicate`, without listing the others."""
        manifest = self.version(version)
        schema = self._schema(manifest)
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self._root.path}")
        return self._scan(
            [f for f in manifest.folders if predicate(*_values(f))], schema
        )

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the rows read back from storage."""
        base = self.version()
        new_folders = self._write(rows)
        self._commit(base, rows.schema, new_folders)
        return self._scan(new_folders, rows.schema)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Sequence[object]],
        note: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions, clearing any with no new rows, and read them back."""
        targets = {
            "/".join(
                f"{name}={value}"
                for name, value in zip(self.partition_by, key, strict=True)
            )
            for key in partitions
        }
        base = self.version()
        rows = self._fit(rows, base)
        new_folders = self._write(rows)
        unexpected = {_parse_partition(folder) for folder in new_folders} - targets
        if unexpected:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected)}"
            )
        retained = [
            folder for folder in base.folders if _parse_partition(folder) not in targets
        ]
        self._commit(base, rows.schema, retained + new_folders, note)
        return self._scan(new_folders, rows.schema)

    def append(
        self, rows: DataFrame, note: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Append rows and return them read back from storage."""
        base = self.version()
        rows = self._fit(rows, base)
        new_folders = self._write(rows)
        note = {**(note or {}), "appended": new_folders}
        self._compact(self._commit(base, rows.schema, base.folders + new_folders, note))
        return self._scan(new_folders, rows.schema)

    def append_once(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch unless it is a replay of the last one; return its stored rows."""
        base = self.version()
        if base.note.get("batch_id") != batch_id:
            return self.append(rows, {"batch_id": batch_id})
        return self._scan(base.note["appended"], self._schema(base))

    def annotate(self, note: Mapping[str, Any]) -> None:
        """Update the writer's metadata without changing any data."""
        base = self.version()
        if {**base.note, **note} != base.note:
            self._commit(base, self._schema(base), base.folders, note)

    def superseded(self) -> list[str]:
        """List folders not referenced by the latest version, for use by a retention policy."""
        unreferenced = set(self._leaves("data/write=*")) - set(self.version().folders)
        return [f"{self._root.path}/{folder}" for folder in sorted(unreferenced)]

    def _schema(self, version: Version) -> StructType | None:
        return StructType.fromJson(version.schema) if version.schema else self._declared

    def _fit(self, rows: DataFrame, base: Version) -> DataFrame:
        """Select the table's columns and check types; mismatched files cannot be read together."""
        schema = self._schema(base) or rows.schema
        rows = rows.select(*schema.names)
        if rows.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"cannot add {rows.schema.simpleString()} to {schema.simpleString()}"
            )
        return rows

    def _write(self, rows: DataFrame, level: int = 0) -> list[str]:
        if self.partition_by and self._gather:
            # Write one file per small partition and split large partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        folder = f"{_get_write_prefix(level)}{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partition_by).parquet(
            f"{self._root.path}/{folder}"
        )
        return self._leaves(folder)

    def _leaves(self, folder: str) -> list[str]:
        return self._root.glob(
            "/".join([folder, *(f"{name}=*" for name in self.partition_by)])
        )

    def _commit(
        self,
        base: Version,
        schema: StructType,
        folders: list[str],
        note: Mapping[str, Any] | None = None,
    ) -> Version:
        manifest = Version(
            base.number + 1, schema.jsonValue(), folders, {**base.note, **(note or {})}
        )
        self._root.publish_text(
            _get_version_path(manifest.number), json.dumps(asdict(manifest), indent=1)
        )
        return manifest

    def _compact(self, base: Version, level: int = 0) -> None:
        candidates = [f for f in base.folders if f.startswith(_get_write_prefix(level))]
        counts = Counter(map(_parse_partition, candidates))
        to_compact = [
            f for f in candidates if counts[_parse_partition(f)] >= APPENDS_PER_REWRITE
        ]
        if to_compact:
            rows = self._scan(to_compact, self._schema(base))
            folders = sorted(set(base.folders) - set(to_compact)) + self._write(
                rows, level + 1
            )
            self._compact(self._commit(base, rows.schema, folders), level + 1)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            columns = (lit(None).cast(f.dataType).alias(f.name) for f in schema)
            return self.spark.range(1).select(*columns).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._root.path}/data"
        )
        return reader.parquet(*(f"{self._root.path}/{f}" for f in folders)).select(
            *schema.names
        )

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; consecutive numbers need no listing."""
        latest, step = 0, 1
        while step:
            if self._root.exists(_get_version_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _get_version_path(number: int) -> str:
    return f"versions/{number:08d}.json"


def _get_write_prefix(level: int) -> str:
    return f"data/write=r{level}-"


def _parse_partition(folder: str) -> str:
    """Return a folder's partition path, e.g. 'period_start=2013-10-01', or '' if unpartitioned."""
    return "/".join(folder.split("/")[2:])


def _values(folder: str) -> list[str]:
    return [segment.partition("=")[2] for segment in folder.split("/")[2:]]
