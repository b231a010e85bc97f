"""Input table readers for files, Spark catalogs and JDBC databases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from uptally.sources.schemas import CODE_TABLE_SCHEMA, CODE_TABLES, conform_to_schema

# Approximate micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 << 30


class Source(Protocol):
    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read a table with exactly the columns and types of `schema`."""


@dataclass(frozen=True)
class FileSource:
    """Reads each table from a file or folder named `<table>.<format>`.

    By default the declared schema is passed to the reader, which avoids schema inference. With
    `verify`, the schema is inferred from the files, then validated and cast. Use it for files
    that no earlier load has validated, since Spark fills missing columns with nulls.
    """

    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    verify: bool = False

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.{self.format}"

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if self.verify:
            return conform_to_schema(reader.load(self.path(table)), table, schema)
        return reader.schema(schema).load(self.path(table))

    def read_stream(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Stream the table's files as they arrive, regardless of modification time."""
        path = self.path(table)
        # File streams require a directory or a glob; using a glob also supports a single file.
        pattern = f"{path[:-1]}[{path[-1]}]"
        limit = (
            {}
            if "maxFilesPerTrigger" in self.options
            else {"maxBytesPerTrigger": BATCH_BYTES}
        )
        reader = spark.readStream.format(self.format).schema(schema)
        return reader.options(**{"maxFileAge": "36500d", **limit, **self.options}).load(
            pattern
        )


@dataclass(frozen=True)
class CatalogSource:
    """Reads tables from a Spark catalog. `names` overrides the catalog name of a table."""

    database: str
    names: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        df = spark.table(f"{self.database}.{self.names.get(table, table)}")
        return conform_to_schema(df, table, schema)


@dataclass(frozen=True)
class CodeTableSource:
    """Builds `issue_codes` as the union of one (`id`, `pname`) lookup table per kind."""

    source: Source

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        def read_codes(kind: str) -> DataFrame:
            df = self.source.read(spark, kind, CODE_TABLE_SCHEMA)
            return df.selectExpr(f"'{kind}' AS kind", "id AS code", "pname")

        return conform_to_schema(
            reduce(DataFrame.union, map(read_codes, CODE_TABLES)), table, schema
        )


# Numeric partition column for parallel JDBC reads of each table that grows over time.
JDBC_PARTITION_COLUMNS = {
    "issues": "id",
    "component": "id",
    "nodeassociation": "source_node_id",
    "changegroup": "id",
    "changeitem": "groupid",
    "customfieldvalue": "issue",
    "userbase": "id",
    "sla_factor": "component_id",
    "sla_owner": "component_id",
    "alerts": "clock",
}


@dataclass(frozen=True)
class JdbcSource:
    """Reads database tables over parallel JDBC connections, with predicate pushdown.

    `options` are Spark's JDBC options, such as the user and password. `bounds` sets the lower and
    upper bounds of a table's partition column; if omitted, they are queried from the database.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    bounds: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        db_table = self.names.get(table, table)
        df = self._load(spark, dbtable=db_table, **self._split(spark, table, db_table))
        return conform_to_schema(df, table, schema)

    def _split(self, spark: SparkSession, table: str, db_table: str) -> dict[str, str]:
        column = JDBC_PARTITION_COLUMNS.get(table)
        if column is None or self.connections < 2:
            return {}
        bounds_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {db_table}"
        )
        lower, upper = (
            self.bounds.get(table) or self._load(spark, query=bounds_query).first()
        )
        if lower is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(int(lower)),
            "upperBound": str(int(upper)),
            "numPartitions": str(self.connections),
        }

    def _load(self, spark: SparkSession, **options: str) -> DataFrame:
        defaults = {"url": self.url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        return (
            spark.read.format("jdbc")
            .options(**{**defaults, **self.options, **options})
            .load()
        )
