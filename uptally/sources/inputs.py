"""Input tables for a run and the rules used to interpret them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from uptally.rules import Rules
from uptally.sources.readers import CodeTableSource, FileSource, Source
from uptally.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded input tables. `inputs["issues"]` returns that table in its declared schema."""

    spark: SparkSession
    source: Source
    rules: Rules = Rules()
    overrides: Mapping[str, DataFrame | Source] = field(default_factory=dict)
    steps: DataFrame | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, rules: Rules = Rules()
    ) -> Inputs:
        """Create inputs that read each table from `<folder>/<table>.parquet`."""
        return cls(spark, FileSource(str(folder)), rules)

    def __getitem__(self, table: str) -> DataFrame:
        source = self.overrides.get(table, self.source)
        if isinstance(source, DataFrame):
            return source
        if table not in self._opened:
            self._opened[table] = source.read(self.spark, table, SCHEMAS[table])
        return self._opened[table]

    def stream(self, table: str) -> DataFrame:
        """Return a table as a stream, from its file source or a streaming DataFrame override."""
        source = self.overrides.get(table, self.source)
        if isinstance(source, FileSource):
            return source.read_stream(self.spark, table, SCHEMAS[table])
        if isinstance(source, DataFrame) and source.isStreaming:
            return source
        raise ValueError(
            f"{table} is not read from files; pass a stream to with_tables()"
        )

    def is_in_files(self, table: str) -> bool:
        """Return whether a table is file-backed, and so supports both batch and streaming reads."""
        return isinstance(self.overrides.get(table, self.source), FileSource)

    def reopened(self) -> Inputs:
        """Return a copy with an empty table cache, so reads pick up newly added source data."""
        return replace(self)

    def verified(self) -> Inputs:
        """Return a copy that validates file source schemas. Other sources are always validated."""

        def with_validation(source: DataFrame | Source) -> DataFrame | Source:
            return (
                replace(source, verify=True)
                if isinstance(source, FileSource)
                else source
            )

        overrides = {
            table: with_validation(source) for table, source in self.overrides.items()
        }
        return replace(self, source=with_validation(self.source), overrides=overrides)

    def with_tables(self, **tables: DataFrame | Source) -> Inputs:
        """Return a copy with the given tables overridden by DataFrames or other sources.

        Overriding a change log table invalidates any precomputed steps.
        """
        unknown_tables = tables.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(
                f"no such input table: {', '.join(sorted(unknown_tables))}"
            )
        steps = None if tables.keys() & {"changegroup", "changeitem"} else self.steps
        return replace(self, overrides={**self.overrides, **tables}, steps=steps)

    def with_code_tables(self, source: Source | None = None) -> Inputs:
        """Return a copy that reads issue codes from the tracker's three separate lookup tables."""
        return self.with_tables(issue_codes=CodeTableSource(source or self.source))

    def with_steps(self, steps: DataFrame) -> Inputs:
        """Return a copy that uses precomputed open and close steps instead of the change log's."""
        return replace(self, steps=steps)

    def with_rules(self, **rule_overrides: object) -> Inputs:
        """Return a copy with the given rules overridden."""
        return replace(self, rules=replace(self.rules, **rule_overrides))
