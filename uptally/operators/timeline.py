"""Skew-tolerant window operations that avoid processing a key's entire history in one task.

A bot can generate a third of all edits on a single issue, and a flapping check a third of all
alerts, so `Window.partitionBy(key)` does not scale. Instead, each key's rows are split into
ordered slices, such as hours. Windows are evaluated within each slice, then only the boundary
rows are partitioned by key to propagate state between slices. The largest window partition is
either one slice or two rows per slice of a key.

Every operator is a linear chain of windows, so its input is computed only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)


@dataclass(frozen=True)
class Timeline:
    """Partitioning and ordering for per-key window operations.

    `order` must break any ties that affect the result, and `slice` must be non-decreasing in
    `order`. Without a `slice`, rows are range-partitioned into slices of roughly equal size. This
    handles any distribution, at the cost of an extra shuffle and a sampling pass.

    If every key is known to have few rows, set `short` so that `with_previous` and
    `with_running_values` use a single window. Any number of such steps then share one shuffle.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice: Column | None = None
    short: bool = False

    def cut(self, df: DataFrame) -> DataFrame:
        if self.slice is not None:
            return df.withColumn("_slice", self.slice)
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return partitioned.withColumn("_slice", spark_partition_id())

    def within_key(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def across_slices(self) -> WindowSpec:
        """Return a window over each key's boundary rows, whose `_lane` is null.

        All other rows remain partitioned by slice.
        """
        return Window.partitionBy(*self.keys, "_lane").orderBy(*self.order)


def _slice_partition_key(is_boundary: Column) -> Column:
    return when(~is_boundary, col("_slice"))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_previous(df: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's previous row (null on its first row)."""
    values = struct(*columns)
    slice_window = timeline.within_slice()
    if timeline.short:
        return df.withColumn("previous", lag(values).over(timeline.within_key()))
    sliced = timeline.cut(df).withColumns(
        {
            "previous": lag(values).over(slice_window),
            "_last": lead("_slice").over(slice_window).isNull(),
        }
    )
    keyed = sliced.withColumn(
        "_lane", _slice_partition_key(col("previous").isNull() | col("_last"))
    )
    previous = coalesce("previous", lag(values).over(timeline.across_slices()))
    return keyed.withColumn("previous", previous).drop("_slice", "_lane", "_last")


def with_running_values(
    df: DataFrame,
    timeline: Timeline,
    totals: dict[str, Column] | None = None,
    latest: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    `totals` are cumulative sums starting from 0. `latest` values are forward-filled over nulls,
    which is equivalent to an as-of join when `df` is the union of both sides.
    """
    totals, latest = totals or {}, latest or {}
    values = {**totals, **latest}

    def aggregate(name: str, value: Column | str) -> Column:
        return F.sum(value) if name in totals else last(value, ignorenulls=True)

    if timeline.short:
        cumulative_window = _cumulative_frame(timeline.within_key())
        running_values = {
            name: aggregate(name, value).over(cumulative_window)
            for name, value in values.items()
        }
        zero_filled_totals = {
            name: coalesce(running_values[name], lit(0)) for name in totals
        }
        return df.withColumns(running_values | zero_filled_totals)

    slice_window = timeline.within_slice()
    partial_aggregates = timeline.cut(df).withColumns(
        {
            name: aggregate(name, value).over(_cumulative_frame(slice_window))
            for name, value in values.items()
        }
        | {"_lane": _slice_partition_key(lead("_slice").over(slice_window).isNull())}
    )

    # Each slice's last row holds its partial aggregate. Combine the preceding slices' aggregates
    # on that row, then propagate the result to the rest of its slice.
    preceding_slices_window = timeline.across_slices().rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_carryover = partial_aggregates.withColumns(
        {
            f"_before_{name}": when(
                isnull("_lane"), aggregate(name, name).over(preceding_slices_window)
            )
            for name in values
        }
    )
    full_slice_window = Window.partitionBy(*timeline.keys, "_slice")

    def merge_carryover(name: str) -> Column:
        carryover = first(f"_before_{name}", ignorenulls=True).over(full_slice_window)
        if name in totals:
            return coalesce(name, lit(0)) + coalesce(carryover, lit(0))
        return coalesce(name, carryover)

    merged = with_carryover.withColumns(
        {name: merge_carryover(name) for name in values}
    )
    return merged.drop("_slice", "_lane", *(f"_before_{name}" for name in values))


def find_state_runs(
    df: DataFrame, timeline: Timeline, state_col: str, target_state: object
) -> DataFrame:
    """Find each key's runs of consecutive rows in `target_state` (gaps and islands).

    The timeline must be ordered by column names, with the time column first. Each run has the
    keys, the order columns of its first row, `until` (the time of the first row after the run, or
    null), `n_rows`, and `is_first` (true if the key has no earlier rows).
    """
    is_target_state = col(state_col) == target_state
    time_col = timeline.order[0]
    slice_window = timeline.within_slice()
    boundary_window = timeline.across_slices()

    run_starts = (
        timeline.cut(df)
        .withColumns(
            {
                "_row": row_number().over(slice_window),
                "_rows": count("*").over(_unbounded_frame(slice_window)),
                "_repeats": lag(state_col)
                .over(slice_window)
                .eqNullSafe(col(state_col)),
            }
        )
        .filter("NOT _repeats")
    )
    next_start_row = coalesce(lead("_row").over(slice_window), col("_rows") + 1)
    is_slice_start = col("_row") == 1
    is_boundary = is_slice_start | isnull("until")
    partial_runs = (
        run_starts.withColumns(
            {
                "until": lead(time_col).over(slice_window),
                "n_rows": next_start_row - col("_row"),
            }
        )
        .filter(is_target_state | is_boundary)
        .withColumn("_lane", _slice_partition_key(is_boundary))
    )

    # A slice's first run continues the previous slice's last run if their states match.
    previous_state = lag(state_col).over(boundary_window)
    linked_runs = partial_runs.withColumns(
        {
            "_continues": is_slice_start & previous_state.eqNullSafe(col(state_col)),
            "is_first": is_slice_start & previous_state.isNull(),
            "until": coalesce("until", lead(time_col).over(boundary_window)),
        }
    )
    return (
        linked_runs.filter(is_target_state)
        .withColumn(
            "_run",
            count_if(~col("_continues")).over(_cumulative_frame(boundary_window)),
        )
        .groupBy(*timeline.keys, "_lane", "_run")
        .agg(
            *(
                min_by(name, "_slice").alias(name)
                for name in timeline.order
                if name != state_col
            ),
            max_by("until", "_slice").alias("until"),
            F.sum("n_rows").alias("n_rows"),
            F.max("is_first").alias("is_first"),
        )
        .drop("_lane", "_run")
    )
