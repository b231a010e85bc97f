"""Load alerts from each monitor's source into a single events table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from uptally.functions.times import day_start_epoch, epoch_to_month, epoch_to_timestamp
from uptally.operators import alerts
from uptally.periods import Months
from uptally.session import run_concurrently
from uptally.sources.inputs import Inputs
from uptally.sources.readers import Source
from uptally.sources.schemas import SCHEMAS
from uptally.sources.tables import Table


@dataclass(frozen=True)
class MonitorFeed:
    """A monitor's alert source and its effective date range, [`start`, `end`).

    A `dedicated` source, such as the monitor's own database, has no `monitor` column.
    """

    monitor: int
    source: Source
    start: date | None = None
    end: date | None = None
    dedicated: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read alerts in the date range, filtering on raw `clock` to allow predicate pushdown."""
        if self.dedicated:
            df = self.source.read(
                spark, "alerts", SCHEMAS["alerts"].replace("monitor int, ", "")
            )
            df = df.withColumn("monitor", lit(self.monitor))
        else:
            df = self.source.read(spark, "alerts", SCHEMAS["alerts"])
        return _filter_date_range(
            df.filter(col("monitor") == self.monitor), self.start, self.end
        )


def alerts_load(
    inputs: Inputs,
    target: str,
    months: Months | None = None,
    feeds: Sequence[MonitorFeed] = (),
) -> DataFrame:
    """Write deduplicated events to `<target>/events`, partitioned by month, and return them.

    Alerts whose subject does not parse as an event go to `<target>/quarantine`. If `months` is
    given, only those months are read and overwritten. If `feeds` is empty, both monitors are read
    from `inputs`, each for the period in which it was the active monitor.
    """
    spark = inputs.spark
    if feeds:
        raw_df = reduce(DataFrame.unionByName, (feed.read(spark) for feed in feeds))
    else:
        raw_df = inputs["alerts"].filter(alerts.is_from_active_monitor(inputs.rules))
    if months is not None:
        raw_df = _filter_date_range(raw_df, months.start, months.end)

    classified_df = alerts.classify_alerts(raw_df)
    invalid_df = classified_df.filter(~alerts.has_check_name()).select(*raw_df.columns)
    events = (
        classified_df.filter(alerts.has_check_name())
        .groupBy(*alerts.EVENT_KEY)
        .agg(count_distinct("monitor", "alertid").alias("deliveries"))
        .select(
            *alerts.EVENT_KEY,
            epoch_to_timestamp("clock").alias("event_time"),
            "deliveries",
        )
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{target}/{name}", ["period_start"])
        output_df = df.withColumn("period_start", epoch_to_month("clock"))
        return (
            table.overwrite(output_df)
            if months is None
            else table.replace(output_df, months.partitions)
        )

    stored_df, _ = run_concurrently(
        spark,
        partial(write_table, "events", events),
        partial(write_table, "quarantine", invalid_df),
    )
    return stored_df.drop("period_start")


def _filter_date_range(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    if start is not None:
        df = df.filter(col("clock") >= day_start_epoch(start))
    if end is not None:
        df = df.filter(col("clock") < day_start_epoch(end))
    return df
