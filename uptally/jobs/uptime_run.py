"""End-to-end uptime pay run: load two monitor feeds into an events table and compute pay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from uptally.functions.times import day_start_epoch, epoch_to_timestamp, month_of
from uptally.operators import alerts, ledger, outages
from uptally.operators.alerts import NEW_MONITOR, OLD_MONITOR
from uptally.operators.keys import check_unique_keys
from uptally.periods import DateLike, Months, as_date, first_of_month
from uptally.plans.ledgers import SCHEME_KEY_RULES
from uptally.sources.inputs import Inputs
from uptally.sources.readers import Source
from uptally.sources.tables import Table

FEED_SCHEMA = "clock bigint, subject string"
EVENTS_SCHEMA = "check_name string, kind string, clock bigint, monitor int, month date"


def events_table(spark: SparkSession, target: str) -> Table:
    return Table(spark, f"{target}/events", ["monitor", "month"], EVENTS_SCHEMA)


def uptime_run(
    inputs: Inputs,
    target: str,
    old_feed: Source,
    new_feed: Source,
    as_of: DateLike,
    start: DateLike | None = None,
    cutover: DateLike | None = None,
) -> DataFrame:
    """Load each monitor's `alerts` into `<target>/events`, then compute uptime pay.

    A feed needs only `clock` and `subject`. Each is read for the months in which its monitor is
    authoritative. Both bounds are inclusive, so both feeds contribute events at the exact second
    of the cutover. See `pay_uptime_from_events` for the output.
    """
    check_unique_keys(inputs, *SCHEME_KEY_RULES["uptime"])
    months = Months.begun(start or inputs.rules.uptime_pay_start, as_of)
    cutover = as_date(cutover or inputs.rules.cutover)
    cutover_month = next(
        (month for month in months.starts if month >= cutover), months.end
    )
    table = events_table(inputs.spark, target)
    timezone = inputs.rules.uptime_timezone
    _load(table, OLD_MONITOR, old_feed, Months(months.start, cutover_month), timezone)
    _load(table, NEW_MONITOR, new_feed, Months(cutover_month, months.end), timezone)
    return _compute_uptime_pay(inputs, target, months, cutover)


def pay_uptime_from_events(
    inputs: Inputs, target: str, months: Months, cutover: DateLike | None = None
) -> DataFrame:
    """Publish `<target>/outages` and `<target>/ledger` from the events stored by `uptime_run`.

    A rerun overwrites whole month partitions. Returns, per service and month: the `monitor`, owner,
    counts of all `problems` and `unpaired` ones, `down_seconds` of paired ones, and the `bonus`.
    """
    check_unique_keys(inputs, *SCHEME_KEY_RULES["uptime"])
    return _compute_uptime_pay(
        inputs, target, months, as_date(cutover or inputs.rules.cutover)
    )


def _load(
    table: Table, monitor: int, feed: Source, months: Months, timezone: str
) -> None:
    if not months:
        return
    start_epoch = day_start_epoch(months.start, timezone)
    end_epoch = day_start_epoch(months.end, timezone)
    alerts_df = feed.read(table.spark, "alerts", FEED_SCHEMA).filter(
        col("clock").between(start_epoch, end_epoch)
    )
    events_df = (
        alerts.classify_alerts(alerts_df.withColumn("monitor", lit(monitor)))
        .filter("kind IS NOT NULL")
        .select(
            *alerts.EVENT_KEY,
            "monitor",
            month_of(epoch_to_timestamp("clock", timezone)).alias("month"),
        )
        .distinct()
    )
    # The inclusive end falls in the next month's partition; preserve later events already there.
    next_month_df = table.read_partitions(
        lambda *values: values == (str(monitor), str(months.end))
    )
    affected_months = Months(months.start, first_of_month(months.end, 1))
    table.replace(
        events_df.union(next_month_df.filter(col("clock") > end_epoch)),
        [(monitor, month) for month in affected_months.starts],
    )


def _compute_uptime_pay(
    inputs: Inputs, target: str, months: Months, cutover: date
) -> DataFrame:
    def publish_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(inputs.spark, f"{target}/{name}", ["period_start"])
        return table.replace(df, months.partitions)

    events_df = events_table(inputs.spark, target).read_partitions(
        lambda _, month: str(months.start) <= month <= str(months.end)
    )
    service_events_df = outages.get_service_month_events(
        events_df, inputs, months, cutover
    )
    outages_df = publish_table(
        "outages",
        outages.pair_within_months(service_events_df, inputs.rules.uptime_timezone),
    )
    downtime_df = ledger.compute_monthly_service_downtime(inputs, months, outages_df)
    ledger_df = publish_table(
        "ledger", ledger.build_uptime_entries(downtime_df, inputs.rules)
    )
    details_df = downtime_df.drop("person_uid").withColumnRenamed(
        "check_name", "component"
    )
    return ledger_df.join(details_df, ["component", "period_start"]).select(
        "component",
        "period_start",
        outages.authoritative_monitor(cutover).alias("monitor"),
        "person_uid",
        *(
            coalesce(count_col, lit(0)).alias(count_col)
            for count_col in ("problems", "unpaired")
        ),
        "down_seconds",
        "bonus",
    )
