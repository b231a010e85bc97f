"""Streaming jobs that consume the alert stream."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    sequence,
)

from uptally.functions.times import (
    floor_div,
    epoch_to_month,
    epoch_to_timestamp,
    month_of,
)
from uptally.operators import alerts, ledger, outages, tariffs
from uptally.operators.alerts import EVENT_KEY
from uptally.operators.calendars import explode_months
from uptally.operators.increments import get_column_bounds
from uptally.operators.joins import skew_join
from uptally.periods import Months
from uptally.plans.ledgers import SCHEME_KEY_RULES
from uptally.session import run_concurrently
from uptally.sources.inputs import Inputs
from uptally.sources.keyed import KeyedTable, BatchLog
from uptally.sources.schemas import SCHEMAS
from uptally.sources.workspace import staged
from uptally.streaming.job import StreamJob

EVENT_SCHEMA = "check_name string, kind string, clock bigint"


class MonthPartitionedLog(BatchLog):
    """A batch log partitioned by the month of its `clock` column (epoch seconds)."""

    def __init__(self, job: StreamJob, name: str, schema: str) -> None:
        super().__init__(
            job.spark, f"{job.target}/{name}", schema, epoch_to_month("clock")
        )

    def since(self, start: int, end: int | None = None) -> DataFrame:
        """Read rows with `clock >= start`, through the whole month containing `end` if given."""
        pruned_df = self.read(
            lambda month: _get_month_partition(start) <= month
            and (end is None or month <= _get_month_partition(end))
        )
        return pruned_df.filter(col("clock") >= start)

    def between(self, start: int, end: int) -> DataFrame:
        return self.since(start, end).filter(col("clock") <= end)


class AlertEvents(StreamJob):
    """Stores deduplicated events and quarantines alerts with unparseable subjects."""

    def __init__(self, inputs: Inputs, target: str) -> None:
        super().__init__(inputs, target)
        self.events = MonthPartitionedLog(
            self, "events", f"{EVENT_SCHEMA}, event_time timestamp_ntz"
        )
        self.quarantine = MonthPartitionedLog(self, "quarantine", SCHEMAS["alerts"])

    def arrivals(self) -> DataFrame:
        monitor_filter = alerts.is_from_active_monitor(self.inputs.rules)
        return alerts.classify_alerts(
            self.inputs.stream("alerts").filter(monitor_filter)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        min_clock, max_clock = get_column_bounds(batch_df, "clock")
        if min_clock is None:
            return
        existing_events = self.events.between(min_clock, max_clock)
        events = batch_df.filter(alerts.has_check_name()).select(*EVENT_KEY).distinct()
        timestamped_events = events.withColumn(
            "event_time", epoch_to_timestamp("clock")
        )
        new_events = timestamped_events.join(existing_events, EVENT_KEY, "left_anti")
        run_concurrently(
            self.spark,
            lambda: self.events.add(new_events, batch_id),
            lambda: self.quarantine.add(
                batch_df.filter(~alerts.has_check_name()), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.events.read()


class AlertStorms(StreamJob):
    """Detects triggers with at least `min_deliveries` alerts in a 1-hour window (15-minute slide)."""

    SLIDE_SECONDS = 900
    SLIDES_PER_WINDOW = 4

    def __init__(self, inputs: Inputs, target: str, min_deliveries: int = 20) -> None:
        super().__init__(inputs, target)
        self.min_deliveries = min_deliveries
        self.log = MonthPartitionedLog(
            self, "deliveries", "triggerid bigint, alertid bigint, clock bigint"
        )
        self.storms = KeyedTable(
            self.spark,
            f"{self.target}/storms",
            "triggerid bigint, window_start timestamp_ntz, deliveries bigint, "
            "first_clock bigint, last_clock bigint",
            key=["triggerid", "window_start"],
            part=month_of("window_start"),
        )

    def arrivals(self) -> DataFrame:
        alerts_df = self.inputs.stream("alerts").filter(
            alerts.is_from_active_monitor(self.inputs.rules)
        )
        return alerts_df.select("triggerid", "alertid", "clock")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        window_seconds = self.SLIDE_SECONDS * self.SLIDES_PER_WINDOW
        new_alerts = self.log.add(batch_df.distinct(), batch_id)
        min_clock, max_clock = get_column_bounds(new_alerts, "clock")
        if min_clock is None:
            return
        alerts_in_range = skew_join(
            self.log.between(min_clock - window_seconds, max_clock + window_seconds),
            _get_clock_bounds(new_alerts, "triggerid"),
            "triggerid",
        ).filter(
            col("clock").between(
                col("since") - window_seconds, col("until") + window_seconds
            )
        )

        # Pre-aggregate per slide interval so only the counts are exploded into their four windows.
        slide = floor_div("clock", self.SLIDE_SECONDS) * self.SLIDE_SECONDS
        slide_counts = alerts_in_range.groupBy(
            "triggerid", "since", "until", slide.alias("slide")
        ).agg(
            count_distinct("alertid").alias("deliveries"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
        )
        earliest_start = col("slide") - window_seconds + self.SLIDE_SECONDS
        window_starts = sequence(earliest_start, "slide", lit(self.SLIDE_SECONDS))
        storm_windows = (
            slide_counts.withColumn("start", explode(window_starts))
            .filter(f"start + {window_seconds} > since AND start <= until")
            .groupBy("triggerid", "start")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.min("first_clock").alias("first_clock"),
                F.max("last_clock").alias("last_clock"),
            )
            .filter(col("deliveries") >= self.min_deliveries)
        )
        self.storms.merge(
            storm_windows.withColumn("window_start", epoch_to_timestamp("start"))
        )

    def result(self) -> DataFrame:
        return self.storms.read()


class EventJob(StreamJob):
    """Base class for jobs that log each check's problem and recovery events."""

    def __init__(self, inputs: Inputs, target: str) -> None:
        super().__init__(inputs, target)
        self.log = MonthPartitionedLog(self, "events", EVENT_SCHEMA)

    def arrivals(self) -> DataFrame:
        return alerts.get_event_alerts(
            self.inputs.stream("alerts"), self.inputs.rules
        ).select(*EVENT_KEY)


class OutagePairing(EventJob):
    """Pairs each problem with its first recovery, updating the pair if an earlier one arrives late.

    Pairs are partitioned by start and end month, with separate partitions for unpaired problems,
    so a batch reads only the partitions that overlap its time range.
    """

    PAIR = ["check_name", "start_clock", "end_clock"]
    # Sentinel end month for unpaired problems; sorts lexicographically after every real month.
    UNPAIRED = "open"

    def __init__(self, inputs: Inputs, target: str) -> None:
        super().__init__(inputs, target)
        start_month, end_month = (
            epoch_to_month(c).cast("string") for c in ("start_clock", "end_clock")
        )
        self.outages = KeyedTable(
            self.spark,
            f"{self.target}/outages",
            "check_name string, start_clock bigint, end_clock bigint, down_seconds bigint",
            key=self.PAIR,
            part=concat_ws("_", start_month, coalesce(end_month, lit(self.UNPAIRED))),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.log.add(batch_df.distinct(), batch_id)
        check_bounds, (min_clock, max_clock) = _get_clock_bounds(
            new_events, "check_name"
        ), get_column_bounds(new_events, "clock")
        if min_clock is None:
            return

        def overlaps_batch(partition: str) -> bool:
            start, end = partition.split("_")
            return start <= _get_month_partition(
                max_clock
            ) and end >= _get_month_partition(min_clock)

        # A stored pair can change only if it had not ended before its check's earliest event in this
        # batch. Like a new problem, it can then match only a recovery at or after that time.
        affected_pairs = (
            skew_join(self.outages.read(overlaps_batch), check_bounds, "check_name")
            .filter(
                "start_clock <= until AND (end_clock IS NULL OR end_clock >= since)"
            )
            .select(*self.PAIR)
        )
        clock_by_kind = create_map(
            lit(alerts.PROBLEM), "start_clock", lit(alerts.OK), "end_clock"
        )
        existing_events = affected_pairs.select(
            "check_name", explode(clock_by_kind)
        ).dropna()
        recoveries = skew_join(
            self.log.since(min_clock, max_clock), check_bounds, "check_name"
        ).filter((col("kind") == alerts.OK) & (col("clock") >= col("since")))
        events = new_events.union(existing_events).union(recoveries.select(*EVENT_KEY))
        with staged(outages.pair_with_next_recovery(events), "pairs") as initial_pairs:
            pairs = self._with_later_recoveries(initial_pairs, max_clock)
            stale_pairs = affected_pairs.subtract(pairs).withColumn(
                "outdated", lit(True)
            )
            changes = pairs.unionByName(stale_pairs, allowMissingColumns=True)
            with_downtime = changes.withColumn(
                "down_seconds", expr("end_clock - start_clock")
            )
            self.outages.merge(with_downtime, delete=col("outdated"))

    def result(self) -> DataFrame:
        return self.outages.read()

    def _with_later_recoveries(self, pairs: DataFrame, max_clock: int) -> DataFrame:
        """Search beyond the batch's months for recoveries, only for problems still unpaired."""
        open_checks = pairs.filter("end_clock IS NULL").select("check_name").distinct()
        if open_checks.isEmpty():
            return pairs
        later_recoveries = self.log.since(max_clock + 1).filter(
            col("kind") == alerts.OK
        )
        candidates = skew_join(later_recoveries, open_checks, "check_name", "left_semi")
        first_recoveries = candidates.groupBy("check_name").agg(
            F.min("clock").alias("clock")
        )
        return skew_join(pairs, first_recoveries, "check_name", "left").selectExpr(
            "check_name", "start_clock", "coalesce(end_clock, clock) AS end_clock"
        )


class OverdueProblems(EventJob):
    """Escalates overdue problems, retracting an escalation if an on-time recovery arrives late.

    The current time is the latest event time across all checks, so idle checks are escalated too.
    """

    def __init__(
        self, inputs: Inputs, target: str, allowed_seconds: int = 1800
    ) -> None:
        super().__init__(inputs, target)
        self.allowed_seconds = allowed_seconds
        self.escalations = KeyedTable(
            self.spark,
            f"{self.target}/escalations",
            "check_name string, start_clock bigint, due_clock bigint",
            key=["check_name", "start_clock"],
            part=epoch_to_month("start_clock"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.log.add(batch_df.distinct(), batch_id)
        min_clock, max_clock = get_column_bounds(new_events, "clock")
        if min_clock is None:
            return
        checked_until = self.escalations.table.version().note.get(
            "checked_until", min_clock
        )
        high_water_mark = max(checked_until, max_clock)

        # Evaluate problems that have just become due, and those whose escalation a recovery in
        # this batch could retract.
        timeout = self.allowed_seconds
        recent_events = self.log.between(
            min(min_clock, checked_until) - timeout, max_clock + timeout
        )
        is_pending = col("clock") >= checked_until - timeout
        candidates = recent_events.filter(is_pending)
        if min_clock < checked_until:
            earlier_events = skew_join(
                recent_events.filter(~is_pending),
                _get_clock_bounds(new_events, "check_name"),
                "check_name",
            )
            affected_events = earlier_events.filter(
                col("clock") + timeout >= col("since")
            )
            candidates = candidates.union(affected_events.select(*EVENT_KEY))
        deadline = col("start_clock") + timeout
        problems = outages.pair_with_next_recovery(candidates).withColumn(
            "due_clock", deadline
        )
        due_problems = problems.filter(
            (deadline < high_water_mark) & (col("start_clock") <= max_clock)
        )
        recovered_in_time = col("end_clock") <= deadline
        self.escalations.merge(
            due_problems,
            delete=recovered_in_time,
            note={"checked_until": high_water_mark},
        )

    def result(self) -> DataFrame:
        return self.escalations.read()


class UptimeLedger(StreamJob):
    """Maintains the uptime ledger for `months`, recomputing only the entries a batch affects."""

    key_rules = SCHEME_KEY_RULES["uptime"]

    def __init__(self, inputs: Inputs, target: str, months: Months) -> None:
        super().__init__(inputs, target)
        self.months = months
        month = col("period_start")
        self.log = BatchLog(
            self.spark,
            f"{self.target}/events",
            f"{EVENT_SCHEMA}, period_start date",
            month,
        )
        self.ledger = KeyedTable(
            self.spark,
            f"{self.target}/ledger",
            ledger.LEDGER_SCHEMA,
            key=["component", "period_start"],
            part=month,
        )

    def prepare(self) -> None:
        if not self.ledger.table.exists():
            service_months = explode_months(
                tariffs.get_monitored_services(self.inputs), self.months
            )
            initial_downtime = service_months.withColumn(
                "down_seconds", lit(None).cast("long")
            )
            self.ledger.merge(
                ledger.build_uptime_entries(initial_downtime, self.inputs.rules)
            )

    def arrivals(self) -> DataFrame:
        return self.inputs.stream("alerts").select("monitor", "clock", "subject")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        rules = self.inputs.rules
        batch_inputs = self.inputs.with_tables(alerts=batch_df)
        service_alerts = outages.get_service_month_alerts(
            batch_inputs, self.months, rules.cutover
        )
        new_events = self.log.add(service_alerts.distinct(), batch_id)
        affected_events = self.log.matching(
            new_events.select("period_start", "check_name")
        )
        downtime = outages.sum_paired_downtime(
            outages.pair_within_months(affected_events, rules.uptime_timezone)
        )
        service_downtime = downtime.join(
            tariffs.get_monitored_services(self.inputs), "check_name"
        )
        self.ledger.merge(ledger.build_uptime_entries(service_downtime, rules))

    def result(self) -> DataFrame:
        return self.ledger.read()


def _get_clock_bounds(batch_df: DataFrame, key: str) -> DataFrame:
    """Return the minimum (`since`) and maximum (`until`) `clock` per key in a batch."""
    return batch_df.groupBy(key).agg(
        F.min("clock").alias("since"), F.max("clock").alias("until")
    )


def _get_month_partition(epoch_seconds: int) -> str:
    """Return the month partition value for a Unix timestamp."""
    return datetime.fromtimestamp(epoch_seconds, UTC).date().replace(day=1).isoformat()
