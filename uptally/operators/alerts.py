"""Parse alert subjects into events.

A monitor sends one alert per recipient. An *event* is keyed by check, kind (PROBLEM or OK) and
epoch second. The old monitor writes '<check>:PROBLEM', the new one 'PROBLEM: <check>'. Check names
may contain any characters, so subjects are matched by prefix or suffix, never by regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    substring,
    when,
)

from uptally.functions.times import DAY_SECONDS, floor_div, day_start_epoch
from uptally.operators.timeline import Timeline
from uptally.rules import Rules

OLD_MONITOR, NEW_MONITOR = 1, 2
PROBLEM, OK = "PROBLEM", "OK"
EVENT_KEY = ["check_name", "kind", "clock"]

# A check has at most two events per second, so a one-week slice has at most 1.2 million rows.
SLICE_SECONDS = 7 * DAY_SECONDS


def build_check_timeline(*tie_breakers: Column | str) -> Timeline:
    """Build a timeline of each check's events in chronological order."""
    return Timeline(
        ["check_name"], ["clock", *tie_breakers], floor_div("clock", SLICE_SECONDS)
    )


def build_reverse_timeline(key: str, *tie_breakers: Column | str) -> Timeline:
    """Build a reverse-chronological timeline per key, for looking up subsequent events."""
    negated_clock = -col("clock")
    return Timeline(
        [key], [negated_clock, *tie_breakers], floor_div(negated_clock, SLICE_SECONDS)
    )


def is_from_active_monitor(rules: Rules) -> Column:
    """Return whether an alert comes from the monitor that was active when it was sent."""
    monitor = col("monitor")
    before_cutover = col("clock") < day_start_epoch(rules.cutover)
    return ((monitor == OLD_MONITOR) & before_cutover) | (
        (monitor == NEW_MONITOR) & ~before_cutover
    )


def classify_alerts(alerts: DataFrame) -> DataFrame:
    """Add `kind` and `check_name`, both null unless the subject is in its monitor's format."""
    subject = col("subject")
    is_old = col("monitor") == OLD_MONITOR
    is_new = col("monitor") == NEW_MONITOR

    def matches_kind(kind: str) -> Column:
        return (is_old & subject.endswith(f":{kind}")) | (
            is_new & subject.startswith(f"{kind}: ")
        )

    # The marker is ASCII, so it can be stripped by byte offset without decoding the name.
    first_byte = when(is_old, 1).otherwise(_kind_prefix_bytes() + 1)
    check_name = substring(
        subject.cast("binary"), first_byte, _check_name_bytes()
    ).cast("string")
    kind = when(matches_kind(PROBLEM), PROBLEM).when(matches_kind(OK), OK)
    return alerts.withColumn("kind", kind).withColumn("check_name", check_name)


def has_check_name() -> Column:
    """Return whether a classified alert has a non-empty check name, and so reports an event."""
    return coalesce(_check_name_bytes() > 0, lit(False))


def _kind_prefix_bytes() -> Column:
    """Return the byte length of the kind plus its separator, ':' or ': '."""
    return expr(f"octet_length(kind) + if(monitor = {OLD_MONITOR}, 1, 2)")


def _check_name_bytes() -> Column:
    return octet_length("subject") - _kind_prefix_bytes()


def get_event_alerts(alerts: DataFrame, rules: Rules) -> DataFrame:
    """Return the active monitor's classified alerts, still with one row per delivery."""
    return classify_alerts(alerts.filter(is_from_active_monitor(rules))).filter(
        has_check_name()
    )


def deduplicate_events(alerts: DataFrame) -> DataFrame:
    """Deduplicate classified alerts into events: `check_name`, `clock` and `is_ok`."""
    return alerts.select(
        "check_name", "clock", (col("kind") == OK).alias("is_ok")
    ).distinct()
