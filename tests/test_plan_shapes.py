"""Tests for the physical plan properties that let queries scale to a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows, get_physical_plan
from uptally import Months
from uptally.operators import issues, outages
from uptally.operators.joins import skew_join
from uptally.plans import availability, ledgers, presets, reports, worktime

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    dim_df = spark.range(10_000).groupBy(expr("id % 5000 AS key")).count()
    totals = (
        skew_join(fact_df, dim_df, "key", "left")
        .groupBy("key")
        .agg(expr("sum(id * count)"))
    )
    assert sum(total for _, total in totals.collect()) == 300_000 * 299_999
    assert "skew=true" in get_physical_plan(totals)


def test_scan_and_shuffle_counts_are_independent_of_month_count(awkward, configure):
    configure(NO_BROADCAST_CONF)

    def get_scans_and_shuffles(months: Months) -> list[str]:
        plan = get_physical_plan(worktime.issue_month_minutes(awkward, months))
        return re.findall(r"FileScan|Exchange", plan)

    one_month = get_scans_and_shuffles(Months.single("2013-10-01"))
    assert one_month == get_scans_and_shuffles(
        Months.between("2005-01-01", "2015-01-01")
    )
    assert (one_month.count("FileScan"), one_month.count("Exchange")) == (5, 9)


def test_monthly_shuffle_counts_with_auto_broadcast_disabled(awkward, configure):
    configure(NO_BROADCAST_CONF)
    assert (
        get_physical_plan(ledgers.penalty_ledger(awkward, "2013-10-01")).count(
            "Exchange"
        )
        == 29
    )
    plan = get_physical_plan(
        reports.time_in_work_report(awkward, "2013-10-01", "2013-11-01")
    )
    assert plan.count("Exchange") == 19
    assert not re.search(r"(Window|Aggregate).*(summary|pkey)", plan)


def test_large_code_lookup_falls_back_to_equivalent_join(awkward, monkeypatch):
    def label_issues():
        return issues.with_label(
            issues.get_typed_issues(awkward), awkward, "priority", "pname"
        )

    inline = label_issues()
    monkeypatch.setattr(issues, "INLINE_CODES", 2)
    assert "Join" in get_physical_plan(
        label_issues()
    ) and "Join" not in get_physical_plan(inline)
    assert_same_rows(label_issues().select(*inline.columns), inline)


def test_single_month_pushes_down_date_filter_and_scans_change_items_once(
    awkward, configure
):
    configure({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    minutes = worktime.issue_month_minutes(awkward, Months.single("2013-10-01"))
    minutes.collect()
    final_plan, _ = get_physical_plan(minutes).split("== Initial Plan ==")
    assert "GreaterThanOrEqual(created,2013-10-01T00:00)" in final_plan
    assert final_plan.count("changeitem.parquet") == 1


def test_predicate_pushdown_and_column_pruning(awkward, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    alerts_plan = get_physical_plan(ledgers.uptime_ledger_v1(awkward, "2013-02-01"))
    assert (
        "GreaterThanOrEqual(clock,1359676800)" in alerts_plan
        and "EqualTo(monitor,1)" in alerts_plan
    )
    tracker_plan = get_physical_plan(
        availability.monthly_availability(awkward, presets.PAY_MONTHS)
    )
    assert (
        "EqualTo(field,status)" in tracker_plan
        and "In(newvalue, [1,5])" in tracker_plan
    )
    assert "summary" not in tracker_plan and "oldvalue" not in tracker_plan


def test_event_pairing_deduplicates_without_hash_aggregate(spark):
    week = 7 * 86400
    events = [
        ("PROBLEM", 5),
        ("OK", 5),
        ("PROBLEM", 6),
        ("OK", 3 * week),
        ("PROBLEM", 4 * week),
    ]
    rows = [("web", *event) for event in events] * 2
    pairs = outages.pair_with_next_recovery(
        spark.createDataFrame(rows, "check_name string, kind string, clock long")
    )
    assert (
        "Aggregate" not in get_physical_plan(pairs)
        and get_physical_plan(pairs).count("Exchange") == 3
    )
    assert_same_rows(
        pairs, [("web", 5, 5), ("web", 6, 3 * week), ("web", 4 * week, None)]
    )


def test_top_n_limit_is_applied_before_shuffle(awkward):
    plan = get_physical_plan(
        availability.costliest_incidents(awkward, presets.PAY_MONTHS)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "preset",
    [
        presets.status_steps,
        presets.work_intervals,
        presets.status_history_audit,
        presets.assignee_at_close,
        presets.change_failure_rate,
        presets.merged_component_downtime,
        presets.outage_report,
        presets.outage_episodes,
        presets.flapping_bursts,
        presets.incident_outage_match,
    ],
)
def test_windows_are_partitioned_by_multiple_columns(spark, awkward_dir, preset):
    plan = get_physical_plan(preset(spark, str(awkward_dir)))
    partition_specs = re.findall(
        r"Window \[.*\], \[(.*)\], \[.*\]$", plan, re.MULTILINE
    )
    assert partition_specs and all("," in columns for columns in partition_specs)
