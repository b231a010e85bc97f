"""Test that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from uptally import Inputs, Months
from uptally.definitions import load_definition
from uptally.jobs.activity import summarize_activity
from uptally.plans import pay_audits, presets


def test_repair_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    exact = {
        row[:2]: row[2]
        for row in run_sql(sample_dir, load_definition("sorted_repair_minutes"))[1]
    }
    rows = presets.approx_repair_percentiles(spark, str(sample_dir)).collect()
    assert {row[:2]: row.spans for row in rows} == {
        key: len(values) for key, values in exact.items()
    }
    for row in rows:
        durations = exact[row[:2]]
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            low = max(math.floor((quantile - 0.005) * row.spans) - 1, 0)
            high = min(math.ceil((quantile + 0.005) * row.spans), row.spans - 1)
            assert durations[low] <= estimate <= durations[high]


def assert_activity_is_close(estimates_df, source_dir) -> None:
    exact = {
        row[:3]: row[3:]
        for row in run_sql(source_dir, load_definition("exact_activity"))[1]
    }
    actual = {row[:3]: row[3:] for row in estimates_df.collect()}
    assert actual.keys() == exact.keys()
    for key, (edit_count, *distinct_counts) in exact.items():
        assert actual[key][0] == edit_count
        for estimate, count in zip(actual[key][1:], distinct_counts, strict=True):
            assert abs(estimate - count) <= 0.05 * count


def test_active_counts_are_within_five_percent(spark, data_dir, tmp_path):
    inputs = Inputs.from_folder(spark, data_dir / "sf0.1")
    assert_activity_is_close(
        summarize_activity(inputs, str(tmp_path)), data_dir / "sf0.1"
    )


def test_longer_periods_roll_up_from_stored_monthly_sketches(
    awkward, awkward_dir, tmp_path
):
    summarize_activity(
        awkward, str(tmp_path), Months.between("2012-01-01", "2013-10-01")
    )
    recent_inputs = awkward.with_tables(
        changegroup=awkward["changegroup"].filter("year(created) > 2012")
    )
    counts_df = summarize_activity(
        recent_inputs, str(tmp_path), Months.between("2013-10-01", "2015-01-01")
    )
    assert_activity_is_close(counts_df, awkward_dir)


def test_audit_sample_is_stratified_and_deterministic(awkward, awkward_dir):
    columns, ledger = run_sql(awkward_dir, load_definition("piece_rate_backfill"))
    strata, payments = {}, {}
    for row in (dict(zip(columns, values)) for values in ledger):
        bonus = row["bonus"]
        stratum = (
            "unpriced" if bonus is None else "negative" if bonus < -0.001 else "regular"
        )
        key = row["period_start"], row["component"], row["issueid"]
        strata[key], payments[key] = stratum, (row["person_uid"], bonus)
    stratum_sizes = Counter((key[0], stratum) for key, stratum in strata.items())

    def draw_sample(inputs: Inputs, seed: int) -> list:
        return pay_audits.payout_audit_sample(
            inputs, presets.PAY_MONTHS, seed, size=3
        ).collect()

    sample = draw_sample(awkward, seed=1)
    sample_sizes = Counter((row.period_start, row.stratum) for row in sample)
    assert sample_sizes == {
        stratum: min(size, 3) for stratum, size in stratum_sizes.items()
    }
    for row in sample:
        assert (row.person_uid, row.bonus) == pytest.approx(payments[row[:3]], abs=1e-6)
        stratum = row.period_start, strata[row[:3]]
        assert (row.stratum_rows, row.weight) == (
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )

    repartitioned_inputs = awkward.with_tables(
        issues=awkward["issues"].repartition(5, F.hash("pkey"))
    )
    assert_same_rows(draw_sample(repartitioned_inputs, seed=1), sample)
    assert {row[:3] for row in draw_sample(awkward, seed=2)} != {
        row[:3] for row in sample
    }
