"""Tests that the models beat their baselines on held-out data and handle edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.building import SiteBuilder, parse_time, to_epoch_seconds
from tests.comparing import assert_matches_sql, assert_same_rows
from uptally import Months
from uptally.definitions import compose_query, load_definition
from uptally.models import (
    effects,
    forecast,
    presets,
    priority,
    repair_time,
    themes,
    tiers,
)
from uptally.sources.tables import Table


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def error_ratio(actual, predicted) -> float:
    """Return the log-scale mean absolute error divided by that of a constant median baseline."""
    actual = np.log1p(actual)
    predicted = np.log1p(predicted)
    return np.abs(actual - predicted).mean() / np.abs(actual - actual.median()).mean()


def test_deadline_model_ranks_late_issues_above_on_time_issues(spark, sample):
    scored = presets.deadline_miss_model(spark, sample).toPandas()
    late = scored.p_late[scored.late].values
    on_time = scored.p_late[~scored.late].values
    assert (late[:, None] > on_time[None, :]).mean() > 0.85
    assert scored.p_late.mean() == pytest.approx(scored.late.mean(), abs=0.03)


def test_deadline_model_returns_valid_probabilities_for_edge_cases(spark, awkward_dir):
    scored = presets.deadline_miss_model(spark, str(awkward_dir))
    assert_matches_sql(
        scored.drop("p_late"), awkward_dir, load_definition("late_closes")
    )
    assert {0 <= row.p_late <= 1 for row in scored.collect()} == {True}


def test_repair_time_model_beats_constant_baseline(spark, sample):
    scored = presets.repair_time_model(spark, sample).toPandas()
    assert error_ratio(scored.actual_minutes, scored.predicted_minutes) < 0.9


def test_repair_time_model_returns_valid_predictions_for_edge_cases(spark, awkward_dir):
    scored = presets.repair_time_model(spark, str(awkward_dir))
    assert_matches_sql(
        scored.drop("predicted_minutes"), awkward_dir, load_definition("repair_minutes")
    )
    assert {0 <= row.predicted_minutes < float("inf") for row in scored.collect()} == {
        True
    }


def test_priority_model_beats_majority_class_baseline(spark, sample):
    scored = (
        presets.priority_from_summary(spark, sample).where("priority <= 5").toPandas()
    )
    baseline_accuracy = scored.priority.value_counts(normalize=True).max()
    assert (
        scored.priority == scored.suggested_priority
    ).mean() > baseline_accuracy + 0.25


def test_priority_model_is_case_insensitive_and_supports_unicode(make_inputs, tmp_path):
    site = SiteBuilder()
    for issue_id in range(20):
        site.issue(issue_id, summary="касса встала", priority=1)
    for issue_id in range(20, 50):
        site.issue(issue_id, summary="page has a typo", priority=5)
    for issue_id, summary in enumerate(
        ["КАССА ВСТАЛА!", "Typo", None, "", "unseen"], start=100
    ):
        site.issue(issue_id, summary=summary, priority=None)
    scored = priority.priority_from_summary(
        make_inputs(site), f"{tmp_path}/model", "2014-01-01"
    )
    assert [row.suggested_priority for row in sorted(scored.collect())] == [
        1,
        5,
        5,
        5,
        5,
    ]
    token_counts = dict(
        Table(scored.sparkSession, f"{tmp_path}/model").read().collect()
    )
    assert token_counts["касса"] == [20, 0, 0, 0, 0] and len(token_counts) == 7


def test_high_cardinality_features_do_not_collide(spark):
    labels = spark.range(100_000).selectExpr(
        "id AS issue_id", "double(id % 7) AS label"
    )
    features = labels.selectExpr(
        "issue_id",
        "stack(2, 'everyone', '', 'own', string(issue_id)) AS (family, trait)",
    ).withColumn("share", lit(1.0))
    fitted = effects.fit_effects(
        labels, features, ["own"], effects.IDENTITY_LINK, 0.0, shrinkage=0.0
    )
    scored = effects.margins(features, fitted).join(labels, "issue_id")
    assert scored.where("abs(margin - label) < 1e-9").count() == 100_000


def test_component_count_does_not_inflate_predicted_repair_time(make_inputs, tmp_path):
    site = SiteBuilder()
    for n in range(400):
        site.issue(n, "5@10-01" if n < 200 else "5@01-01 00:10", components=(n,))
    site.issue(
        400, "5@2014-02-02", components=range(200), created=parse_time("2014-02-01")
    )
    site.issue(401, "5@2014-02-02", components=(0,), created=parse_time("2014-02-01"))
    scored = repair_time.repair_time_model(
        make_inputs(site), str(tmp_path), "2014-01-01"
    )
    multi_component, single_component = (
        row.predicted_minutes for row in scored.collect()
    )
    assert multi_component == pytest.approx(single_component)


def test_forecast_beats_constant_baseline(spark, sample):
    scored = presets.problem_forecast(spark, sample)
    assert_matches_sql(
        scored.drop("predicted_problems"), sample, load_definition("quarter_problems")
    )
    scored = scored.toPandas()
    assert error_ratio(scored.actual_problems, scored.predicted_problems) < 0.8


def test_forecast_extrapolates_constant_rate_without_data_leakage(make_inputs):
    site = SiteBuilder()
    for day in range(1, 301):
        site.alert("daily", "PROBLEM", to_epoch_seconds("12-01 12:00") - day * 86400)
    for second in range(500):
        site.alert("daily", "PROBLEM", to_epoch_seconds("12-01") + second)
    (row,) = forecast.problem_forecast(
        make_inputs(site), "2013-12-01", "2013-12-31"
    ).collect()
    assert (row.actual_problems, row.predicted_problems) == (
        500,
        pytest.approx(30, rel=0.01),
    )


def test_tiers_explain_most_of_the_variance(spark, sample):
    checks = presets.reliability_tiers(spark, sample)
    features_sql = (
        "SELECT check_name, ln(count(*)) AS log_outages, ln(1 + avg(down_seconds)) AS log_length "
        "FROM outage_episodes WHERE end_clock IS NOT NULL GROUP BY check_name"
    )
    assert_matches_sql(checks.drop("tier"), sample, compose_query(features_sql))
    checks = checks.toPandas()
    points = checks[["log_outages", "log_length"]]
    within_tier_sse = (
        ((points - points.groupby(checks.tier).transform("mean")) ** 2).sum().sum()
    )
    assert within_tier_sse < ((points - points.mean()) ** 2).sum().sum() / 4
    tier_means = checks.groupby("tier").log_outages.mean()
    assert list(tier_means.index) == [1, 2, 3, 4] and tier_means.is_monotonic_increasing


@pytest.mark.parametrize("levels", [[], [1.0], [1.0, 2.0], [0.0, 1e-9, 2e-9, 9.0]])
def test_distinct_points_get_separate_tiers_when_enough_tiers_exist(spark, levels):
    points = [(level, 1.0) for level in levels] * 50
    checks = spark.createDataFrame(
        points, "log_outages double, log_length double"
    ).cache()
    expected = [(level, 1.0, tier) for tier, level in enumerate(levels, start=1)]
    assert_same_rows(tiers.assign_tiers(checks, 4).distinct(), expected)


def test_themes_group_similar_summaries_and_rank_by_downtime(make_inputs):
    site = SiteBuilder()
    site.component(1, "network", {1: 1.0, 996: 43200.0})
    summaries = {
        10: [
            "Tunnel is slow on vpn_7",
            "tunnel is slow, dock 2",
            "URGENT: tunnel is slow again",
        ],
        50: [
            "Касса выдаёт ошибку (каб. 4)",
            "КАССА ВЫДАЁТ ОШИБКУ",
            "касса снова выдаёт ошибку",
        ],
        2: ["принтер выдаёт ошибку", "Принтер выдаёт ошибку, склад"],
        1: ["сканер выдаёт ошибку", None],
    }
    for minutes, texts in summaries.items():
        for text in texts:
            steps = f"1@10-05 10:00, 5@10-05 10:{minutes:02d}"
            site.issue(
                len(site["issues"]), steps, summary=text, created=parse_time("10-05")
            )
    actual = themes.recurring_incident_themes(
        make_inputs(site), Months.single("2013-10-01")
    )
    assert [row[:6] for row in actual.collect()] == [
        (1, "касса выдаёт ошибку", 3, 1, 150.0, 150.0),
        (2, "tunnel is slow", 3, 1, 30.0, 30.0),
        (3, "принтер выдаёт ошибку", 2, 1, 4.0, 4.0),
        (None, None, 2, 1, 2.0, 2.0),
    ]


def test_normalize_summary_strips_tags_hosts_and_locations(spark):
    expected = {
        'Service "billing" is down': "service billing is down",
        "Service 'mail' is slow on mx1.example.org, North yard": "service mail is slow",
        "URGENT: Billing: import/export fails (room 4)": "billing import export fails",
        "[prod] [mail] Queue is full. Nothing is sent": "mail queue is full nothing is sent",
        "Tape stalls, nothing copied; see note": "tape stalls nothing copied",
        "Pump stopped, office is flooded, Annex B": "pump stopped office is flooded",
        "Сервер встал, работа остановлена, Склад Лесной": "сервер встал работа остановлена",
    }
    summaries = spark.createDataFrame(
        [(summary,) for summary in expected], "summary string"
    )
    assert (
        dict(
            summaries.select(
                "summary", themes.normalize_summary(col("summary"))
            ).collect()
        )
        == expected
    )


def test_short_and_long_themes_are_independent_of_other_incidents(make_inputs):
    site = SiteBuilder()
    long_summary = "the nightly copy of the main ledger never reaches the second site"
    site.component(1, "network", {1: 1.0})
    for summary in [
        "Outage",
        "[prod] outage!",
        long_summary,
        long_summary,
        *(["something else"] * 20_000),
    ]:
        site.issue(len(site["issues"]), summary=summary)
    inputs = make_inputs(site)
    months = Months.single("2013-10-01")
    for issues in (inputs["issues"].where(col("id") < 4), inputs["issues"]):
        actual = themes.recurring_incident_themes(
            inputs.with_tables(issues=issues), months
        )
        assert {("outage", 2), (long_summary, 2)} <= {
            row[1:3] for row in actual.collect()
        }
