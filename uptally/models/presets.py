"""Preconfigured model runs over a folder of Parquet tables, evaluated on 2014 data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from uptally.models import deadline_miss, forecast, priority, repair_time, themes, tiers
from uptally.plans.presets import PAY_MONTHS
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import new_scratch_path

TRAIN_TEST_SPLIT_DATE = date(2014, 1, 1)


def deadline_miss_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each 2014 issue misses its due date and incurs a fine."""
    inputs = Inputs.from_folder(spark, folder)
    model_path = new_scratch_path(spark, "deadline-model")
    return deadline_miss.deadline_miss_model(inputs, model_path, TRAIN_TEST_SPLIT_DATE)


def repair_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the repair time of each 2014 incident."""
    inputs = Inputs.from_folder(spark, folder)
    model_path = new_scratch_path(spark, "repair-model")
    return repair_time.repair_time_model(inputs, model_path, TRAIN_TEST_SPLIT_DATE)


def priority_from_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a priority for 2014 incidents, and for earlier incidents that lack a valid one."""
    inputs = Inputs.from_folder(spark, folder)
    model_path = new_scratch_path(spark, "priority-model")
    return priority.priority_from_summary(inputs, model_path, TRAIN_TEST_SPLIT_DATE)


def problem_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each check's problem count for the second quarter of 2014."""
    return forecast.problem_forecast(
        Inputs.from_folder(spark, folder), "2014-04-01", "2014-07-01"
    )


def reliability_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the checks into four tiers, as a basis for separate uptime targets."""
    return tiers.reliability_tiers(Inputs.from_folder(spark, folder))


def recurring_incident_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recurring incident themes in the pay months, highest impact first."""
    return themes.recurring_incident_themes(
        Inputs.from_folder(spark, folder), PAY_MONTHS
    )
