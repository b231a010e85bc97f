"""Test that every preset with a SQL definition returns the same rows as that query."""

from __future__ import annotations

import inspect
import os
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import write_tables
from tests.comparing import assert_matches_sql, get_physical_plan
from uptally.definitions import load_definition, has_definition
from uptally.jobs import presets as jobs
from uptally.plans import presets as plans
from uptally.streaming import presets as streaming

PRESETS_WITH_DEFINITIONS = {
    name: preset
    for module in (plans, jobs, streaming)
    for name, preset in inspect.getmembers(module, inspect.isfunction)
    if preset.__module__ == module.__name__ and has_definition(name)
}
UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


def check(spark: SparkSession, folder: Path, name: str) -> None:
    result = PRESETS_WITH_DEFINITIONS[name](spark, str(folder))
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result))
    assert_matches_sql(result, folder, load_definition(name))


@pytest.fixture(scope="module")
def checks(
    request, spark, awkward_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected checks concurrently, since each uses only one core on tables this small."""
    dataset_dirs = {
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    if "TEST_DATA_DIR" in os.environ:
        dataset_dirs["sample"] = request.getfixturevalue("data_dir") / "sf0.01"
    selected_cases = (
        item.callspec for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        case.id: pool.submit(
            check, spark, dataset_dirs[case.params["tables"]], case.params["name"]
        )
        for case in selected_cases
        if case.params["tables"] in dataset_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PRESETS_WITH_DEFINITIONS)
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_preset_matches_sql_definition(request, checks, tables, name):
    if tables == "sample":
        request.getfixturevalue("data_dir")
    checks[f"{tables}-{name}"].result()
