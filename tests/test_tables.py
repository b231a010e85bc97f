"""Tests for replace, append and merge on output tables, including interrupted writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, raise_error

from tests.comparing import assert_same_rows
from uptally.sources import tables, workspace
from uptally.sources.files import Folder
from uptally.sources.keyed import KeyedTable
from uptally.sources.tables import Table

JAN, FEB, MAR = (date(2013, month, 1) for month in (1, 2, 3))
SCHEMA = "id int, value int, month date"


@pytest.fixture
def rows(spark):
    def make_df(*values: tuple) -> DataFrame:
        values_sql = ", ".join(
            f"({key}, {value}, DATE '{month}')" for key, value, month in values
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(id, value, month)")

    return make_df


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), ["month"], SCHEMA)


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, tmp_path, table):
    assert not table.exists() and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_overwrites_only_selected_partitions(table, rows):
    initial_rows = [(1, 10, JAN), (2, 20, FEB), (3, 30, MAR)]
    table.overwrite(rows(*initial_rows))
    table.replace(rows((4, 40, JAN)), [(JAN,), (FEB,)])
    assert_same_rows(table.read(), [(4, 40, JAN), (3, 30, MAR)])
    assert_same_rows(table.read(version=1), initial_rows)
    assert [Path(folder).name for folder in table.superseded()] == [
        f"month={JAN}",
        f"month={FEB}",
    ]


def test_failed_or_invalid_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows((1, 10, JAN)))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            rows((2, 20, JAN)).withColumn("id", raise_error("disk full").cast("int"))
        )
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(rows((2, 20, FEB)), [(JAN,)])
    with pytest.raises(ValueError, match="cannot add"):
        table.append(rows((2, 2.5, JAN)))
    assert_same_rows(table.read(), [(1, 10, JAN)])


def test_existing_version_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_replayed_batch_is_returned_but_not_appended(table, rows):
    for batch_id in (0, 1, 1):
        assert table.append_once(rows((batch_id, 0, JAN)), batch_id).count() == 1
    assert_same_rows(table.read(), [(0, 0, JAN), (1, 0, JAN)])


def test_repeated_appends_trigger_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_REWRITE", 2)
    for batch_id in (0, 1, 2, 3, 3):
        assert (
            table.append_once(rows((batch_id, 0, JAN)), batch_id).first().id == batch_id
        )
    assert len(table.version().folders) == 1 and table.read().count() == 4


def test_merge_inserts_updates_and_deletes(spark, tmp_path, rows):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], part=col("id") % 2)
    is_deleted = col("value") < 0
    target.merge(rows((1, 10, JAN), (2, 20, JAN), (3, 30, FEB)))
    target.merge(rows((1, 11, JAN)))
    assert [Path(folder).name for folder in target.table.superseded()] == ["part=1"]
    for _ in range(2):
        target.merge(rows((2, -1, JAN), (9, -1, JAN), (4, 40, MAR)), delete=is_deleted)
        assert target.table.version().number == 3
    assert_same_rows(target.read(), [(1, 11, JAN), (3, 30, FEB), (4, 40, MAR)])
    assert_same_rows(
        target.matching(rows((3, 0, JAN), (2, 0, JAN)).select("id")), [(3, 30, FEB)]
    )
    target.merge(rows((2, 22, JAN), (3, -1, FEB)), delete=is_deleted)
    assert_same_rows(target.read(), [(1, 11, JAN), (2, 22, JAN), (4, 40, MAR)])
    assert len(target.table.version().folders) == 2


@pytest.mark.parametrize(
    ("chosen", "values"), [("true", {None, 1, 2}), ("false", set())]
)
def test_staged_with_values_handles_nulls_and_empty_input(spark, chosen, values):
    df = spark.range(9).filter(chosen).distinct()
    with workspace.staged_with_values(df, "copy", expr("nullif(id % 3, 0)")) as (
        staged_df,
        actual,
    ):
        assert actual == values
        assert_same_rows(staged_df, df)


def test_noop_or_null_partition_merge_does_not_create_table(spark, tmp_path, rows):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], part=col("id") % 2)
    target.merge(rows((1, 10, JAN)).filter("id < 0"))
    target.merge(rows((1, 10, JAN)), delete=lit(True))
    with pytest.raises(ValueError, match="outside the partitions"):
        target.merge(rows(("int(NULL)", 10, JAN)))
    assert not target.table.exists()


def test_release_deletes_only_scratch_files(spark, tmp_path, rows):
    rows((1, 10, JAN)).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    with workspace.staged(source_df, "copy") as staged_df:
        (file,) = (Path(name.removeprefix("file:")) for name in staged_df.inputFiles())
        workspace.release(source_df, staged_df.select("id"))
        assert file.exists()
    assert not file.exists() and source_df.count() == 1


def fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_is_under_shared_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs://shared/"})
    assert workspace.new_scratch_path(session, "x").startswith(
        "hdfs://shared/uptally/x-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(fake_session(master, {}), "x")


def test_local_session_creates_unique_scratch_paths_under_one_root():
    session = fake_session("local[2]", {})
    first, second = (Path(workspace.new_scratch_path(session, "x")) for _ in range(2))
    assert first != second and first.parent == second.parent
