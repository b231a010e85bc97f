"""Tests for full-table and incremental line deduplication."""

from __future__ import annotations

import re

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import assert_matches_sql, create_documents
from uptally.llm import presets
from uptally.llm.definitions import DEDUPLICATED_LINES_SQL
from uptally.llm.line_dedup import deduplicate_batch, deduplicate_lines
from uptally.llm.line_runs import LineHashIndex

SHARED_LINE = "A line that is shared"


def test_sample_data_matches_reference_sql(spark, data_dir):
    result = presets.line_dedup(spark, str(data_dir / "sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert_matches_sql(result, data_dir / "sf0.01", "documents", DEDUPLICATED_LINES_SQL)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join([SHARED_LINE, "short"] * 30_000)
    cases = [
        (
            -4,
            f"{SHARED_LINE}\n{SHARED_LINE}\nÉcole du nord",
            f"{SHARED_LINE}\n{SHARED_LINE}\nÉcole du nord",
            3,
            0,
        ),
        (
            2,
            f" \t{SHARED_LINE.upper()}\r\nécole du nord\nÉCOLE DU NORD",
            "école du nord",
            3,
            2,
        ),
        (3, "nine äöüß\nten  äöüßé", "nine äöüß\nten  äöüßé", 2, 0),
        (
            4,
            f"nine äöüß\nten  äöüßé\n {SHARED_LINE}\n",
            f"nine äöüß\n {SHARED_LINE}\n",
            4,
            1,
        ),
        (5, None, "", 1, 0),
        (6, "", "", 1, 0),
        (7, SHARED_LINE, "", 1, 1),
        (8, f"only in number eight\n{SHARED_LINE}", "only in number eight", 2, 1),
        (8, f"only in number eight\n{SHARED_LINE}", "only in number eight", 2, 1),
        (8, f"{SHARED_LINE}\nonly in number eight", "only in number eight", 2, 1),
        (None, SHARED_LINE, SHARED_LINE, 1, 0),
        (2**62, long_text, "\n".join(["short"] * 30_000), 60_000, 30_000),
    ]
    docs = create_documents(spark, [case[:2] for case in cases])
    result = deduplicate_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = [
        (doc_id, *expected_values, "extra") for doc_id, _, *expected_values in cases
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped", "lost"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents(spark, [])).isEmpty()


def test_incremental_dedup_handles_restarts_replays_and_compaction(spark, tmp_path):
    def process_batch(doc_id: int, text: str) -> str:
        index = LineHashIndex(spark, str(tmp_path), buckets=2, fanout=2)
        return (
            deduplicate_batch(create_documents(spark, [(doc_id, text)]), index)
            .first()
            .text
        )

    assert process_batch(9, SHARED_LINE) == SHARED_LINE
    assert process_batch(9, SHARED_LINE) == SHARED_LINE
    assert process_batch(1, f"{SHARED_LINE}\nthe second line") == "the second line"
    assert (
        process_batch(5, f"the third line\nthe second line\n{SHARED_LINE}")
        == "the third line"
    )
    levels = LineHashIndex(spark, str(tmp_path)).levels
    assert list(map(len, levels)) == [0, 0, 1]
    assert spark.read.parquet(f"{tmp_path}/{levels[2][0]}").count() == 3
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_sort_merge_join_shuffles_only_the_batch(spark, tmp_path):
    index = LineHashIndex(spark, str(tmp_path), buckets=2)
    line_hashes = spark.range(100).selectExpr(
        "id AS high", "-id AS low", "id AS doc_id"
    )
    index.claim(line_hashes.where("high < 10"))
    index.claim(line_hashes.where("high >= 90"))
    new_hashes = index.unclaimed(
        line_hashes.selectExpr("high", "low", "doc_id + 1 AS doc_id")
    )
    assert (
        get_physical_plan(new_hashes).count("Exchange") == 1
        and get_physical_plan(new_hashes).count("SortMergeJoin") == 2
    )
    assert new_hashes.count() == 80
