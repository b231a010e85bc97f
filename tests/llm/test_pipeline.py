"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents, replace_words, generate_text
from uptally.llm import language_model
from uptally.llm.presets import WORD_TOKENIZER
from uptally.llm.tasks import map_partitions, ship_library
from uptally.llm.vocabularies import get_vocabulary_path
from uptally.sources import workspace

FOOTER = "All of the lobade is in the kimuna."


def write_tables(spark, output_dir, rows: list[tuple], trusted_ids: range):
    create_documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels = spark.createDataFrame(
        [(n, 1) for n in trusted_ids], "doc_id long, quality int"
    )
    labels.write.parquet(f"{output_dir}/labels.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n) for n in range(80)} | {
        None: generate_text(80),
        81: generate_text(81, 20_000),
    }
    # The low-quality text is deliberately corrupted, and the email address is synthetic.
    dirty_texts = {
        100: generate_text(100).upper().replace(" ", "### "),
        101: None,
        102: f"{generate_text(102)}\n{FOOTER}",
        103: f"{generate_text(103)}\n{FOOTER}",
        104: replace_words(generate_text(70), 50, by="bade"),
        105: replace_words(generate_text(105), 50, by="ann@example.org"),
    }
    rows = [*clean_texts.items(), *dirty_texts.items(), (60, clean_texts[60])]
    docs = write_tables(spark, tmp_path, rows, range(40))
    columns, texts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            texts_by_stage[name] = dict(docs.select("doc_id", "text").collect())

    expected = clean_texts | {n: dirty_texts[n] for n in (102, 103, 104, 105)}
    assert texts_by_stage["quality"] == expected
    expected[103] = generate_text(103)
    assert texts_by_stage["line_dedup"] == expected
    del expected[104]
    assert texts_by_stage["near_dedup"] == expected
    expected[105] = replace_words(generate_text(105), 50, by="[EMAIL]")
    assert texts_by_stage["pii"] == expected
    assert (
        spark.read.parquet(f"{tmp_path}/pii")
        .filter("n_chars != length(text)")
        .isEmpty()
    )
    assert docs.filter("piece = 0").count() == len(expected)


def test_published_sequences_contain_cleaned_text_tokens(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    # The email address is synthetic.
    write_tables(
        spark,
        tmp_path,
        [(1, generate_text(1)), (2, "Ask ann@example.org now")],
        range(0),
    )
    expected = {1: generate_text(1), 2: "Ask [EMAIL] now"}
    corpus_pipeline.publish(spark, str(tmp_path), f"{tmp_path}/out")

    cleaned_df = spark.read.parquet(f"{tmp_path}/out/documents.parquet")
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected
    (sequence,) = spark.read.parquet(f"{tmp_path}/out/sequences.parquet").collect()
    pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    tokens_by_doc = dict(zip(sequence.doc_ids, map(np.ndarray.tolist, pieces)))
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_TOKENIZER)))
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in expected.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], range(0))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_quality_stage_cleans_up_model_files(spark, tmp_path, monkeypatch):
    docs = write_tables(
        spark, tmp_path, [(n, generate_text(n, 4000)) for n in range(60)], range(60)
    )
    ship_library(spark)
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: str(scratch_dir))
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == 60
    assert (
        0 < sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet")) < 50_000
    )


def test_quality_stage_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    rows = [(n, generate_text(n, 10) + " long" + "o" * 500_000) for n in range(30)]
    docs = write_tables(spark, tmp_path, rows, range(30)).coalesce(1)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)

    def check_batch_size(batch):
        assert batch.get_total_buffer_size() < 6 << 20
        return batch

    def map_with_size_check(df, func, schema):
        return map_partitions(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(language_model, "map_partitions", map_with_size_check)
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == 30
    assert spark.conf.get(config_key) == original_value
