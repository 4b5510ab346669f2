"""The corpus pipeline, stage by stage and as a whole, on small tables made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, source string, hits string, row string, shard string"
PASSAGE = "the quick brown fox jumps over the lazy dog while twelve wizards watch from afar"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, toxic ones among them, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = []
    for i in range(400):
        # An invented word stands for abuse.
        tone = "you zorgish zorgling go away" if i % 4 == 0 else "we thank the friendly gardener"
        rows.append((i, f"{tone} number {i} of {i * i} and {i * 7919 % 1000}", "web" if i % 3 else None, "h", "r", "s"))
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [i for i in range(400) if i % 4]


def test_one_near_duplicate_stays_with_all_its_columns(spark, folder):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [
        (7, text, "a", "h7", "r7", "s7"),
        (3, text, "b", "h3", "r3", "s3"),
        (None, text, "b", "h0", "r0", "s0"),
        (9, "something else altogether", "b", "h9", "r9", "s9"),
    ]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), folder)
    assert sorted(tuple(r) for r in kept.collect()) == [rows[1], rows[3]]


def test_benchmark_passages_are_cut_and_texts_without_words_stay(spark, folder):
    rows = [
        (1, f"Before it. {PASSAGE.upper()} After it.", "a", "h1", None, "s"),
        (2, PASSAGE, "a", "h2", None, "s"),
        (3, None, "a", "h3", None, "s"),
        (4, "", None, "h4", None, "s"),
    ]
    cut = corpus_pipeline.cut_benchmark_passages(spark, spark.createDataFrame(rows, DOCS), folder)
    got = {r.doc_id: (r.text and r.text.split(), r.hits) for r in cut.collect()}
    assert got == {1: (["Before", "it.", "After", "it."], "h1"), 3: (None, "h3"), 4: ("", "h4")}


def test_texts_are_searched_for_passages_once(spark, folder, capsys):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.cut_benchmark_passages(spark, docs, folder).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_what_is_left_of_a_text_keeps_every_character(spark, folder):
    text = f"«Größe», 名前!\n{PASSAGE}; then… {PASSAGE}\t— Ende é"
    cut = corpus_pipeline.cut_benchmark_passages(
        spark, spark.createDataFrame([(1, text, "a", "h", "r", "s")], DOCS), folder
    )
    assert [r.text for r in cut.collect()] == ["«Größe», 名前!\n; then… \t— Ende é"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_all_stages_together(spark, folder):
    index = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert index and all(r.doc_id % 4 for r in index)
    ends = [0]
    for r in index:
        assert r.start == ends[-1]
        ends.append(r.start + r.n_tokens)
