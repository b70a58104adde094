"""All stages of the corpus pipeline on a small table of made-up texts with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


@pytest.fixture
def tables(spark, tmp_path):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(500)]

    def prose(words):
        return " ".join(draw.choices(vocabulary, k=words))

    texts = {i: prose(120) for i in range(30)}
    question, passage = prose(20), prose(60)
    texts |= {30: None, 31: "", 32: texts[0], 33: texts[0] + " more", 34: f"{prose(50)} {question} {prose(50)}",
              35: f"{prose(50)} {passage}", 36: f"{passage} {prose(50)}", 37: prose(300_000)}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path), docs, texts, question, passage


def test_stages_keep_columns_and_do_their_work(spark, tables):
    folder, docs, texts, question, passage = tables
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), folder)
        assert empty.count() == 0
        docs = stage(spark, docs, folder).persist()
        assert name == "tokens" or docs.columns == empty.columns == columns
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(rows) == set(texts) - {32, 33}  # copies of the first text
    assert all(r.decodes for r in rows.values())
    assert rows[30].n_tokens == rows[31].n_tokens == 0 and rows[37].n_tokens > 300_000
    assert rows[35].n_tokens < rows[1].n_tokens
    clean = {r.doc_id: bytes(r.tokens) for r in corpus_pipeline.run(spark, folder).collect()}
    assert clean == {i: bytes(r.tokens) for i, r in rows.items()}
