"""Ranking, BPE, sharding, url rules and speaker roles."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tarmac.llm import bpe, ranking, sharding, transcripts, url_rules
from tarmac.session import read_table


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_encoding_equals_tiktoken(spark, ranks_path):
    ranks = bpe.read_ranks(ranks_path)
    other = tiktoken.Encoding("plain", pat_str=bpe.SPLIT.replace(r"\p{White_Space}", r"\s").replace(
        r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    letters = "abcdethe  \n\t\x1c\x85\xa0éßñ中文字😀'st.,!!##1234\x00"
    texts = [None, "", " ", "a" * 3000] + ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    both = bpe.decode_tokens(bpe.encode_texts(docs, ranks_path), ranks_path)
    for row in both.collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == other.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")


def test_encoder_remembers_a_bounded_number_of_pieces():
    pieces = bpe.Pieces({bytes([byte]): byte for byte in range(256)})
    numbers = " ".join(map(str, range(100_000, 370_000)))  # made up, all different
    assert pieces.encode(numbers) == b"".join(bytes([byte, 0, 0, 0]) for byte in numbers.encode())
    assert len(pieces) <= 1 << 18


def test_decoder_waits_for_whole_characters():
    tokens = ["é中".encode()[i:i + 1] for i in range(5)]
    assert list(bpe.decode_stream(range(5), tokens, items=1)) == ["", "é", "", "", "中", ""]
    assert "".join(bpe.decode_stream(range(4), tokens, items=1)) == "é�"


def test_quality_on_held_out_labels(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    scored = ranking.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in scored]) >= 0.95


def test_quality_without_labels_keeps_everything(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    learned = ranking.learn_quality(docs, read_table(spark, sf0001, "labels").limit(0))
    assert ranking.score_quality(docs, learned).where(F.col("score") < ranking.CUT_SCORE - 1e-9).count() == 0


def test_quality_learns_from_every_labelled_text(spark):
    # Made-up texts.
    texts = [(i, "plain words here", 1) for i in range(300)] + [(i, "plain ## words", 0) for i in range(300, 340)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int").where(
        ~ranking.is_held_out(F.col("doc_id")))
    good, poor = (rows.where(F.col("quality") == kind).count() for kind in (1, 0))
    dealt = ranking.in_blocks(rows.select("doc_id", (F.col("quality") == 1).alias("good"), F.array(
        F.col("doc_id").cast("double")).alias("features")), good, poor, block_texts=4).collect()
    assert all(row.above and row.below for row in dealt)
    assert {f[0] for row in dealt for f in row.above + row.below} == {r.doc_id for r in rows.collect()}
    learned = ranking.learn_quality(rows, rows, block_texts=4)
    assert [r.score >= ranking.CUT_SCORE - 1e-9 for r in ranking.score_quality(rows, learned).orderBy("doc_id").collect()
            ] == [True] * good + [False] * poor


def test_pair_sums_are_those_of_all_pairs():
    draw = np.random.default_rng(1)
    above, below, weights = draw.normal(size=(5, 3)), draw.normal(size=(4, 3)), draw.normal(size=3)
    apart = (above[:, None] - below).reshape(-1, 3)
    wrong = 1 / (1 + np.exp(apart @ weights))
    expected = [[20], -apart.T @ wrong, ((apart.T * (wrong * (1 - wrong))) @ apart).ravel()]
    assert np.allclose(ranking.pair_sums(above, below, weights), np.concatenate(expected))


def test_shards_differ_by_one_row_and_move_little(spark):
    rows = spark.range(1001).selectExpr("if(id < 50, 7, id) AS id", "'x' AS shard")
    placed = {n: sharding.assign_shards(rows, "id", n) for n in (8, 9)}
    for n, frame in placed.items():
        sizes = frame.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"),
                                           F.max("slot").alias("last")).collect()
        assert sum(r.n for r in sizes) == 1001 and max(r.n for r in sizes) - min(r.n for r in sizes) <= 1
        assert len(sizes) == n and all(r.n == r.slots == r.last + 1 for r in sizes)
    before, after = ({r.id: r.shard for r in frame.where("id > 50").collect()} for frame in placed.values())
    assert np.mean([before[key] != after[key] for key in before]) < 0.4
    assert sharding.assign_shards(rows.limit(0), "id", 8).count() == 0


def test_a_thousand_shards_and_own_columns(spark):
    rows = spark.range(5000).selectExpr("id", "1 AS rank", "'a' AS low", "'b' AS cell", "'c' AS copies")
    placed = sharding.assign_shards(rows, "id", 1000)
    assert placed.columns == [*rows.columns, "shard", "slot"]
    assert placed.drop("shard", "slot").exceptAll(rows).count() == 0
    sizes = placed.groupBy("shard").count().collect()
    assert len(sizes) == 1000 and {r["count"] for r in sizes} == {5}


def test_idle_encoders_are_freed(monkeypatch):
    monkeypatch.setattr(bpe, "IDLE_SECONDS", 0.01)
    kept, ranks = bpe.KeptEncoder(), {bytes([i]): i for i in range(256)}
    first = kept.get("one", lambda: ranks)
    assert kept.get("one", dict) is first and kept.get("two", lambda: ranks) is not first
    kept.rest()
    kept.alarm.join()
    assert kept.pieces is None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_url_verdicts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    duckdb.sql(f"CREATE OR REPLACE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    want = duckdb.sql(url_rules.PAGE_URL_VERDICTS_SQL).fetchall()
    got = [tuple(r) for r in url_rules.page_url_verdicts(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_nested_rules(spark):
    rules = spark.createDataFrame([("a.b", "/x", "block"), ("a.b", "/x/y", "allow"), ("b", "/", "allow"),
                                   ("", "/", "block")], "host string, path string, verdict string")
    urls = ["http://a.b/x/y/z", "http://A.b/xx?q", "http://c.a.b/x", "http://ab/x", "http://b/x", None, "b/x", "://b/"]
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, default="none")
    got = {r.url: r.rule for r in found.collect()}
    assert got == dict(zip(urls, ["a.b/x/y", "a.b/x", "a.b/x", None, "b/", None, None, "b/"]))


def test_roles_are_the_same_in_blocks(spark, sf001, monkeypatch):
    turns = read_table(spark, sf001, "conversations")
    learned = transcripts.learn_roles(turns.where("conv_id % 2 = 0"))
    held_out = turns.where("conv_id % 2 = 1")
    whole = transcripts.recover_roles(held_out, *learned)
    right = whole.join(held_out, ["conv_id", "turn"]).agg(F.avg((F.col("speaker") == F.col("role")).cast("int")))
    assert right.first()[0] > 0.9
    whole = sorted(map(tuple, whole.collect()))
    monkeypatch.setattr(transcripts, "BLOCK_TURNS", 3)
    assert sorted(map(tuple, transcripts.recover_roles(held_out, *learned).collect())) == whole


def test_a_text_with_several_speakers_is_parsed(spark, sf001, monkeypatch):
    learned = transcripts.learn_roles(read_table(spark, sf001, "conversations"))
    # Chat turns made up for the test.
    texts = ["User:\nWhere is it?\n\nAssistant: Here.\nOr there.\n**User**: Thanks", "No speaker is named.\nNowhere.", None, ""]
    rows = [(1, 0, texts[0])] + [(2, 0, texts[1])] * 5 + [(None, None, t) for t in texts[1:]]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, text string").withColumn("place", F.lit("own"))
    found = transcripts.recover_roles(turns, *learned).collect()
    parsed = sorted((r.part, r.speaker, r.text) for r in found if r.conv_id == 1)
    assert parsed == [(0, "user", "User:\nWhere is it?\n"), (1, "assistant", "Assistant: Here.\nOr there."),
                      (2, "user", "**User**: Thanks")]
    assert sorted((r.text for r in found if r.conv_id != 1), key=str) == sorted([texts[1]] * 6 + texts[2:], key=str)
    assert transcripts.recover_roles(turns.limit(0), *learned).count() == 0
    monkeypatch.setattr(transcripts, "BLOCK_TURNS", 2)
    sizes = transcripts.in_blocks(turns).groupBy("block").count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] <= 2 and sizes[1] == len(rows)


def test_rendering_drops_the_marker(spark):
    frame = spark.createDataFrame([("user", "User: Hi"), ("assistant", "no marker"), ("user", None)], "s string, t string")
    got = [r[0] for r in frame.select(transcripts.render_turn(F.col("s"), F.col("t"))).collect()]
    assert got == ["<|user|>\nHi\n<|end|>\n", "<|assistant|>\nno marker\n<|end|>\n", "<|user|>\n\n<|end|>\n"]
