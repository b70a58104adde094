"""Text operators against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import decontamination, fertility, licences, near_copies, repeated_passages, words
from tests.llm import brute_force


def _texts() -> dict[int, str | None]:
    """Made-up prose with copies, near copies, shared passages and odd rows."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6))) for _ in range(400)]
    prose = [" ".join(draw.choices(vocabulary, k=draw.randint(40, 200))) for _ in range(40)]
    near = prose[0].split()
    near[7] = "changed"
    passage = " ".join(prose[1].split()[:38])
    odd = [None, "", " \n\t ", "one", "two words", "x" * 5000, "again " * 90, "a b c " * 40, prose[0], prose[0],
           " ".join(near), prose[2].upper(), f"{prose[3]}\n{passage}\n{prose[4]}", f"{prose[5]} {passage}", "\x00 \x85 ."]
    return dict(enumerate(prose + odd))


@pytest.fixture(scope="module")
def docs(spark):
    """The made-up texts, with extra columns named like the operators' own."""
    rows = [(key, text, "kept", 1) for key, text in _texts().items()]
    return spark.createDataFrame(rows, "doc_id long, text string, leaks string, starts int").repartition(3)


def test_word_codes_follow_words(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(words, "PIECE_BYTES", 64)
    texts = list(_texts().values())
    found = words.words_of(pa.array(texts, pa.string()))
    plain = [brute_force.SPACED.findall(text or "") for text in texts]
    assert [int(n) for n in found.first[1:] - found.first[:-1]] == [len(own) for own in plain]
    pairs = set(zip(found.codes.tolist(), (word for own in plain for word in own)))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


@pytest.mark.parametrize("most_bytes", [1 << 20, 200])
def test_leaks(spark, docs, most_bytes):
    texts = _texts()
    items = {1: " ".join(texts[8].split()[5:30]), 2: texts[9].upper(), 3: "two, words!", 4: None, 5: "..."}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark, most_bytes=most_bytes)
    n_hit = F.expr(decontamination.words_in_spans("leaks.spans"))
    got = {r[0]: (r[1], sorted(r[2])) for r in found.select("doc_id", n_hit, "leaks.items").collect()}
    assert got == brute_force.leaks(texts, items)
    clean = decontamination.remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    again = decontamination.find_leaks(clean, benchmark).where("size(leaks.items) > 0")
    assert again.count() == 0


def test_leaks_without_benchmark_or_documents(docs):
    none = docs.limit(0).select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.find_leaks(docs, none).where("size(leaks.items) > 0").count() == 0
    assert decontamination.find_leaks(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("together", [2000, 1])
def test_repeated_passages(docs, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "MINIMISER_STRETCHES", together)
    monkeypatch.setattr(repeated_passages, "BUCKET_STRETCHES", 5)
    left = repeated_passages.remove_repeats(docs)
    assert left.columns == docs.columns
    got = {r.doc_id: brute_force.SPACED.findall(r.text or "") for r in left.collect()}
    assert got == brute_force.without_repeats(_texts())
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_equal_rows_list_their_runs_once(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text, "a", "b")] * 300 + [(8, text + " more", "a", "b"), (9, "short", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, runs string")
    keyed = docs.selectExpr("xxhash64(doc_id) AS id_key", "xxhash64(doc_id, text) AS row_key", "text")
    assert {len(r.runs) for r in repeated_passages.repeated_windows(keyed).collect()} <= {1, 2, 3}
    left = repeated_passages.remove_repeats(docs)
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {(7, "", "a", "b"), (8, "more", "a", "b"), (9, "short", "a", "b")}


def test_near_copies(spark, docs):
    texts = _texts()
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == brute_force.near_groups(texts)
    kept = near_copies.drop_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_few_near_copies_in_a_large_group_of_edited_texts(spark):
    """Most of these made-up texts are a little too different, but share large buckets."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(304)]
    edited = [draw.sample(range(304), 7) for _ in range(200)]
    texts = {}
    for key, places in enumerate(edited + edited[:50]):  # only edits at the same places leave texts similar
        own = base.copy()
        for place in places:
            own[place] = f"e{draw.randrange(10**9)}"
        texts[key] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = brute_force.near_groups(texts)
    assert 1 < len(set(expected.values())) < len(texts)
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == expected


def test_long_chains_have_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in near_copies.connected(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_base_measures_and_bands(docs):
    import os

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    measured = fertility.measure_texts(docs, model)
    for row in measured.collect():
        text = _texts()[row.doc_id]
        own = brute_force.SPACED.findall(text or "")
        assert (row.base.n_words, row.base.word_chars) == (len(own), sum(map(len, own)))
        assert row.base.n_repeat_words == brute_force.repeat_words(text)


def test_ordinary_sentences_are_accepted(spark):
    import os

    texts = ["The ferry leaves the old harbour at nine and reaches the island before noon.",
             "Das Boot verlässt den alten Hafen um neun und erreicht die Insel vor Mittag.",
             "Паром уходит из старой гавани в девять и прибывает на остров до полудня.",
             "aGk3 " * 200, "zq7#x!" * 60, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    measured = fertility.measure_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r.tokens.accepted for r in measured.collect()}
    assert got == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False}


def test_most_poor_and_few_good_texts_are_rejected(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    judged = fertility.document_fertility(spark, sf001).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.5 and kept[1] > 0.9


def test_licence_notices(spark):
    texts = ["Some text.\nLicensed under the Apache License, Version 2.0.\nMore.", "released under the  MIT license!",
             "Released under the moon", None, "", "MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [x.licence for x in r.licences] for r in licences.find_licences(docs).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: []}


def test_licence_texts_headers_and_titles(spark):
    known = dict(reversed(licences.NOTICES[:-1]))
    grant = next(t for n, t in licences.NOTICES if n == "MIT" and t.startswith("Permission"))
    gpl = next(t for n, t in licences.NOTICES if n == "GPL-3.0" and t.startswith("This program"))
    three = next(t for n, t in licences.NOTICES if n == "BSD-3-Clause" and t.startswith("Redistribution"))
    # Texts made up around real notices.
    cases = [("MIT License", ["MIT"]), ("// SPDX-License-Identifier: Apache-2.0\nint main;", ["Apache-2.0"]),
             (grant.replace(" ", "\n * ", 12), ["MIT"]), ("word " * 3000 + gpl + " end" * 3000, ["GPL-3.0"]),
             ("Copyright (c) 2020 Jane Doe. Released under the MIT License.", ["MIT"]),
             (three.replace("the copyright holder", "Example Limited"), ["BSD-3-Clause"]),
             ("We like the MIT license and you may use this software.", []),
             (f"{gpl} {grant}", ["GPL-3.0", "MIT"]), (" ".join([known["CC-BY-SA-4.0"]] * 50), ["CC-BY-SA-4.0"])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: [x.licence for x in r.licences] for r in licences.find_licences(docs).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_window_dice_equals_plain_sets():
    draw = np.random.default_rng(4)
    for _ in range(50):
        codes, template = draw.integers(0, 12, draw.integers(1, 40)), set(draw.integers(0, 12, 6).tolist())
        width = int(draw.integers(1, len(codes) + 1))
        got = licences.window_dice(codes, np.isin(codes, list(template)), width, len(template))
        sets = [set(codes[i:i + width].tolist()) for i in range(len(codes) - width + 1)]
        assert got == pytest.approx([2 * len(s & template) / (len(s) + len(template)) for s in sets])


def test_windows_are_searched_in_parts(monkeypatch):
    import pyarrow as pa

    texts = pa.array(list(_texts().values()), pa.string())
    windows = decontamination.benchmark_windows(pa.array([str(i) for i in range(20)]), texts[:20], 10)
    whole = decontamination.find_windows(texts, windows)
    monkeypatch.setattr(decontamination, "SEARCHED_WINDOWS", 7)
    assert decontamination.find_windows(texts, windows).equals(whole)


def test_benchmark_windows_take_little_memory():
    import pyarrow as pa

    draw = np.random.default_rng(8)
    texts = pa.array([" ".join(map(str, draw.integers(1000, 99999, 200))) for _ in range(500)])
    found = decontamination.benchmark_windows(pa.array([str(i) for i in range(500)]), texts, 10)
    held = [found.known, found.symbols, *found.begins.values(), *(part for own in found.owners.values() for part in own)]
    assert len(found.begins[10]) == 500 * 191 and sum(part.nbytes for part in held) < 5 * texts.nbytes
