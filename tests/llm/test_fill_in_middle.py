"""Cut and rearranged texts against a version with regular expressions, and their way back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tarmac.llm import fill_in_middle

UNITS = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def _texts() -> list[str | None]:
    draw = random.Random(8)
    letters = "ab cdeZ\n\t<PSM>é中😀\x00.1"
    drawn = ["".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(300)]
    return [None, "", "a", "é", "<", "one <P> mark", "<M>", "word " * 40_000, "x" * 100_000, "😀" * 50_000, *drawn]


def _plain(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    first, second, moved, form = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = UNITS.findall(text)
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or moved % 100 >= 90:
        return len(units), "plain", None, None, text
    if form % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece", [1 << 20, 5])
def test_texts_are_cut_at_units_and_come_back(piece, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "PIECE_BYTES", piece)
    forms = set()
    for key, text in enumerate(_texts()):
        if piece < 10 and len(text or "") > 1000:
            continue
        *sizes, output = fill_in_middle.draw_and_arrange(str(key), (text or "").encode())
        assert (*sizes, output.decode()) == _plain(key, text)
        assert fill_in_middle.restore(bytes(output), sizes[1]).decode() == (text or "")
        forms.add(sizes[1])
    assert forms == {"plain", "psm", "spm"}


def test_tables_keep_their_columns(spark):
    rows = [(key, text, 1) for key, text in enumerate(_texts())] + [(None, "no key at all", 1), (3, "é", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output int")
    both = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs))
    assert both.columns == ["doc_id", "text", "output", "arranged", "restored"]
    got = both.collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.arranged) == _plain(row.doc_id, row.text) and row.restored == (row.text or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
