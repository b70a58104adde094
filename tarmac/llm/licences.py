"""Find licence notices by comparing parts of texts with templates.

Both sides are reduced to lower-case words and their sets of word pairs, so line breaks,
case and punctuation don't matter.  A template matches where the Dice coefficient of its
set and that of equally many words of the text is high enough.  That bounds how far the
set sizes can differ and how many pairs must be shared, which rules out most templates
before any part of a text is compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.decontamination import ALPHANUMERIC
from tarmac.llm.licence_texts import NOTICES, TITLES
from tarmac.session import read_table

LEAST_DICE = 0.75

FOUND = "array<struct<licence:string,dice:double>>"


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Owner and code of every pair of neighbouring words."""
    found = words.words_of(texts, ALPHANUMERIC)
    owner, codes = found.owner(), words.window_codes(found.codes, 2)
    within = owner[:len(codes)] == owner[1:] if len(owner) else np.empty(0, bool)
    return owner[:len(codes)][within], codes[within]


def match_templates(texts: pa.Array, templates: list[str], least: float = LEAST_DICE) -> tuple[np.ndarray, np.ndarray]:
    """Best template of each text (-1 if none is similar enough) and its Dice coefficient.

    Of equally similar templates the first is taken.  A text or template of less than two
    words has no word pairs and matches nothing.
    """
    which, code = _pairs(pa.array(templates, pa.string()))
    known = np.unique(code)
    member = np.zeros((len(known) + 1, len(templates)), dtype=bool)
    member[np.searchsorted(known, code), which] = True
    owner, code = _pairs(texts)
    best, dice = np.full(len(texts), -1), np.zeros(len(texts))
    place = np.searchsorted(known, code)
    place[np.append(known, 0)[place] != code] = len(known)
    possible = np.zeros(len(texts), dtype=bool)
    possible[owner[place < len(known)]] = True
    rows = possible[owner]
    order = np.lexsort((code[rows], owner[rows]))
    owner, code, place = owner[rows][order], code[rows][order], place[rows][order]
    if not len(owner):
        return best, dice
    new = np.append(True, (owner[1:] != owner[:-1]) | (code[1:] != code[:-1]))
    owner, place = owner[new], place[new]
    sizes = np.bincount(owner, minlength=len(texts))
    for number, size in enumerate(member.sum(axis=0)):
        fits = possible & (sizes * (2 - least) >= least * size) & (sizes * least <= (2 - least) * size)
        if not size or not fits.any():
            continue
        shared = np.bincount(owner[fits[owner] & member[place, number]], minlength=len(texts))
        here = np.where(fits, 2 * shared / np.maximum(sizes + size, 1), 0)
        better = (here >= least) & (here > dice)
        best[better], dice[better] = number, here[better]
    return best, dice


def _sums(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the number of ranges, ``last`` included, that hold it."""
    real = first <= last
    return np.cumsum(np.bincount(first[real], minlength=n + 1) - np.bincount(last[real] + 1, minlength=n + 1))[:n]


def window_dice(codes: np.ndarray, wanted: np.ndarray, width: int, size: int) -> np.ndarray:
    """Dice coefficient of a template with the ``width`` word pairs from each place on.

    ``wanted`` marks the pairs that the template has, ``size`` is its number of distinct pairs.
    A pair counts for the windows that hold it but not its last occurrence before.
    """
    places, windows = np.arange(len(codes)), len(codes) - width + 1
    order = np.argsort(codes, kind="stable")
    before = np.full(len(codes), -1)
    again = codes[order[1:]] == codes[order[:-1]]
    before[order[1:][again]] = order[:-1][again]
    first, last = np.maximum(before + 1, places - width + 1).clip(0), np.minimum(places, windows - 1)
    return 2 * _sums(first[wanted], last[wanted], windows) / (_sums(first, last, windows) + size)


def find_notices(texts: pa.Array, templates: list[str], least: float = LEAST_DICE) -> list[list[tuple[int, float]]]:
    """Templates found anywhere in each text, with their Dice coefficients.

    Where several fit the same words, the most similar one counts, then the longest.
    """
    which, code = _pairs(pa.array(templates, pa.string()))
    known, widths = np.unique(code), np.bincount(which, minlength=len(templates))
    member = np.zeros((len(known), len(templates)), dtype=bool)
    member[np.searchsorted(known, code), which] = True
    sizes = member.sum(axis=0)
    owner, code = _pairs(texts)
    place = np.searchsorted(known, code)
    place[np.append(known, 0)[place] != code] = len(known)
    out: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
    pairs = np.unique(owner[place < len(known)] * len(known) + place[place < len(known)])
    if not len(pairs):
        return out
    some, start = np.unique(pairs // len(known), return_index=True)
    shared = np.add.reduceat(member[pairs % len(known)], start, axis=0, dtype=np.int64)
    possible = (shared * (2 - least) >= least * sizes) & (sizes > 0)
    for text, fits in zip(some[possible.any(axis=1)], possible[possible.any(axis=1)]):
        low, high = np.searchsorted(owner, [text, text + 1])
        own, ranks = code[low:high], np.append(place[low:high], len(known))[:-1]
        hits = []
        for number in np.flatnonzero(fits):
            width = min(widths[number], len(own))
            dice = window_dice(own, np.append(member[:, number], False)[ranks], width, sizes[number])
            hits += [(-dice[at], -width, at, number) for at in np.flatnonzero(dice >= least)]
        taken = np.zeros(len(own), dtype=bool)
        for dice, width, at, number in sorted(hits):
            if not taken[at:at - width].any():
                taken[at:at - width] = True
                out[text].append((int(number), float(-dice)))
    return out


def _find(texts: pa.Array, notices: list[tuple[str, str]], titles: list[tuple[str, str]], least: float) -> pa.Array:
    found: list[dict[str, float]] = [{} for _ in range(len(texts))]

    def add(text: int, name: str, dice: float) -> None:
        found[text][name] = max(found[text].get(name, 0.0), dice)

    for text, matches in enumerate(find_notices(texts, [t for _, t in notices], least)):
        for number, dice in matches:
            add(text, notices[number][0], dice)
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    best, dice = match_templates(lines.flatten(), [t for _, t in titles], least)
    owner = pc.list_parent_indices(lines).to_numpy()
    for at in np.flatnonzero(best >= 0):
        add(owner[at], titles[best[at]][0], float(dice[at]))
    return pa.array([[{"licence": n, "dice": d} for n, d in sorted(own.items())] for own in found],
                    pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64())])))


def find_licences(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, titles: list[tuple[str, str]] = TITLES,
                  least: float = LEAST_DICE, text: str = "text", found: str = "licences") -> DataFrame:
    """``docs`` with the licences found in each text and their best Dice coefficients.

    Notices may stand anywhere in a text, titles must fill a line.  The list is sorted by
    licence; it is empty for null texts and texts without a notice.
    """
    scan = F.arrow_udf(lambda texts: words.by_block(lambda part: _find(part, notices, titles, least), texts), FOUND)
    return docs.withColumn(found, scan(F.col(text)))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = find_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("licences").alias("n_licences"), "licences")
