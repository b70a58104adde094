"""Quality rules from how a public vocabulary splits a text into tokens.

Ordinary prose gives a fairly steady number of characters per token, few characters
that the vocabulary only knows as bytes, and many different tokens.  Each script has
its own outer bands for these three, and each language the range that is usual among
its documents; texts outside them are rejected, as are texts that are very short or
mostly repeat themselves.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.session import cut_lineage, read_table

REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"

BASE = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"
TOKENS = "struct<script:string,chars_per_token:double,byte_share:double,evenness:double,accepted:boolean>"
#: Tokens beyond which a longer text isn't expected to hold ever more different ones.
VARIED_TOKENS = 256
#: A value is unusual if it is so many interquartile ranges outside the quartiles.
FENCE = 1.5
#: Share of byte tokens that is never unusual, as most languages have hardly any.
FEW_BYTES = 0.10


class Band(NamedTuple):
    """What is accepted of a script; ``leads`` are the first bytes of its letters in UTF-8."""

    leads: range
    least_chars: float
    most_chars: float
    most_bytes: float
    least_evenness: float


#: Wide enough for any ordinary text; a text belongs to the script with most of its letters.
BANDS = {
    "latin": Band(range(0xC3, 0xCA), 1.6, 8.0, 0.10, 0.6),  # and ASCII letters
    "greek": Band(range(0xCD, 0xD0), 0.5, 6.0, 0.30, 0.5),
    "cyrillic": Band(range(0xD0, 0xD5), 1.0, 6.0, 0.20, 0.6),
    "cjk": Band(range(0xE3, 0xEE), 0.2, 3.0, 0.90, 0.5),
    "other": Band(range(0xD5, 0xE3), 0.2, 8.0, 1.00, 0.4),
}
_models: dict[bytes, sentencepiece.SentencePieceProcessor] = {}


def _per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[ends])


def base_measures(texts: pa.Array) -> pa.Array:
    """Counts of words, their characters, symbols, repeated lines and words in repeated windows."""
    data, offsets = words.buffers(texts)
    found = words.words_of(texts)
    owner = found.owner()
    windows = words.window_codes(found.codes, REPEAT_WORDS)
    at = np.flatnonzero(owner[:len(windows)] == owner[REPEAT_WORDS - 1:]) if len(windows) else np.empty(0, np.int64)
    own = words.mix(windows[at] + words.mix(owner[at].astype(np.uint64) + np.uint64(1)))  # apart for each text
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    again = at[order[np.append(False, same)[:len(at)] | np.append(same, False)[:len(at)]]]
    lines = [[line for line in text.as_py().encode().split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
             if text.is_valid else [] for text in texts]
    symbols = np.isin(np.arange(256), list(SYMBOLS))
    return pa.StructArray.from_arrays([pa.array(column.astype(np.int64)) for column in (
        np.diff(found.first),
        _per_text((words.SPACED[data] != 0) & (data & 0xC0 != 0x80), offsets),
        _per_text(symbols[data], offsets),
        np.array([len(own) - len(set(own)) for own in lines]),
        _per_text(words.covered(again, again + REPEAT_WORDS, len(owner)), found.first))],
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def token_measures(texts: pa.Array, model: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """Script, characters per token, share of byte tokens, evenness, and whether all are in their bands.

    Evenness is the entropy of the tokens relative to that of equally frequent ones.  Line
    breaks count as spaces.  A text without tokens has no measures and isn't accepted.
    """
    data, offsets = words.buffers(texts)
    kind = np.full(256, len(BANDS))
    for number, band in enumerate(BANDS.values()):
        kind[band.leads] = number
    kind[[b for b in range(128) if chr(b).isalpha()]] = 0
    width = len(BANDS) + 1
    owner = np.repeat(np.arange(len(texts)) * width, np.diff(offsets))
    letters = np.bincount(owner + kind[data], minlength=len(texts) * width).reshape(-1, width)
    names = list(BANDS)
    first_byte, last_byte = model.piece_to_id("<0x00>"), model.piece_to_id("<0xFF>")
    rows = []
    for text, most in zip(texts, letters[:, :-1].argmax(axis=1)):
        line = " ".join((text.as_py() or "").split())
        ids = np.array(model.encode(line), dtype=np.int64)
        if not len(ids):
            rows.append((names[most], None, None, None, False))
            continue
        share = np.bincount(ids)
        share = share[share > 0] / len(ids)
        even = -(share * np.log(share)).sum() / np.log(min(max(len(ids), 2), VARIED_TOKENS))
        chars, unknown = len(line) / len(ids), ((ids >= first_byte) & (ids <= last_byte)).mean()
        band = BANDS[names[most]]
        rows.append((names[most], chars, unknown, even, band.least_chars <= chars <= band.most_chars
                     and unknown <= band.most_bytes and even >= band.least_evenness))
    names, *numbers, accepted = zip(*rows) if rows else [()] * 5
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), *(pa.array(n, pa.float64()) for n in numbers), pa.array(accepted, pa.bool_())],
        ["script", "chars_per_token", "byte_share", "evenness", "accepted"])


def measure_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the structs ``base`` and ``tokens``; null texts count as empty."""
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary

    def tokens(texts: pa.Array) -> pa.Array:
        if shared.value not in _models:
            _models[shared.value] = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        return words.by_block(lambda part: token_measures(part, _models[shared.value]), texts)

    base = F.arrow_udf(lambda texts: words.by_block(base_measures, texts), BASE)
    return docs.withColumns({"base": base(F.col(text)), "tokens": F.arrow_udf(tokens, TOKENS)(F.col(text))})


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Usual ranges of the token measures for each ``lang`` and ``script``.

    Texts with the same measures count once, so that many copies don't narrow a range.
    """
    names = ["chars_per_token", "byte_share", "evenness"]
    quartiles = (measured.where("NOT base_failed AND evenness IS NOT NULL").select("lang", "script", *names).distinct()
                 .groupBy("lang", "script").agg(*(F.percentile(F.round(n, 3), [0.25, 0.75]).alias(n) for n in names)))

    def fence(name: str, side: int) -> Column:
        low, high = F.col(name)[0], F.col(name)[1]
        return high + FENCE * (high - low) if side else low - FENCE * (high - low)

    return quartiles.select(
        F.col("lang").alias("of_lang"), F.col("script").alias("of_script"),
        fence("chars_per_token", 0).alias("least_chars"), fence("chars_per_token", 1).alias("most_chars"),
        F.greatest(fence("byte_share", 1), F.lit(FEW_BYTES)).alias("most_bytes"), fence("evenness", 0).alias("least_evenness"))


def document_fertility(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Word, symbol, repeat and token measures of every document, and whether it is kept.

    The vocabulary is the SentencePiece one in the folder TOKENIZER_DIR unless a path is given.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = measure_texts(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text"), model_path)
    failed = F.expr("base.n_words < 20 OR 100 * base.n_repeat_words > 30 * base.n_words")
    docs = cut_lineage(docs.select("doc_id", "lang", "base.*", failed.alias("base_failed"), "tokens.*"))
    usual = F.expr("round(chars_per_token, 3) BETWEEN least_chars AND most_chars"
                   " AND round(byte_share, 3) <= most_bytes AND round(evenness, 3) >= least_evenness")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("script") == F.col("of_script"))
    return (docs.join(F.broadcast(usual_ranges(docs)), same, "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("accepted") & F.coalesce(usual, F.lit(False)))
            .select(*(c for c in docs.columns if c not in ("lang", "accepted")), "kept"))
