"""Find and remove passages of benchmark texts in training documents.

Every block of training texts gets an index of its words.  All windows of the
benchmark texts are searched in it at once; their places are merged to spans of
words, which can then be cut from the texts.  The benchmark travels to the tasks;
the documents are neither shuffled nor collected.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.fm_index import FmIndex
from tarmac.session import cut_lineage, read_table

WINDOW_WORDS = 10
#: Benchmark text sent to the tasks at a time; a larger benchmark takes several rounds, each
#: finished and written before the next.
BENCHMARK_BYTES = 32 << 20
#: Windows written out as words and searched at a time.
SEARCHED_WINDOWS = 1 << 18

#: Words are runs of ASCII letters (lower-cased), digits and all other characters beyond ASCII.
ALPHANUMERIC = words.byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,stop:int>>,items:array<string>>"


class Windows(NamedTuple):
    """Distinct windows of the benchmark texts by length, as places where they begin in ``symbols``.

    ``symbols`` are the words of all texts in a row, as numbers of known words from 1 up.
    """

    known: np.ndarray
    symbols: np.ndarray
    begins: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]
    items: np.ndarray


def benchmark_windows(items: pa.Array, texts: pa.Array, width: int) -> Windows:
    """Windows of ``width`` words; a shorter text is one window.  ``owners`` links windows to items."""
    found = words.words_of(texts, ALPHANUMERIC)
    known, numbers = np.unique(found.codes, return_inverse=True)
    symbols = (numbers + 1).astype(np.int32)
    by_width: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, (low, high) in enumerate(zip(found.first[:-1], found.first[1:])):
        if high > low:
            size = min(width, high - low)
            by_width.setdefault(int(size), []).append((item, np.arange(low, high - size + 1, dtype=np.int32)))
    begins, owners = {}, {}
    for size, parts in by_width.items():
        every = np.concatenate([b for _, b in parts])
        rows = np.lib.stride_tricks.sliding_window_view(symbols, size)[every]
        _, first, which = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        begins[size] = every[first]
        item = np.repeat(np.array([i for i, _ in parts], dtype=np.int32), [len(b) for _, b in parts])
        order = np.argsort(which.ravel(), kind="stable")
        ends = np.searchsorted(which.ravel()[order], np.arange(len(first) + 1)).astype(np.int32)
        owners[size] = (ends, item[order])
    return Windows(known, symbols, begins, owners, np.array(items.to_pylist(), dtype=object))


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges low[i]:high[i], and the i of each."""
    size = high - low
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[which], which


def find_windows(texts: pa.Array, windows: Windows) -> pa.Array:
    """Number of words, spans hit by any window and items found, for each text."""
    found = words.words_of(texts, ALPHANUMERIC)
    n, owner = len(found.codes), found.owner()
    hit = np.zeros(n, dtype=bool)
    pairs = [np.empty((0, 2), dtype=np.int64)]
    place = np.minimum(np.searchsorted(windows.known, found.codes), max(len(windows.known) - 1, 0))
    symbols = np.zeros(n, dtype=np.int64)
    if len(windows.known):
        symbols = np.where(windows.known[place] == found.codes, place + 1, 0)
    # A window lies within a run of known words of one text; shorter runs need no index.
    text_opens, text_closes = np.zeros(n + 1, dtype=bool), np.zeros(n + 1, dtype=bool)
    text_opens[found.first] = text_closes[found.first] = True
    text_opens, text_closes = text_opens[:n], text_closes[1:]
    opens = np.flatnonzero((symbols > 0) & (text_opens | np.append(True, symbols[:-1] == 0)[:n]))
    closes = np.flatnonzero((symbols > 0) & (text_closes | np.append(symbols[1:] == 0, True)[:n])) + 1
    long = closes - opens >= min(windows.begins, default=n + 1)
    if long.any():
        source, run = _ranges(opens[long] - 1, closes[long])
        new = np.append(True, run[1:] != run[:-1])
        text = np.append(np.where(new, 0, symbols[source]), 0)
        index = FmIndex(text)
        parts = [(size, low) for size, begins in windows.begins.items() for low in range(0, len(begins), SEARCHED_WINDOWS)]
        for size, low in parts:
            begins = windows.begins[size][low:low + SEARCHED_WINDOWS]
            patterns = np.lib.stride_tricks.sliding_window_view(windows.symbols, size)[begins]
            rows, which = _ranges(*index.search(patterns))
            starts = source[index.locate(rows)]
            hit |= words.covered(starts, starts + size, n)
            first, items = windows.owners[size]
            seen = np.unique(np.column_stack([owner[starts], which + low]), axis=0)
            at, row = _ranges(first[seen[:, 1]], first[seen[:, 1] + 1])
            pairs.append(np.column_stack([seen[row, 0], items[at]]))
    start = np.flatnonzero(hit & (text_opens | ~np.append(False, hit[:-1])[:n]))
    stop = np.flatnonzero(hit & (text_closes | ~np.append(hit[1:], False)[:n])) + 1
    base = found.first[owner[start]]
    spans = pa.StructArray.from_arrays([pa.array(start - base, pa.int32()), pa.array(stop - base, pa.int32())],
                                       ["start", "stop"])
    edges = np.arange(len(texts) + 1)
    seen = np.unique(np.concatenate(pairs), axis=0)
    return pa.StructArray.from_arrays([
        pa.array(np.diff(found.first)),
        pa.ListArray.from_arrays(np.searchsorted(owner[start], edges).astype(np.int32), spans),
        pa.ListArray.from_arrays(np.searchsorted(seen[:, 0], edges).astype(np.int32),
                                 pa.array(windows.items[seen[:, 1]], pa.string()))],
        ["n_words", "spans", "items"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", leaks: str = "leaks",
               width: int = WINDOW_WORDS, most_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """``docs`` with a struct column: n_words, spans of hit words, ids of the items found.

    ``benchmark`` has item_id and text; items without words, or without an id, are left
    out.  Null texts have no words.  Spans of different rounds may overlap.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    rounds = -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // most_bytes)
    found = []
    for i in range(rounds):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == i).toArrow()
        part = part.combine_chunks()
        columns = [c.chunk(0) if c.num_chunks else pa.array([], pa.string()) for c in part.columns]
        shared = spark.sparkContext.broadcast(benchmark_windows(*columns, width))
        search = F.arrow_udf(lambda texts, shared=shared: words.by_block(
            lambda block: find_windows(block, shared.value), texts), FOUND)
        found.append(f"{leaks}_{i}")
        docs = docs.withColumn(found[-1], search(F.col(text)))
        if rounds > 1:  # else one task would hold the windows of all rounds
            docs = cut_lineage(docs)
            shared.unpersist()
    if rounds == 1:
        return docs.drop(leaks).withColumnRenamed(found[0], leaks)
    return docs.withColumn(leaks, F.struct(
        F.col(found[0]).n_words.alias("n_words"),
        F.array_sort(reduce(F.concat, [F.col(c).spans for c in found])).alias("spans"),
        F.array_distinct(reduce(F.concat, [F.col(c)["items"] for c in found])).alias("items"))).drop(*found)


def words_in_spans(spans: str) -> str:
    """SQL for the number of words in sorted spans that may overlap."""
    return (f"aggregate({spans}, struct(0L AS n, 0 AS stop), (a, s) -> struct("
            "a.n + greatest(0, s.stop - greatest(s.start, a.stop)) AS n, greatest(a.stop, s.stop) AS stop), a -> a.n)")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every benchmark passage cut from the text; other texts stay as they are."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return words.by_block(_without_spans, texts, spans)

    marked = find_leaks(docs, benchmark, text, "_leaks", width)
    return (marked.withColumn(text, F.when(F.size("_leaks.spans") > 0, cut(F.col(text), F.col("_leaks.spans")))
                              .otherwise(F.col(text))).drop("_leaks"))


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    found = words.words_of(texts, ALPHANUMERIC)
    removed = np.zeros(len(found.codes), dtype=bool)
    for first, listed in zip(found.first, spans.to_pylist()):
        for span in listed or ():
            removed[first + span["start"]:first + span["stop"]] = True
    return words.without_words(texts, found, removed)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark texts, how many words, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.expr(words_in_spans("leaks.spans"))
    items = F.sort_array("leaks.items")
    return (found.select("doc_id", "leaks.n_words", hit.alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
