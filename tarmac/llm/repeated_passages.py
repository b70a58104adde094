"""Remove passages that occur more than once, in one document or in several.

A passage is repeated if it holds a window of 35 words whose word sequence starts
anywhere else too.  Every window has a minimiser: the smallest code among its runs of
eight words.  Neighbouring windows with the same minimiser form one stretch of text.
Equal windows have equal minimisers, so only stretches whose minimiser occurs again
have to travel; each goes as one packed string to the bucket of its minimiser, where
its windows are sorted and counted.  A minimiser with very many stretches is dealt to
several buckets, and their counts are added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.session import read_table, run_dir

WINDOW_WORDS = 35
MINIMISER_WORDS = 8
#: Stretches in a bucket, and stretches of one minimiser that may share a bucket.
BUCKET_STRETCHES = 20_000
MINIMISER_STRETCHES = 2_000

STRETCHES = "array<struct<minimiser:bigint,start:int,windows:int,times:int>>"
PACKED = "array<struct<minimiser:bigint,parts:bigint,start:int,packed:string>>"
COUNTED = "id_key long, row_key long, start int, windows int, minimiser long, window long, found int"


def _least_ahead(codes: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of the ``reach`` codes from each place on, where so many follow."""
    span = 1
    while 2 * span <= reach:
        codes = np.minimum(codes[:-span], codes[span:])
        span *= 2
    rest = reach - span
    return np.minimum(codes[:-rest], codes[rest:]) if rest else codes


def _stretches(texts: pa.Array) -> pa.Array:
    """Runs of windows that share a minimiser, for each text.

    ``times`` is 2 where the minimiser leaves the window and is found again further on, so
    that a single run may repeat itself, else 1.
    """
    found = words.words_of(texts)
    n = len(found.codes) - WINDOW_WORDS + 1
    edges = np.arange(len(texts) + 1)
    if n <= 0:
        start = np.empty(0, np.int64)
        least, size, times, text = start.view(np.uint64), start, start, start
    else:
        codes = words.window_codes(found.codes, MINIMISER_WORDS)
        least = _least_ahead(codes, WINDOW_WORDS - MINIMISER_WORDS + 1)
        owner = found.owner()
        whole = owner[:n] == owner[WINDOW_WORDS - 1:]
        new = np.append(True, (least[1:] != least[:-1]) | (whole[1:] != whole[:-1]) | (owner[1:n] != owner[:n - 1]))
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, n))
        again = (codes[:n] == least) & ~np.append(new[1:], True)
        times = 1 + np.logical_or.reduceat(again, start)
        start, size, times = (values[whole[start]] for values in (start, size, times))
        text, least = owner[start], least[start]
    rows = pa.StructArray.from_arrays(
        [pa.array(least.view(np.int64)), pa.array(start - found.first[text], pa.int32()), pa.array(size, pa.int32()),
         pa.array(times, pa.int32())], ["minimiser", "start", "windows", "times"])
    return pa.ListArray.from_arrays(np.searchsorted(text, edges).astype(np.int32), rows)


def _packed(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """The words of each listed stretch, as one string."""
    out = []
    for text, listed in zip(texts, stretches):
        own = (text.as_py() or "").encode().split()
        out.append([{"minimiser": s["minimiser"], "parts": s["parts"], "start": s["start"],
                     "packed": b" ".join(own[s["start"]:s["start"] + s["windows"] + WINDOW_WORDS - 1]).decode()}
                    for s in listed.as_py()])
    return pa.array(out, pa.list_(pa.struct([("minimiser", pa.int64()), ("parts", pa.int64()),
                                             ("start", pa.int32()), ("packed", pa.string())])))


def _count_windows(bucket: pa.Table) -> pa.Table:
    """Runs of windows found more than once in a bucket; their ``window`` is null.

    Of minimisers that are dealt to several buckets, each different window is listed too,
    with its place and how often it was found here.
    """
    bucket = bucket.combine_chunks()
    found = words.words_of(bucket.column("packed").chunk(0))
    codes = words.window_codes(found.codes, WINDOW_WORDS)
    owner = found.owner()[:len(codes)]
    at = np.flatnonzero(owner == found.owner()[WINDOW_WORDS - 1:]) if len(codes) else np.empty(0, np.int64)
    order = at[np.argsort(codes[at])]
    new = np.flatnonzero(np.append(True, codes[order][1:] != codes[order][:-1])[:len(order)])
    count = np.diff(np.append(new, len(order)))
    again = np.sort(order[np.repeat(count > 1, count)])
    run = np.flatnonzero(np.append(True, (np.diff(again) != 1) | (owner[again[1:]] != owner[again[:-1]]))[:len(again)])
    listed = bucket.column("parts").to_numpy()[owner[order[new]]] > 1
    start = np.concatenate([again[run], order[new][listed]])
    rows = bucket.select(["id_key", "row_key", "start", "minimiser"]).take(pa.array(owner[start]))
    return pa.table({
        "id_key": rows["id_key"], "row_key": rows["row_key"],
        "start": pa.array(rows["start"].to_numpy() + start - found.first[owner[start]], pa.int32()),
        "windows": pa.array(np.append(np.diff(np.append(run, len(again))), np.ones(listed.sum())), pa.int32()),
        "minimiser": rows["minimiser"],
        "window": pa.array(codes[start].view(np.int64), mask=np.arange(len(start)) < len(run)),
        "found": pa.array(np.append(np.full(len(run), 2), count[listed]), pa.int32())})


def _saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read again: smaller than a checkpoint."""
    path = run_dir(df.sparkSession, "passages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(id_key, row_key, runs) of the repeated windows of ``docs`` (id_key, row_key, text).

    A run has the place of its first window and the number of windows.  Equal rows have equal
    keys; their runs are listed once for all of them.
    """
    cut = F.arrow_udf(lambda texts: words.by_block(_stretches, texts), STRETCHES)
    pack = F.arrow_udf(lambda texts, listed: words.by_block(_packed, texts, listed), PACKED)
    stretches = _saved(docs.select("id_key", "row_key", F.explode(cut("text")).alias("s"))
                            .select("id_key", "row_key", "s.*"))
    again = stretches.groupBy("minimiser").agg(F.sum("times").alias("n")).where("n > 1")
    moving = (stretches.join(again, "minimiser").groupBy("id_key", "row_key")
              .agg(F.collect_set(F.struct("minimiser", F.ceil(F.col("n") / MINIMISER_STRETCHES).alias("parts"),
                                          "start", "windows")).alias("listed"), F.count(F.lit(1)).alias("n")))
    moving = _saved(moving)
    buckets = (moving.agg(F.sum("n")).first()[0] or 0) // BUCKET_STRETCHES + 1
    part = F.pmod(F.xxhash64("row_key", "start"), F.col("parts"))
    counted = _saved(
        docs.join(moving, ["id_key", "row_key"])
        .select("id_key", "row_key", F.explode(pack("text", "listed")).alias("s")).select("id_key", "row_key", "s.*")
        .withColumn("bucket", F.pmod(F.xxhash64("minimiser", part), F.lit(buckets)))
        .groupBy("bucket").applyInArrow(_count_windows, COUNTED))
    total = (counted.where("window is not null").groupBy("minimiser", "window")
             .agg(F.sum("found").alias("total"), F.max("found").alias("most")).where("total > 1 and most < total"))
    late = (counted.where("window is not null and found = 1").join(total, ["minimiser", "window"])
            .select("id_key", "row_key", "start", "windows"))
    return (counted.where("window is null").select("id_key", "row_key", "start", "windows").unionAll(late)
            .groupBy("id_key", "row_key").agg(F.collect_set(F.struct("start", "windows")).alias("runs")))


def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    found = words.words_of(texts)
    own = found.first[:-1][pc.list_parent_indices(runs).to_numpy()]
    start, windows = (column.to_numpy().astype(np.int64) for column in runs.flatten().flatten())
    hit = words.covered(own + start, own + start + windows + WINDOW_WORDS - 1, len(found.codes))
    return words.without_words(texts, found, hit)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of repeated windows; all copies of a passage go.

    Windows are judged on the texts as they come in.  Null and short texts stay as they
    are, and so does white space within what is left.  Of two equal rows with a window,
    each repeats the other.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.xxhash64(F.col(key)).alias("id_key"),
                        F.xxhash64(F.col(key), F.col(text)).alias("row_key"))
    repeated = repeated_windows(keyed.select("id_key", "row_key", "text"))
    clean = F.arrow_udf(lambda texts, runs: words.by_block(_without_repeats, texts, runs), "string")
    left = F.when(F.col("runs").isNotNull(), clean("text", "runs")).otherwise(F.col("text"))
    return (keyed.join(repeated, ["id_key", "row_key"], "left")
            .select(*[(left if name == text else F.col("row")[name]).alias(name) for name in docs.columns]))


def count_words(texts: pa.Array) -> pa.Array:
    """Number of words of each text."""
    return pa.array(np.diff(words.words_of(texts).first), pa.int64())


def word_digests(texts: pa.Array) -> pa.Array:
    """Number of words, and SHA-256 of the words joined by one space."""
    found = [(t.as_py() or "").encode().split() for t in texts]
    return pa.StructArray.from_arrays([
        pa.array([len(own) for own in found], pa.int64()),
        pa.array([hashlib.sha256(b" ".join(own)).hexdigest() for own in found], pa.string())], ["n", "sha256"])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many go as repeated passages, and a digest of the rest."""
    count = F.arrow_udf(word_digests, "struct<n:bigint,sha256:string>")
    size = F.arrow_udf(lambda texts: words.by_block(count_words, texts), "bigint")
    docs = (read_table(spark, tables_dir, "documents").select("doc_id", "text")
            .withColumn("n_words", size("text")))
    return (remove_repeats(docs).withColumn("left", count("text"))
            .select("doc_id", "n_words", (F.col("n_words") - F.col("left.n")).alias("n_removed"),
                    F.col("left.sha256").alias("kept_sha256")))
