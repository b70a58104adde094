"""Quality scores for texts, learned from pairs in which one text is preferred.

A Bradley-Terry model: the chance that text a is better than text b depends on the
difference of their scores, and a score is a weighted sum of text features.  The
weights minimise the logistic loss over pairs of a good and a poor labelled text.
All labelled texts take part: they are dealt to blocks, and each good text of a block
is compared with each poor one.  The cut between kept and rejected texts is the quantile
of the labelled scores that matches their share of poor texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.operators.broadcasts import broadcast_dimension
from tarmac.operators.numbering import number_rows
from tarmac.session import cut_lineage, read_table

#: Labelled texts that are compared with each other, about.
BLOCK_TEXTS = 1_000
#: Score at the quantile that separates kept from rejected texts.
CUT_SCORE = 0.7

#: Kinds of bytes whose shares are features.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b" \t\r\n"]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: shares of byte kinds and of repeated words."""
    kind = np.zeros(256, dtype=np.int64)
    for number, members in enumerate(KINDS, start=1):
        kind[list(members)] = number
    n, width = len(texts), len(KINDS) + 1
    data, offsets = words.buffers(texts)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(owner * width + kind[data], minlength=n * width).reshape(n, width)
    shares = counts[:, 1:] / np.maximum(np.diff(offsets), 1)[:, None]
    found = words.words_of(texts)
    n_words = np.diff(found.first)
    owner = found.owner()
    again = np.zeros(len(owner), dtype=bool)
    again[1:] = (found.codes[1:] == found.codes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[again], minlength=n) / np.maximum(n_words, 1)
    return np.column_stack([shares, np.sqrt(shares), repeats, np.sqrt(repeats),
                            np.log1p(n_words) / 10])


class Ranking(NamedTuple):
    """Weights of the features, and the weighted sum at the cut."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        odds = features @ self.weights - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def in_blocks(rows: DataFrame, good: int, poor: int, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Blocks with the features of their good and poor texts, at least one of each.

    Texts of a kind that has fewer texts than there are blocks stand in several of them.
    """
    blocks = math.ceil((good + poor) / block_texts)
    dealt = [number_rows(rows.where(F.col("good") == kind), ["doc_id", "features"], "place")
             .select("good", "features", F.explode(F.sequence(
                 F.col("place") % blocks, F.lit(blocks - 1).cast("long"), F.lit(size).cast("long"))).alias("block"))
             for kind, size in ((True, good), (False, poor))]
    return dealt[0].unionByName(dealt[1]).groupBy("block").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("good") == kind, F.col("features")))).alias(name)
          for kind, name in ((True, "above"), (False, "below"))])


def pair_sums(above: np.ndarray, below: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, slope and bend of the logistic loss over all pairs of two sets of texts."""
    apart = (above @ weights)[:, None] - (below @ weights)
    wrong = 1 / (1 + np.exp(np.clip(apart, -30, 30)))
    slope = below.T @ wrong.sum(axis=0) - above.T @ wrong.sum(axis=1)
    bends = wrong * (1 - wrong)
    mixed = above.T @ bends @ below
    bend = (above.T * bends.sum(axis=1)) @ above + (below.T * bends.sum(axis=0)) @ below - mixed - mixed.T
    return np.concatenate([[apart.size], slope, bend.ravel()])


def fit_weights(blocks: DataFrame, width: int, penalty: float = 1e-3) -> np.ndarray:
    """Newton steps on the mean loss over all pairs within blocks; each step is one pass."""
    weights = np.zeros(width)
    for _ in range(50):
        def sums(batches: Iterable[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + width + width * width)
            for batch in batches:
                for above, below in zip(batch["above"], batch["below"]):
                    total += pair_sums(*[side.values.flatten().to_numpy().reshape(-1, width) for side in (above, below)],
                                       weights)
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total], pa.list_(pa.float64()))})

        found = np.sum([row.sums for row in blocks.mapInArrow(sums, "sums array<double>").collect()], axis=0)
        slope = penalty * weights + found[1:width + 1] / found[0]
        bend = found[width + 1:].reshape(width, width) / found[0]
        move = np.linalg.solve(bend + penalty * np.eye(width), slope)
        weights = weights - move
        if np.abs(move).max() < 1e-8:
            break
    return weights


def score_quantile(rows: DataFrame, weights: np.ndarray, share: float, size: int) -> float:
    """The quantile of the weighted sums of all rows, which are sorted in parts."""
    total = sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    place = share * (size - 1)
    low = math.floor(place)
    near = (rows.select(total.alias("total")).orderBy("total").rdd.map(lambda row: row.total).zipWithIndex()
            .filter(lambda found: low <= found[1] <= low + 1).keys().collect())  # two numbers
    # Slightly lower, so that texts right at the cut are kept however their sums are rounded.
    return near[0] + (place - low) * (near[-1] - near[0]) - 1e-9


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame, block_texts: int = BLOCK_TEXTS) -> Ranking:
    """Learn from all labelled documents that are not held out.

    With labels of one kind only, every text scores alike.
    """
    chosen = (labels.where(~is_held_out(F.col("doc_id")) & F.col("quality").isNotNull())
              .select("doc_id", (F.col("quality") == 1).alias("good")))
    features = F.arrow_udf(lambda texts: words.by_block(_feature_lists, texts), "array<double>")
    rows = cut_lineage(docs.select("doc_id", "text").join(broadcast_dimension(chosen), "doc_id")
                       .select("doc_id", "good", features("text").alias("features")))
    sizes = dict(rows.groupBy("good").count().collect())
    good, poor = sizes.get(True, 0), sizes.get(False, 0)
    width = text_features(pa.array([""])).shape[1]
    if not good or not poor:
        return Ranking(np.zeros(width), np.inf if poor else 0.0)
    blocks = in_blocks(rows, good, poor, block_texts).persist()
    weights = fit_weights(blocks, width)
    blocks.unpersist()
    return Ranking(weights, score_quantile(rows, weights, poor / (good + poor), good + poor))


def _feature_lists(texts: pa.Array) -> pa.Array:
    rows = text_features(texts)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def score_quality(docs: DataFrame, ranking: Ranking, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; null texts score as empty ones."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return words.by_block(lambda part: pa.array(ranking.score(text_features(part))), texts)

    return docs.withColumn(score, scored(F.col(text)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes the cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ranking = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return (score_quality(docs, ranking)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= CUT_SCORE).cast("int").alias("predicted")))
