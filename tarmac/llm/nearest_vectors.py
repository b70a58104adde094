"""Nearest vectors by inner product, found by walks through one graph for each shard.

Vectors are dealt to shards of bounded size.  A task builds the graph of its shard and then
lets the queries pass by in batches; the best answers of all shards are merged.  Vectors of
one shard have similar norms.  One more component brings them to the same norm, so that
near in the graph means a large inner product with a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.neighbour_graph import ABREAST, NeighbourGraph
from tarmac.session import cut_lineage, read_table

#: About so many different vectors form a shard.
SHARD_VECTORS = 1 << 14
#: Vectors that a search keeps in view; more find more of the true neighbours.
BEAM = 96

SHARD = ["size", "octave", "part"]
FOUND = "query_id long, query_vector long, vec_id long, score double"


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector, size, octave) of the rows whose vector has a direction.

    Left out are null keys and vectors that are null, empty, zero, or hold a null or
    non-finite component.  octave is the norm's logarithm to base 2, rounded.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
            .where(F.col("id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < float("inf")))
            .withColumn("squares", squares).where("squares > 0 and squares < double('Infinity')")
            .select("id", "vector", F.size("vector").alias("size"),
                    F.round(F.log2("squares") / 2).cast("int").alias("octave")))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


class _Shard:
    """The vectors of one shard with their ids, ready for queries."""

    def __init__(self, batches: list[pa.RecordBatch], size: int, octave: int, k: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table.column("ids").chunk(0)
        self.vectors, self.k = _matrix(table.column("vector").chunk(0), size), k
        self.ids, self.first = ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
        scaled = self.vectors / 2.0 ** (octave + 0.5)
        lift = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        self.graph = NeighbourGraph(np.column_stack([scaled, lift]))

    def answer(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of the query, id and inner product of the ``k`` nearest found for each query."""
        directions = vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        places, _ = self.graph.search(np.column_stack([directions, np.zeros(len(ids))]).astype(np.float32),
                                      max(BEAM, 2 * self.k))
        query, column = np.nonzero(places < len(self.vectors))
        place = places[query, column]
        score = (self.vectors[place] * vectors[query]).sum(axis=1)
        copies = np.diff(self.first)[place]  # a vector stands for all ids that have it
        own = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        found = self.ids[np.repeat(self.first[place], copies) + own]
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        other = found != ids[query]
        query, score, found = query[other], score[other], found[other]
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query[best], found[best], score[best]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest vectors found.

    Both tables have an integer ``key`` and an array ``vector``.  score is the inner product
    of the two vectors; of equal scores the smaller id comes first.  Vectors with the query's
    own id are no answers, and neither are vectors of another length.  Rows without a usable
    vector take no part (see :func:`usable_vectors`), and repeated rows count once.  An id
    with several different vectors is as many queries.
    """
    # Of equal vectors, no query needs more than the k + 1 smallest ids.
    turn = Window.partitionBy("vector", "size", "octave").orderBy("id")
    points = cut_lineage(usable_vectors(vectors, key, vector).distinct()
                         .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= k + 1)
                         .groupBy("vector", "size", "octave").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = F.broadcast(points.groupBy("size", "octave").agg(  # one row for each length and power of two
        F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("parts")))
    hashed = F.xxhash64("vector")
    indexed = points.join(shards, ["size", "octave"]).select(
        "size", "octave", F.pmod(hashed, "parts").cast("int").alias("part"), F.lit(False).alias("asks"), "vector",
        "ids", F.lit(None).cast("long").alias("query_vector"))
    asked = usable_vectors(queries, key, vector).distinct().drop("octave").join(shards, "size").select(
        "size", "octave", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(True).alias("asks"),
        "vector", F.array("id").alias("ids"), hashed.alias("query_vector"))

    def search(shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, octave, _ = (value.as_py() for value in shard)
        waiting, ready = [], None
        for batch in batches:
            asks = batch.column("asks")
            waiting.append(batch.filter(pc.invert(asks)))
            batch = batch.filter(asks)
            for low in range(0, len(batch), ABREAST):
                ready = ready or _Shard(waiting, size, octave, k)  # its vectors come before the queries
                part = batch.slice(low, ABREAST)
                ids = part.column("ids").flatten().to_numpy()
                query, found, score = ready.answer(ids, _matrix(part.column("vector"), size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), part.column("query_vector").take(pa.array(query)), pa.array(found),
                     pa.array(score)], ["query_id", "query_vector", "vec_id", "score"])

    found = (indexed.unionByName(asked).repartition(*SHARD).sortWithinPartitions(*SHARD, "asks")
             .groupBy(*SHARD).applyInArrow(search, FOUND))
    best = Window.partitionBy("query_id", "query_vector").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
