"""Cluster vectors around centroids in whole numbers, with Spark's own expressions only.

Components are scaled and rounded down to integers, so that distances, sums and centroids
are exact and the same on every cluster.  The centroids are literal arrays in the query.
Each round assigns every vector to its nearest centroid and sums up the components of each
cluster; only these sums reach the driver.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import cut_lineage, read_table

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
DIMENSIONS = 64
#: Larger whole components count as this, so that squared distances of 64 components fit in 64 bits.
MOST = 1 << 27

Centroid = list[int]


def whole_vectors(rows: DataFrame, vector: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE,
                  whole: str = "whole") -> DataFrame:
    """``rows`` with usable vectors and, as ``whole``, their components times ``scale``, rounded down.

    Rows are left out if the vector is null, of another length, or holds a null or non-finite
    component.  An existing column ``whole`` is replaced.
    """
    fits = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return rows.where(fits).withColumn(whole, F.transform(vector, lambda x: F.greatest(F.lit(-MOST), F.least(
        F.lit(MOST), F.floor(x.cast("double") * scale))).cast("long")))


def first_centroids(rows: DataFrame, key: str = "vec_id", whole: str = "whole", clusters: int = CLUSTERS,
                    seed: str = "2") -> list[Centroid]:
    """The vectors of ``clusters`` rows, drawn by a hash of seed and key; all if there are fewer."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    first = rows.select(drawn.alias("drawn"), F.col(whole).alias("whole")).orderBy(F.asc_nulls_last("drawn"), "whole")
    return [row["whole"] for row in first.limit(clusters).collect()]


def _best(vector: Column, centroids: list[Centroid]) -> Column:
    """struct(rest, cluster) of the nearest centroid; of equally near ones the first.

    With the vector's own squares, which are the same for every centroid, ``rest`` adds up to
    the squared distance: it is 1 times the centroid's squares plus -2 times each product.
    """
    factors = [[sum(x * x for x in c), *(-2 * x for x in c)] for c in centroids]
    one, none = F.array(F.lit(1).cast("long")), F.lit(0).cast("long")

    def option(listed: Column, number: Column) -> Column:
        products = F.zip_with(F.concat(one, vector), listed, lambda x, factor: x * factor)
        return F.struct(F.aggregate(products, none, lambda total, x: total + x).alias("rest"), number.alias("cluster"))

    # One constant array of arrays: Spark reads the text once, when it plans the query.
    return F.array_min(F.transform(F.from_json(F.lit(json.dumps(factors)), "array<array<bigint>>"), option))


def nearest_centroid(rows: DataFrame, centroids: list[Centroid], whole: str = "whole", found: str = "found") -> DataFrame:
    """``rows`` with ``found``: struct(cluster, distance) of the nearest centroid, distances squared.

    The struct is null if there are no centroids.  An existing column of that name is replaced.
    """
    squares = F.aggregate(whole, F.lit(0).cast("long"), lambda total, x: total + x * x)
    return rows.withColumn(found, _best(F.col(whole), centroids)).withColumn(found, F.when(
        F.col(found).isNotNull(), F.struct(F.col(found).cluster.alias("cluster"), (F.col(found).rest + squares).alias("distance"))))


def moved_centroids(rows: DataFrame, centroids: list[Centroid], whole: str = "whole") -> list[Centroid]:
    """The mean of each centroid's nearest vectors, rounded down; one without vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"sum{i}") for i in range(len(centroids[0]))]
    totals = (rows.select(_best(F.col(whole), centroids)["cluster"].alias("cluster"), F.col(whole).alias("vector"))
              .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect())
    moved = list(centroids)
    for cluster, n, *total in totals:
        moved[cluster] = [part // n for part in total]
    return moved


def learn_centroids(rows: DataFrame, key: str = "vec_id", whole: str = "whole", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: str = "2") -> list[Centroid]:
    """Centroids after ``rounds`` rounds of assigning and moving; none for an empty table."""
    centroids = first_centroids(rows, key, whole, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved_centroids(rows, centroids, whole)
    return centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance, how tight the clusters are, and a centroid digest."""
    rows = whole_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    centroids = learn_centroids(rows)
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)],
        "cluster int, centroid_sha256 string")
    placed = cut_lineage(nearest_centroid(rows, centroids).select("vec_id", "found.cluster", "found.distance"))
    tight = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row for each centroid
    total = tight.agg(F.sum("cluster_inertia")).first()[0]
    return (placed.join(F.broadcast(tight.join(digests, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
                    "centroid_sha256"))
