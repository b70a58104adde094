"""Groups of near-identical texts, found with one-permutation MinHash signatures.

A text is the set of its five-word shingles.  One hash of each shingle picks a bin
and competes for the smallest value there; empty bins borrow from filled ones in a
random order of their own.  Bands of bins put texts into buckets.  In each bucket
one text is the centre and every other text is compared with it.  Where a bucket then
still holds several groups, all its texts are compared with each other: as pairs of
rows in a small bucket, as products of matrices between blocks of texts in a large
one.  Comparisons use the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.session import cut_lineage, read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 40
BAND_BINS = 5
#: Buckets of more texts are compared in blocks of about so many texts or shingles.
SMALL_BUCKET = 8
BLOCK_TEXTS = 128
BLOCK_SHINGLES = 1 << 17
#: Shingles that are counted in one matrix product.
PRODUCT_SHINGLES = 1 << 12

SIGNATURE = "struct<n_shingles:bigint,same:binary,bands:array<bigint>>"


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle codes of each text; all words are one shingle if they are fewer."""
    found = words.words_of(texts, words.SPACED_LOWER)
    codes = words.window_codes(found.codes, width)
    sets = []
    for low, high in zip(found.first[:-1], found.first[1:]):
        if high - low >= width:
            own = np.sort(codes[low:high - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            sets.append(words.window_codes(found.codes[low:high], high - low) if high > low
                        else np.empty(0, np.uint64))
    return sets


def borrowing_order(bins: int) -> np.ndarray:
    """For each bin, the rank of every other bin as a source to borrow from."""
    draw = np.random.default_rng(7)
    return np.array([draw.permutation(bins) for _ in range(bins)])


def signature(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Smallest code in each bin of a non-empty sorted set, with empty bins filled."""
    bins = len(order)
    place = ((shingles >> np.uint64(40)) * np.uint64(bins) >> np.uint64(24)).astype(np.int64)
    new = np.append(True, place[1:] != place[:-1])
    filled = place[new]
    values = np.zeros(bins, dtype=np.uint64)
    values[filled] = shingles[new]
    if len(filled) < bins:
        empty = np.ones(bins, dtype=bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        values[empty] = values[filled[order[np.ix_(empty, filled)].argmin(axis=1)]]
    return values


def _signatures(texts: pa.Array) -> pa.Array:
    order = borrowing_order(BANDS * BAND_BINS)
    weights = words.powers(0xD6E8FEB86659FD93, BAND_BINS + 1)[1:]
    number = np.arange(BANDS, dtype=np.uint64)
    sizes, same, bands = [], [], []
    for shingles in shingle_sets(texts):
        sizes.append(len(shingles))
        if len(shingles):
            same.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            values = signature(shingles, order).reshape(BANDS, BAND_BINS)
            bands.append(words.mix((values * weights).sum(axis=1, dtype=np.uint64) + number).view(np.int64))
        else:
            same.append(None)
            bands.append(np.empty(0, np.int64))
    ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
        pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *bands]))],
        ["n_shingles", "same", "bands"])


def _sets(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``root``) of every node of links (``a``, ``b``).

    Each round ties all larger neighbours of a node to its smallest one, then does the
    same for the smaller neighbours, until only stars around the smallest nodes are left.
    """
    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node <> root").distinct())
    before = None
    while True:
        both = pairs.unionAll(pairs.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        pairs = cut_lineage(smaller.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))))
            .select("col.node", "col.root").where("node <> root").distinct())
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs
        before = now


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar on their full sets; size and other are set sizes."""
    pairs = (pairs.where(F.least("size", "other") * 100 >= F.greatest("size", "other") * SIMILAR_PERCENT)
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .where(shared * 100 >= (F.size("left") + F.size("right") - shared) * SIMILAR_PERCENT).select("a", "b"))


def _small_buckets(placed: DataFrame) -> DataFrame:
    """Pairs of texts of different groups in small buckets, beyond those with the centre."""
    small = placed.where((F.col("members") <= SMALL_BUCKET) & (F.col("id") != F.col("centre.id")))
    small = small.select("bucket", "id", "size", "root")
    return (small.withColumnRenamed("id", "a").join(small.toDF("bucket", "b", "other", "other_root"), "bucket")
            .where((F.col("a") > F.col("b")) & (F.col("root") != F.col("other_root"))).select("a", "size", "b", "other"))


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each one on the right."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    shared = np.zeros((len(left), len(right)), dtype=np.int64)

    def members(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        codes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.searchsorted(both, codes)
        known = np.append(both, 0)[place] == codes
        known &= place < len(both)
        order = np.argsort(place[known], kind="stable")
        return place[known][order], owner[known][order]

    sides = [(*members(sets), len(sets)) for sets in (left, right)]
    for low in range(0, len(both), PRODUCT_SHINGLES):
        width = min(PRODUCT_SHINGLES, len(both) - low)
        found = []
        for place, owner, n in sides:
            part = slice(*np.searchsorted(place, [low, low + width]))
            found.append(np.zeros((n, width), dtype=np.float32))
            found[-1][owner[part], place[part] - low] = 1
        shared += (found[0] @ found[1].T).astype(np.int64)
    return shared


def joining_links(left: list[np.ndarray], right: list[np.ndarray], roots: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs (left, right) that join all groups between which there are any.

    ``roots`` has the present group of each text, first of the left and then of the right ones.
    """
    shared = shared_shingles(left, right)
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    similar = shared * 100 >= (sizes - shared) * SIMILAR_PERCENT
    group, links = np.unique(roots, return_inverse=True)[1], []
    for a in np.flatnonzero(similar.any(axis=1)):
        near = np.flatnonzero(similar[a])
        others, first = np.unique(group[len(left) + near], return_index=True)
        new = others != group[a]
        links += [(int(a), int(b)) for b in near[first[new]]]
        group[np.isin(group, others[new])] = group[a]
    return links


def _block_links(left: pa.Array, right: pa.Array) -> pa.Array:
    def sets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        shingles = texts.field("shingles")
        ends = shingles.offsets.to_numpy()
        codes = shingles.values.to_numpy().view(np.uint64)
        return [codes[i:j] for i, j in zip(ends[:-1], ends[1:])], texts.field("group").to_numpy()

    found = []
    for a, b in zip(left, right):
        (a, roots), (b, others) = sets(a.values), sets(b.values)
        found.append([{"a": i, "b": j} for i, j in joining_links(a, b, np.concatenate([roots, others]))])
    return pa.array(found, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))


def _large_buckets(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join the groups in large buckets wherever two of their texts are similar.

    A text belongs to one block: of its group if that is large, otherwise of its largest
    bucket.  Two blocks are compared once if they meet in any bucket, so every pair of
    texts in a bucket is covered.  Blocks of one and the same group are left out.
    """
    large = placed.where(F.col("members") > SMALL_BUCKET).select("bucket", "id", "size", "members", "root")
    mixed = large.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    # The texts of one bucket are spread over several tasks.
    mixed = mixed.select("bucket", F.explode(F.sequence(F.lit(0), F.lit(SMALL_BUCKET - 1))).alias("part"))
    large = cut_lineage(large.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SMALL_BUCKET)).cast("int"))
                        .join(mixed, ["bucket", "part"]).drop("part"))
    texts = large.groupBy("id", "root").agg(F.max(F.struct("members", "bucket")).alias("most"), F.max("size").alias("size"))
    groups = texts.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_TEXTS)
    one_group = F.col("n").isNotNull()
    texts = texts.join(groups, "root", "left").select(
        "id", "size", F.xxhash64("root").alias("group"), one_group.alias("one_group"),
        F.when(one_group, F.xxhash64("root")).otherwise(F.col("most.bucket")).alias("home"))
    blocks = texts.groupBy("home", "one_group").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("n_blocks"))
    texts = cut_lineage(texts.join(blocks, ["home", "one_group"]).select(
        "id", "group", F.struct("home", "one_group", F.pmod(F.xxhash64("id"), "n_blocks").alias("number")).alias("block")))
    meeting = large.select("bucket", "id").join(texts, "id").select("bucket", "block").distinct()
    pairs = (meeting.toDF("bucket", "x").join(meeting.toDF("bucket", "y"), "bucket")
             .where("x <= y AND NOT (x.one_group AND y.one_group AND x.home = y.home)").select("x", "y").distinct())
    full = cut_lineage(texts.join(sets, "id").groupBy("block").agg(
        F.collect_list("id").alias("ids"), F.collect_list(F.struct("group", "shingles")).alias("texts")))
    compare = F.arrow_udf(_block_links, "array<struct<a:int,b:int>>")
    return (pairs.join(full.toDF("x", "left_ids", "left"), "x").join(full.toDF("y", "right_ids", "right"), "y")
            .select("left_ids", "right_ids", F.explode(compare("left", "right")).alias("link"))
            .select(F.get("left_ids", "link.a").alias("a"), F.get("right_ids", "link.b").alias("b")))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles, component_id and kept for every row of ``docs``.

    component_id is the smallest key that can be reached over links between similar
    texts; the row with that key is kept.  Texts that are null or have no words are
    linked with nothing, and neither are rows with a null key, which are kept.  Rows
    with equal keys count as one document with several texts.
    """
    sign = F.arrow_udf(lambda texts: words.by_block(_signatures, texts), SIGNATURE)
    signed = cut_lineage(docs.select(F.col(key).alias("id"), sign(F.col(text)).alias("s")).select("id", "s.*"))
    # Texts with equal sets are linked; one of them stands for all in what follows.
    classes = (signed.where("id is not null and same is not null").groupBy("same")
               .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                    F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands")))
    placed = classes.select("id", "size", F.explode("bands").alias("bucket"))
    centres = (placed.groupBy("bucket")
               .agg(F.min(F.struct(F.xxhash64("id", "bucket").alias("turn"), "id", "size")).alias("centre"),
                    F.count(F.lit(1)).alias("members")).where("members > 1"))
    placed = cut_lineage(placed.join(centres, "bucket"))
    full = F.arrow_udf(lambda texts: words.by_block(_sets, texts), "array<bigint>")
    sets = cut_lineage(docs.select(F.col(key).alias("id"), text)
                       .join(placed.select("id").distinct(), "id", "left_semi")
                       .select("id", full(F.col(text)).alias("shingles")))
    pairs = placed.where(F.col("id") != F.col("centre.id")).select(
        F.col("id").alias("a"), "size", F.col("centre.id").alias("b"), F.col("centre.size").alias("other"))
    roots = connected(_similar(pairs, sets))
    placed = placed.join(roots.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    roots = connected(roots.toDF("a", "b").unionAll(_similar(_small_buckets(placed), sets))
                      .unionAll(_large_buckets(placed, sets)))
    grouped = (classes.join(roots.toDF("id", "root"), "id", "left").where("copies > 1 or root is not null")
               .select("same", F.coalesce("root", "id").alias("root")))
    return (signed.join(grouped, "same", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-identical texts."""
    surplus = near_copy_groups(docs, key, text).where("not kept").select(key).distinct()
    return docs.join(surplus, key, "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-identical texts of every document, and which one stays."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
