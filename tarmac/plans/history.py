"""Keeping the flight history and the model's inputs in step with newly uploaded files."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.modeling import features as fx
from tarmac.operators.cleaning import one_per_record
from tarmac.operators.joins import broadcast_dimension
from tarmac.operators.numbering import number_rows
from tarmac.plans.modeling import feature_table
from tarmac.plans.uploads import parsed_uploads
from tarmac.schemas import FEATURE_SLOTS, FLIGHT_COLUMN_NAMES, FLIGHT_TYPES, LABEL
from tarmac.session import cut_lineage, read_table, run_dir
from tarmac.sources import uploads

# ------------------------------------------------------------- one history table

def _row_hash() -> Column:
    """Equal for rows that are equal in all flight columns (0.0 and -0.0 are equal)."""
    return F.xxhash64(*[F.col(c) + F.lit(0.0) if FLIGHT_TYPES[c] == "double" else F.col(c) for c in FLIGHT_COLUMN_NAMES])


def possible_copies(history: DataFrame, new: DataFrame) -> DataFrame:
    """Flight columns of the history rows that have the hash of a new row.

    The hashes that both tables hold are found first.  They are few even if there are many new
    rows, so whole history rows need not be shuffled to be compared.
    """
    hashes = broadcast_dimension(new.select(_row_hash().alias("_hash")).distinct())
    shared = cut_lineage(history.select(_row_hash().alias("_hash")).join(hashes, "_hash", "left_semi").distinct())
    return (history.select(*FLIGHT_COLUMN_NAMES, _row_hash().alias("_hash"))
            .join(broadcast_dimension(shared), "_hash", "left_semi").select(*FLIGHT_COLUMN_NAMES))


def merge_history(history: DataFrame, new: DataFrame) -> DataFrame:
    """``history`` and the rows of ``new`` that it doesn't hold yet, each once.

    Rows are the same if all flight columns are, null counting as equal to null.  Only history
    rows with the hash of a new row are compared, so the history is not shuffled for it.
    """
    known = one_per_record(history).select("RecordId", F.lit("flights").alias("source"), *FLIGHT_COLUMN_NAMES)
    new = cut_lineage(new.select(*FLIGHT_COLUMN_NAMES).distinct())
    last = history.agg(F.max("RecordId")).first()[0] or 0
    # The new rows are all different, so their numbers are the same on every run.
    added = number_rows(new.subtract(possible_copies(history, new)), FLIGHT_COLUMN_NAMES, "RecordId", start=last + 1)
    return known.unionByName(added.withColumn("source", F.lit("upload")))


def flight_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight history with the rows of all uploaded files; writes the merged table."""
    merged = merge_history(read_table(spark, tables_dir, "flights"),
                           uploads.typed_rows(parsed_uploads(spark, tables_dir)))
    out = run_dir(spark, "flight_history")
    merged.write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------- drift of uploaded inputs

DRIFT_NUMBERS = ["DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut"]
DRIFT_TEXTS = ["UniqueCarrier", "Origin"]
DECILES = [i / 10 for i in range(1, 10)]


def decile_bins(base: DataFrame, numbers: list[str], texts: list[str]) -> Column:
    """An array of (feature, bin) for a row: the base's deciles below a number, or the text itself.

    Nulls have a bin of their own.  The deciles are read from ``base`` once and then fixed.
    """
    edges = base.agg(*[F.percentile(F.col(c).cast("double"), F.lit(DECILES)).alias(c) for c in numbers]).first()

    def below(name: str) -> Column:
        return sum((F.col(name) > edge).cast("int") for edge in edges[name] or []) + F.lit(0)

    bins = [(c, below(c).cast("string")) for c in numbers] + [(c, F.concat(F.lit("="), c)) for c in texts]
    return F.array(*[F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), b).otherwise("").alias("bin"))
                     for c, b in bins])


def feature_drift(base: DataFrame, files: DataFrame, numbers: list[str] = DRIFT_NUMBERS,
                  texts: list[str] = DRIFT_TEXTS) -> DataFrame:
    """Population stability index of each feature of each file against ``base``.

    With p and q the smoothed shares of a bin in the file and in the base, the index is the
    sum of (p - q) * ln(p / q).  As both shares add up to 1, the logarithm of the two totals
    cancels out, and one aggregation is enough.
    """
    bins = decile_bins(base, numbers, texts)
    in_base = cut_lineage(base.select(F.explode(bins).alias("b")).groupBy("b.feature", "b.bin")
                          .agg(F.count(F.lit(1)).alias("base_rows")))
    in_files = cut_lineage(files.select("file_name", F.explode(bins).alias("b")).groupBy("file_name", "b.feature", "b.bin")
                           .agg(F.count(F.lit(1)).alias("file_rows")))
    every = in_files.select("file_name", "feature").distinct().join(broadcast_dimension(in_base), "feature")
    both = every.join(in_files, ["file_name", "feature", "bin"], "full_outer").fillna(0, ["base_rows", "file_rows"])
    p, q = F.col("file_rows") + 0.5, F.col("base_rows") + 0.5
    psi = F.sum(p * F.ln(p / q)) / F.sum(p) - F.sum(q * F.ln(p / q)) / F.sum(q)
    return both.groupBy("file_name", "feature").agg(
        F.sum("file_rows").alias("rows"), F.sum(F.when(F.col("bin") == "", F.col("file_rows")).otherwise(0)).alias("missing"),
        F.greatest(psi, F.lit(0.0)).alias("psi"))


def upload_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the inputs of each uploaded file have drifted from the flight history."""
    return feature_drift(one_per_record(read_table(spark, tables_dir, "flights")),
                         uploads.typed_rows(parsed_uploads(spark, tables_dir)))


# ------------------------------------------------------------- correlation of the model's inputs

def with_ranks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each column replaced by the ranks of its values; equal values share their mean rank.

    Only the distinct values of a column are ordered.  The columns must not hold nulls.
    """
    counts = (rows.select(*columns).unpivot([], columns, "column", "value").groupBy("column", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("column").orderBy("value")
    ranks = cut_lineage(counts.select("column", "value", (F.sum("n").over(order) - (F.col("n") - 1) / 2).alias("rank")))
    for name in columns:
        own = ranks.where(F.col("column") == name).select(F.col("value").alias(name), F.col("rank").alias("_rank"))
        rows = rows.join(broadcast_dimension(own), name).withColumn(name, F.col("_rank")).drop("_rank")
    return rows


def correlations(rows: DataFrame, columns: list[str]) -> list[list[float]]:
    """Linear correlation of every two columns, in one pass over the rows."""
    packed = VectorAssembler(inputCols=columns, outputCol="packed").transform(rows).select("packed")
    return Correlation.corr(packed, "packed").first()[0].toArray().tolist()


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear and rank correlation of every pair of model features and the arrival delay."""
    names = [*FEATURE_SLOTS, LABEL]
    _, features = feature_table(spark, tables_dir)
    rows = fx.with_slot_columns(features).select(*names)
    pearson, spearman = correlations(rows, names), correlations(with_ranks(rows, names), names)
    features.unpersist()

    def value(found: float) -> float | None:
        return None if math.isnan(found) else max(-1.0, min(1.0, found))

    pairs = [(a, b, value(pearson[i][j]), value(spearman[i][j]))
             for i, a in enumerate(names) for j, b in enumerate(names) if i < j]
    return spark.createDataFrame(pairs, "feature_a string, feature_b string, pearson double, spearman double")
