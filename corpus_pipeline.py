"""From raw documents to training tokens: filter, drop copies, clean, encode.

Each stage works on everything the stage before it kept.  ``run`` writes every
stage's result as Parquet in the shared work folder and reads it again, so a stage
never repeats the work of an earlier one.

Null and empty texts are scored like any other, are no copies of anything, lose nothing and
have no tokens.  An empty table stays empty, with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, decontamination, near_copies, ranking, repeated_passages
from tarmac.session import read_table, run_dir


#: Text that goes to a Python worker at a time.  Several workers share an executor's memory.
BATCH_BYTES = 2 << 20


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, if there is such a column, in line with the cleaned text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose learned quality score is below the cut."""
    _small_batches(spark)
    learned = ranking.learn_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = ranking.score_quality(docs, learned, score="_score")
    return scored.where(F.col("_score") >= ranking.CUT_SCORE).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical texts."""
    _small_batches(spark)
    return near_copies.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once from the texts."""
    _small_batches(spark)
    return _with_length(repeated_passages.remove_repeats(docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark texts."""
    _small_batches(spark)
    return _with_length(decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with a check that they decode to the same text."""
    _small_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = bpe.decode_tokens(bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    return both.select("doc_id", "lang", "source", "tokens",
                       (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
