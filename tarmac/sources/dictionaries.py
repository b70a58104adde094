"""Category dictionaries saved as headed ``label,index`` CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Labels keep their outer spaces, quotes and emptiness.
EXACT_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "quoteAll": True, "escape": '"'}


def write_dictionary(codes: DataFrame, path: str) -> None:
    """Write one ``label,index`` dictionary (small: one row per category) as one CSV file."""
    (codes.select("label", "index").orderBy("index").coalesce(1)
     .write.options(**EXACT_TEXT).csv(path))


def read_dictionary(spark: SparkSession, path: str, col: str) -> DataFrame:
    """A saved dictionary exposed as ``<col>, <col>Index`` for joining."""
    codes = (spark.read.options(**EXACT_TEXT).schema("label string, index int").csv(path))
    return codes.select(F.col("label").alias(col), F.col("index").alias(f"{col}Index"))
