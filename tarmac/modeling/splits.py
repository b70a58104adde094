"""Reproducible train/test sides and cross-validation folds keyed by record id.

A record's bucket in [0, 100) is a fixed arithmetic function of its id
(a Park-Miller step, reduced mod 100), so it does not depend on
partitioning, run or engine, and all rows of a record share it.  Buckets
0-19 form the test side; buckets 20-99 are cut into five equal folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MODULUS = 2147483647
_MULTIPLIER = 48271
BUCKETS = 100


def key_bucket(key: str = "RecordId") -> Column:
    """Bucket in [0, 100) of a non-negative integer key."""
    x = F.pmod(F.col(key).cast("bigint"), F.lit(_MODULUS))
    x = F.pmod(x * _MULTIPLIER, F.lit(_MODULUS))
    return F.pmod(x, F.lit(BUCKETS)).cast("int")


def with_side(df: DataFrame, test_share: float = 0.2, key: str = "RecordId") -> DataFrame:
    """Add ``side``: 'test' for the first ``test_share`` of buckets, else 'train'."""
    cut = int(round(test_share * BUCKETS))
    return df.withColumn("side", F.when(key_bucket(key) < cut, "test").otherwise("train"))


def with_fold(df: DataFrame, folds: int = 5, test_share: float = 0.2,
              key: str = "RecordId", col: str = "fold") -> DataFrame:
    """Add an integer fold in [0, folds) for training-side rows (buckets past the test cut)."""
    cut = int(round(test_share * BUCKETS))
    width = (BUCKETS - cut) / folds
    fold = F.floor((key_bucket(key) - cut) / F.lit(width)).cast("int")
    return df.withColumn(col, F.when(key_bucket(key) >= cut, fold))


def train_test_split(df: DataFrame, test_share: float = 0.2,
                     key: str = "RecordId") -> tuple[DataFrame, DataFrame]:
    sided = with_side(df, test_share, key)
    return (sided.filter(F.col("side") == "train").drop("side"),
            sided.filter(F.col("side") == "test").drop("side"))
