"""Ship a table whole to every task only if it is small enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table that is shipped whole, in rows and in bytes of its values written as text.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def broadcast_dimension(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                        max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it is within both limits, else ``df`` unchanged.

    Counting reads the table once more; save costly ones before.
    """
    size = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("n")).agg(F.count("n"), F.sum("n")).first()
    return F.broadcast(df) if size[0] <= max_rows and (size[1] or 0) <= max_bytes else df
