"""Number the rows of a table without putting all of them in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

#: Rows are numbered within so many groups at once.
GROUPS = 4096


def number_rows(rows: DataFrame, by: list[str], column: str, start: int = 0, seed: int = 0) -> DataFrame:
    """``rows`` with ``column``: start, start + 1, ... in an order that looks random.

    The order follows from the columns ``by`` and the seed, so it is the same on every run if
    they tell all rows apart.  Another seed gives another order.
    """
    drawn = F.xxhash64(F.lit(seed), *by)
    grouped = cut_lineage(rows.withColumns({"_drawn": drawn, "_group": F.pmod(drawn, F.lit(GROUPS))}))
    first = []
    for group, size in grouped.groupBy("_group").count().orderBy("_group").collect():  # one row for each group
        first.append((group, start))
        start += size
    first = rows.sparkSession.createDataFrame(first, "_group long, _first long")
    place = F.row_number().over(Window.partitionBy("_group").orderBy("_drawn", *by)) - 1
    return (grouped.join(F.broadcast(first), "_group").withColumn(column, F.col("_first") + place)
            .drop("_group", "_drawn", "_first"))
