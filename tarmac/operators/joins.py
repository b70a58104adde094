"""Dimension joins: aircraft enrichment, saved dictionaries and holidays.

Dimensions are broadcast only after their size is checked against a
limit; beyond it the join is left to Spark (sort-merge, with adaptive query
execution free to switch strategies at run time).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.broadcasts import broadcast_dimension
from tarmac.operators.cleaning import drop_incomplete
from tarmac.session import cut_lineage

def complete_aircraft(aircraft: DataFrame) -> DataFrame:
    """Aircraft records with a value in every column."""
    return drop_incomplete(aircraft)


def enrich_aircraft(flights: DataFrame, aircraft: DataFrame, on: str = "TailNum",
                    how: str = "inner", complete_only: bool = True) -> DataFrame:
    """Add aircraft attributes to flights by exact tail number.

    Only complete aircraft records take part by default.  With an inner join,
    flights with no matching record vanish and a tail with k records gives k
    rows.
    """
    dim = complete_aircraft(aircraft) if complete_only else aircraft
    return flights.join(broadcast_dimension(dim), on, how)


def aircraft_on_date(flights: DataFrame, aircraft: DataFrame, date: str = "flight_date") -> DataFrame:
    """``flights`` with issue_date and attributes of the aircraft record that was valid on ``date``.

    Only complete records count.  A record is valid from its issue date until the next record of
    the same tail is issued; one without a real date is older than all others.  Of records with
    one date, the smallest attributes win.  So a flight never meets two records, and one without
    any keeps its row with nulls.
    """
    text = F.col("IssueDate")
    issued = F.when(text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "MM/dd/yyyy"))
    attributes = ["PlaneYear", "PlaneModel", "PlaneEngineType"]
    records = (complete_aircraft(aircraft).groupBy("TailNum", issued.alias("issue_date"))
               .agg(F.min(F.struct(*attributes)).alias("a")).select("TailNum", "issue_date", "a.*"))
    by_date = Window.partitionBy("TailNum").orderBy(F.asc_nulls_first("issue_date"))
    records = broadcast_dimension(cut_lineage(records.withColumn("_until", F.lead("issue_date").over(by_date))
                                              .withColumnRenamed("TailNum", "_tail")))
    valid = ((F.col("TailNum") == F.col("_tail")) & F.coalesce(F.col("issue_date") <= F.col(date), F.lit(True))
             & F.coalesce(F.col(date) < F.col("_until"), F.lit(True)))
    return flights.join(records, valid, "left").drop("_tail", "_until")


def encode_by_dictionary(df: DataFrame, dictionaries: DataFrame,
                         columns: Iterable[str], unseen: str = "keep") -> DataFrame:
    """Add ``<col>Index`` codes from a saved ``(column_name, label, index)`` table.

    ``unseen="keep"`` gives a value absent from the dictionary (or null) the
    code n, the number of labels saved for that column; ``unseen="drop"``
    removes such rows.  Rows are never multiplied: the dictionary holds each
    label once per column.
    """
    out = df
    dicts = dictionaries.select("column_name", "label", "index").dropDuplicates(
        ["column_name", "label"])
    for col in columns:
        one = dicts.filter(F.col("column_name") == col).select(
            F.col("label").alias(col), F.col("index").alias(f"_{col}_code"))
        one = broadcast_dimension(one)
        if unseen == "keep":
            n = one.count()
            out = out.join(one, col, "left").withColumn(
                f"{col}Index", F.coalesce(F.col(f"_{col}_code"), F.lit(n)).cast("int"))
        elif unseen == "drop":
            out = out.join(one, col, "inner").withColumn(
                f"{col}Index", F.col(f"_{col}_code").cast("int"))
        else:
            raise ValueError("unseen must be 'keep' or 'drop'")
        out = out.drop(f"_{col}_code")
    return out


def flag_holidays(df: DataFrame, holidays: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Add ``is_holiday`` (0/1) and ``holiday_names`` (sorted, '; '-joined) by date.

    The calendar is reduced to one row per date first, so flights are never
    multiplied by several holidays on one day.
    """
    per_day = (holidays.groupBy(F.col("holiday_date").alias(date_col))
               .agg(F.array_join(F.array_sort(F.collect_set("holiday_name")), "; ")
                    .alias("holiday_names")))
    out = df.join(broadcast_dimension(per_day), date_col, "left")
    return out.withColumn("is_holiday", F.col("holiday_names").isNotNull().cast("tinyint"))
