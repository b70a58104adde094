"""Small stored summaries that later questions and model updates are answered from."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import flight_date
from tarmac.modeling import features as fx
from tarmac.operators.cleaning import completed_flights, one_per_record
from tarmac.schemas import CATEGORY_COLUMNS, LABEL, SCALED_INPUTS
from tarmac.session import list_dirs, path_exists, read_table, run_dir

# ------------------------------------------------------------- delay quartiles of any period

#: Size of a day's sketch; its quartiles are off by less than 0.5 % of the ranks.
SKETCH_SIZE = 1000


def daily_sketches(flights: DataFrame) -> DataFrame:
    """One row for each date with a known arrival delay: date, n and a mergeable sketch of the delays."""
    rows = completed_flights(one_per_record(flights)).where(F.col(LABEL).isNotNull())
    return (rows.groupBy(flight_date().alias("date"))
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(LABEL, F.lit(SKETCH_SIZE)).alias("sketch")))


def period_quartiles(days: DataFrame) -> DataFrame:
    """n and quartiles of every span of months, from daily sketches alone.

    Days are merged to months first.  Each month then goes to all spans that hold it.
    """
    months = (days.groupBy(F.trunc("date", "month").alias("month"))
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))).persist()
    known = F.lit([row[0] for row in months.select("month").orderBy("month").collect()]).cast("array<date>")
    spans = (months.withColumn("first_month", F.explode(F.filter(known, lambda m: m <= F.col("month"))))
             .withColumn("last_month", F.explode(F.filter(known, lambda m: m >= F.col("month"))))
             .groupBy("first_month", "last_month")
             .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.lit([0.25, 0.5, 0.75]))
    return (spans.withColumn("q", quartiles)
            .select("first_month", "last_month", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def period_delay_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the arrival delay in every span of months; stores one summary for each day."""
    out = run_dir(spark, "daily_delays")
    daily_sketches(read_table(spark, tables_dir, "flights")).write.parquet(out)
    return period_quartiles(spark.read.parquet(out))


# ------------------------------------------------------------- preparation kept up to date by month

COUNTS = "column_name string, label string, rows bigint"


def _merged(a: tuple[int, float, float], b: tuple[int, float, float]) -> tuple[int, float, float]:
    """Count, mean and summed squared deviation of two sets of values together."""
    n = a[0] + b[0]
    if not a[0] or not b[0]:
        return a if a[0] else b
    return n, a[1] + (b[1] - a[1]) * b[0] / n, a[2] + b[2] + (b[1] - a[1]) ** 2 * a[0] * b[0] / n


def add_month(spark: SparkSession, store: str, year: int, month: int, rows: DataFrame) -> None:
    """Take the training rows of one month into the stored preparation.

    Months are added in order.  Read are the new rows and the small totals of the month before:
    the number of rows of every category, and count, mean and squared deviation of every scaled
    input.  A month that was added before, or has no rows, changes nothing.
    """
    name = f"{year:04d}-{month:02d}"
    done = [m for m in list_dirs(spark, f"{store}/totals") if path_exists(spark, f"{store}/totals/{m}/moments/_SUCCESS")]
    if done and name <= done[-1]:
        return
    squares = [F.struct(F.count(c), F.avg(c), F.var_pop(c) * F.count(c)).alias(c) for c in SCALED_INPUTS]
    now = rows.agg(*squares).first()
    if not now[0][0]:
        return
    counts = (rows.select(*CATEGORY_COLUMNS).unpivot([], CATEGORY_COLUMNS, "column_name", "label").where("label is not null")
              .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows")))
    moments = {c: tuple(now[c]) for c in SCALED_INPUTS}
    if done:
        before = f"{store}/totals/{done[-1]}"
        counts = (counts.unionByName(spark.read.schema(COUNTS).parquet(f"{before}/counts"))
                  .groupBy("column_name", "label").agg(F.sum("rows").alias("rows")))
        for feature, *known in spark.read.parquet(f"{before}/moments").collect():  # one row for each input
            moments[feature] = _merged(tuple(known), moments[feature])
    target = f"{store}/totals/{name}"
    counts.write.mode("overwrite").parquet(f"{target}/counts")
    by_rows = Window.partitionBy("column_name").orderBy(F.desc("rows"), "label")
    codes = spark.read.schema(COUNTS).parquet(f"{target}/counts").withColumn(
        "value", (F.row_number().over(by_rows) - 1).cast("double"))
    deviations = spark.createDataFrame(
        [(c, "", n, math.sqrt(m2 / (n - 1)) if n > 1 else None) for c, (n, _, m2) in moments.items()], f"{COUNTS}, value double")
    codes.unionByName(deviations).write.mode("overwrite").parquet(f"{store}/preparation/Year={year}/Month={month}")
    # Written last: it tells that the month is complete.
    spark.createDataFrame([(c, *m) for c, m in moments.items()], "feature string, n bigint, mean double, squares double"
                          ).write.mode("overwrite").parquet(f"{target}/moments")


def monthly_preparation_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes and scale deviations after each month, reading every month's flights once."""
    flights, aircraft = (read_table(spark, tables_dir, name) for name in ("flights", "aircraft"))
    store = run_dir(spark, "monthly_preparation")
    for year, month in flights.select("Year", "Month").distinct().orderBy("Year", "Month").collect():
        new = flights.where((F.col("Year") == year) & (F.col("Month") == month))
        add_month(spark, store, year, month, fx.training_rows(new, aircraft))
    if not list_dirs(spark, f"{store}/preparation"):
        return spark.createDataFrame([], f"Year int, Month int, {COUNTS}, value double")
    return spark.read.parquet(f"{store}/preparation").select("Year", "Month", "column_name", "label", "rows", "value")
