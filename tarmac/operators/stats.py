"""Distribution statistics computed on the cluster.

Exact quantiles use Spark's ``percentile`` aggregate (linear interpolation at
position ``p * (n - 1)``), which keeps one counter per distinct value and
pre-aggregates map-side; whole-minute delays have only a few thousand
distinct values.  The ``approx`` variants use ``percentile_approx`` with a
bounded sketch for continuous columns.  Rank statistics never sort fact rows
in one partition: they work on value counts with bucketed running sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tarmac.functions.distributions import chi2_upper_tail
from tarmac.operators.broadcasts import broadcast_dimension
from tarmac.session import cut_lineage

# Accuracy of percentile_approx: rank error about n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def quantiles(col: str, probs: Sequence[float], approx: bool = False,
              weight: str | None = None) -> Column:
    """Array of interpolated quantiles of ``col`` (or approximate ones)."""
    if approx:
        return F.percentile_approx(F.col(col), list(probs), APPROX_ACCURACY)
    if weight is not None:
        return F.percentile(F.col(col), F.array(*[F.lit(p) for p in probs]), F.col(weight))
    return F.percentile(F.col(col), F.array(*[F.lit(p) for p in probs]))


def describe_column(df: DataFrame, col: str, by: Iterable[str] = (), approx: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of ``col``, one pass.

    Nulls are ignored; ``std`` is null below two values.
    """
    q = quantiles(col, [0.25, 0.5, 0.75], approx)
    c = F.col(col)
    out = (df.filter(c.isNotNull()).groupBy(*by)
           .agg(F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                F.min(c).alias("min"), q.alias("_q"), F.max(c).alias("max")))
    return out.select(*by, "n", "mean",
                      F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                      F.col("min").cast("double").alias("min"),
                      F.col("_q")[0].cast("double").alias("q1"),
                      F.col("_q")[1].cast("double").alias("median"),
                      F.col("_q")[2].cast("double").alias("q3"),
                      F.col("max").cast("double").alias("max"))


def tail_share(df: DataFrame, col: str, threshold: float = 300.0) -> DataFrame:
    """Rows, rows above ``threshold`` and their percentage (null when there are no rows)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.when(F.col(col) > threshold, 1)).alias("above")).select(
        "rows", "above",
        F.when(F.col("rows") > 0, 100.0 * F.col("above") / F.col("rows")).cast("double")
        .alias("pct_above"))


def segment_means(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Row count and mean of ``col`` for each observed combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"),
                                 F.avg(col).alias("mean_delay"))


def factor_means(df: DataFrame, factors: Sequence[str], col: str) -> DataFrame:
    """Row count and mean of ``col`` for each level of each factor taken alone.

    The factors are unpivoted to ``(factor, level)`` text pairs and reduced in
    a single aggregation, so each level's mean is over all its rows.
    """
    long = df.select(F.col(col), *[F.col(f).cast("string").alias(f) for f in factors]).unpivot(
        [col], list(factors), "factor", "level")
    return (long.filter(F.col("level").isNotNull()).groupBy("factor", "level")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg(col).alias("mean_delay")))


def box_stats(df: DataFrame, by: Sequence[str], col: str, whisker: float = 1.5,
              approx: bool = False) -> DataFrame:
    """Box-plot numbers of ``col`` per group: quartiles, whiskers and outlier count.

    Whiskers are the furthest values within ``whisker`` IQRs of the box.  The
    exact form works on a table of value counts per group (one pass over the
    rows); the approximate form computes sketch quartiles first and then
    applies the fences to the rows in a second pass.
    """
    c = F.col(col)
    rows = df.filter(c.isNotNull())
    if not approx:
        counts = cut_lineage(rows.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_w")))
        quart = counts.groupBy(*by).agg(F.sum("_w").alias("flights"),
                                        quantiles(col, [0.25, 0.5, 0.75], weight="_w").alias("_q"))
        source, weight = counts, F.col("_w")
    else:
        quart = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("flights"),
                                      quantiles(col, [0.25, 0.5, 0.75], approx=True).alias("_q"))
        source, weight = rows, F.lit(1)
    quart = quart.select(*by, F.col("flights").cast("bigint").alias("flights"),
                         F.col("_q")[0].cast("double").alias("q1"),
                         F.col("_q")[1].cast("double").alias("median"),
                         F.col("_q")[2].cast("double").alias("q3"))
    quart = broadcast_dimension(cut_lineage(quart))
    fenced = source.join(quart, list(by))
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - whisker * iqr
    high_fence = F.col("q3") + whisker * iqr
    whiskers = broadcast_dimension(cut_lineage(fenced.groupBy(*by).agg(
        F.min(F.when(c >= low_fence, c)).cast("double").alias("lower_whisker"),
        F.max(F.when(c <= high_fence, c)).cast("double").alias("upper_whisker"))))
    out = quart.join(whiskers, list(by))
    outliers = (fenced.join(whiskers, list(by))
                .groupBy(*by).agg(F.sum(F.when((c < F.col("lower_whisker")) |
                                               (c > F.col("upper_whisker")), weight)
                                        .otherwise(0)).cast("bigint").alias("outliers")))
    return out.join(outliers, list(by)).select(
        *by, "flights", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def _with_group_key(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], str | None]:
    """Group columns to use, adding a constant key when the statistic is global."""
    if by:
        return df, list(by), None
    return df.withColumn("_whole", F.lit(0)), ["_whole"], "_whole"


def density_curve(df: DataFrame, col: str, by: Sequence[str] = (), points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid from min to max.

    Bandwidth is ``s * n^(-1/5)`` with ``s`` the sample deviation.  The rows
    are read once into a checkpointed table of value counts; the bandwidth,
    the grid and the density come from that table: each distinct value
    contributes its weighted kernel to every grid point, summed per point.
    Returns ``*by, point, x, density``.
    """
    c = F.col(col)
    rows, by, whole = _with_group_key(df.filter(c.isNotNull()), by)
    counts = cut_lineage(rows.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_w")))
    first = counts.groupBy(*by).agg(F.sum("_w").alias("_n"),
                                    (F.sum(F.col("_w") * c) / F.sum("_w")).alias("_mean"),
                                    F.min(c).alias("_lo"), F.max(c).alias("_hi"))
    spread = counts.join(first, list(by)).groupBy(*by).agg(
        F.sum(F.col("_w") * (c - F.col("_mean")) ** 2).alias("_ss"))
    params = first.join(spread, list(by)).select(
        *by, "_n", "_lo",
        (F.sqrt(F.try_divide(F.col("_ss"), F.col("_n") - 1))
         * F.pow(F.col("_n").cast("double"), -0.2)).alias("_h"),
        ((F.col("_hi") - F.col("_lo")) / (points - 1)).alias("_step"))
    joined = counts.join(params, list(by))
    grid = joined.select(*by, col, "_w", "_n", "_h", "_lo", "_step",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + F.col("point") * F.col("_step")
    z = F.try_divide(x - c, F.col("_h"))
    contrib = F.col("_w") * F.exp(-0.5 * z * z)
    summed = grid.groupBy(*by, "point").agg(
        F.sum(contrib).alias("_sum"), F.first("_n").alias("_n"), F.first("_h").alias("_h"),
        F.first("_lo").alias("_lo"), F.first("_step").alias("_step"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    out = summed.select(
        *by, F.col("point").cast("int").alias("point"),
        (F.col("_lo") + F.col("point") * F.col("_step")).cast("double").alias("x"),
        F.try_divide(F.col("_sum") * norm, F.col("_n") * F.col("_h")).cast("double")
        .alias("density"))
    return out.drop(whole) if whole else out


# ---------------------------------------------------------------- rank tests

# Buckets per group for the running sums of value counts.
RANK_BUCKETS = 256


def mid_ranks(counts: DataFrame, value: str, by: Sequence[str] = (), t: str = "t") -> DataFrame:
    """Mid-rank of each distinct value given its count ``t`` of rows, within ``by``.

    ``counts`` holds one row per ``(*by, value)``.  The running count of rows
    with smaller values is built in two levels so no single task has to
    order all distinct values of a group: values are cut into at most
    :data:`RANK_BUCKETS` buckets at sketch quantiles, counts are summed
    within each bucket by a window over that bucket, and buckets are offset
    by a window over the small table of bucket totals.
    """
    counts, by, whole = _with_group_key(counts, by)
    bounds = counts.groupBy(*by).agg(F.percentile_approx(
        F.col(value), [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)], 1000).alias("_bounds"))
    with_b = counts.join(bounds, by)
    with_b = with_b.withColumn(
        "_bucket", F.size(F.array_distinct(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))))
    with_b = with_b.drop("_bounds")
    inner = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_b = with_b.withColumn("_within", F.sum(t).over(inner) - F.col(t))
    totals = with_b.groupBy(*by, "_bucket").agg(F.sum(t).alias("_bt"))
    outer = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = totals.withColumn("_offset", F.sum("_bt").over(outer) - F.col("_bt"))
    ranked = with_b.join(totals.select(*by, "_bucket", "_offset"), by + ["_bucket"])
    out = ranked.select(*by, value, t,
                        (F.col("_offset") + F.col("_within") + (F.col(t) + 1) / 2.0)
                        .cast("double").alias("mid_rank"))
    return out.drop(whole) if whole else out


def kruskal_wallis(df: DataFrame, group: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H and p-value of ``value`` across ``group``.

    One row per ``by`` combination: ``groups, n, h_statistic, p_value``.  All
    rows of a ``by`` cell are ranked together (ties get mid-ranks); rank sums
    come from value counts, never from sorting the rows.
    """
    rows, by, whole = _with_group_key(
        df.filter(F.col(value).isNotNull() & F.col(group).isNotNull()), by)
    # The only pass over the rows: counts per cell, materialised once.
    cell = cut_lineage(rows.groupBy(*by, group, value).agg(F.count(F.lit(1)).alias("_c")))
    per_value = cell.groupBy(*by, value).agg(F.sum("_c").alias("t"))
    ranks = mid_ranks(per_value, value, by)
    ties = ranks.groupBy(*by).agg(
        F.sum(F.col("t").cast("double") ** 3 - F.col("t").cast("double")).alias("_ties"),
        F.sum("t").alias("n"))
    sums = (cell.join(ranks.select(*by, value, "mid_rank"), by + [value])
            .groupBy(*by, group).agg(F.sum("_c").alias("_nj"),
                                     F.sum(F.col("_c") * F.col("mid_rank")).alias("_rj")))
    stat = sums.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("groups"),
                                 F.sum(F.col("_rj") ** 2 / F.col("_nj")).alias("_s"))
    out = stat.join(ties, by)
    n = F.col("n").cast("double")
    raw = F.try_divide(F.lit(12.0), n * (n + 1)) * F.col("_s") - 3 * (n + 1)
    corr = 1 - F.try_divide(F.col("_ties"), n ** 3 - n)
    h = F.when((n > 1) & (corr > 0), F.try_divide(raw, corr))
    out = out.select(*by, "groups", F.col("n").cast("bigint").alias("n"), h.alias("h_statistic"))
    out = out.withColumn("p_value", F.when(
        F.col("h_statistic").isNotNull() & (F.col("groups") > 1),
        chi2_upper_tail(F.col("h_statistic"), (F.col("groups") - 1).cast("double"))))
    return out.drop(whole) if whole else out
