"""Model families, keyed cross-validation, grid search and champion selection.

All fitting is MLlib's: ``LinearRegression``, ``DecisionTreeRegressor``,
``GBTRegressor`` and ``RandomForestRegressor`` on the ``features`` vector.
Folds are fixed by record key.  Fits of different candidates and folds run side by
side, and each finished score is saved, so a stopped search goes on where it was.
"""

from __future__ import annotations

import itertools
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.metrics import rmse
from tarmac.modeling.features import FEATURES
from tarmac.modeling.tree_tables import at_depth, depth_table, with_depth_predictions
from tarmac.schemas import FAMILIES, FIXED_PARAMS, GRIDS, LABEL, SEED
from tarmac.session import path_exists

# Fits that run side by side during a search, at least.
PARALLEL_FITS = 8
# Rows in a partition during a search.  Each partition sends statistics of all tree nodes, which
# cost more than the rows; the cores are kept busy by other fits.
SEARCH_ROWS = 300_000
# Memory for node statistics per tree-growing pass: more nodes per pass, fewer passes.
TREE_MEMORY_MB = 512


def penalty_scale(df: DataFrame, label: str = LABEL) -> float:
    """Factor turning a label-scale ridge penalty into MLlib's ``regParam``.

    MLlib's least-squares solver standardises the label by its population
    deviation, which divides the L2 penalty by that deviation, and weights
    coefficients by the features' population variances.  Multiplying the
    penalty by ``sd_pop(y) * n / (n - 1)`` makes the fit minimise
    ``(1/2n) sum (y - b - w.x)^2 + penalty/2 * sum (s_j w_j)^2`` with ``s_j``
    the features' sample deviations.  One aggregate, one number.
    """
    row = df.agg(F.stddev_pop(label).alias("s"), F.count(F.lit(1)).alias("n")).first()
    if row["s"] is None or row["s"] == 0 or row["n"] < 2:
        return 1.0
    return float(row["s"]) * row["n"] / (row["n"] - 1)


def linear_penalty(penalty: float, mix: float, scale: float) -> dict[str, float]:
    """MLlib ``regParam`` and ``elasticNetParam`` for a penalty on the label's scale.

    ``penalty * mix`` weighs the absolute coefficients and ``penalty * (1 - mix)`` half
    their squares.  MLlib applies the first to the label's scale as it is and the second
    to the standardised label, so only the second is rescaled (see :func:`penalty_scale`).
    """
    total = penalty * (mix + (1 - mix) * scale)
    return {"regParam": total, "elasticNetParam": penalty * mix / total if total else 0.0}


@dataclass(frozen=True)
class Candidate:
    family: str
    params: dict

    def __hash__(self) -> int:
        return hash((self.family, self.text))

    @property
    def text(self) -> str:
        """``name=value`` pairs sorted by name, comma-joined."""
        return ",".join(f"{k}={_fmt(v)}" for k, v in sorted(self.params.items()))


def _fmt(v) -> str:
    """Shortest text of a grid value: 0.01, 0.5, 1, 300."""
    return format(v, "g") if isinstance(v, float) else str(v)


def grid(family: str) -> list[Candidate]:
    """The family's candidates in grid order (first axis slowest)."""
    axes = GRIDS[family]
    names = list(axes)
    return [Candidate(family, dict(zip(names, values)))
            for values in itertools.product(*[axes[n] for n in names])]


def all_candidates() -> list[Candidate]:
    return [c for f in FAMILIES for c in grid(f)]


def make_estimator(candidate: Candidate, scale: float, arity: int,
                   label: str = LABEL, features: str = FEATURES) -> Estimator:
    """An MLlib estimator for one candidate.

    ``arity`` is the largest category count among the features; tree bins are
    raised to it so every code is its own category.  Linear penalties are
    expressed on the label's scale (``scale`` from :func:`penalty_scale`).
    """
    p = {**FIXED_PARAMS[candidate.family], **candidate.params}
    common = {"featuresCol": features, "labelCol": label}
    if candidate.family == "linear":
        return LinearRegression(**linear_penalty(p["regParam"], p["elasticNetParam"], scale),
                                standardization=True, maxIter=100, tol=1e-6, **common)
    bins = max(int(p["maxBins"]), arity)
    if candidate.family == "tree":
        return DecisionTreeRegressor(maxDepth=p["maxDepth"], maxBins=bins, seed=SEED,
                                     maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True, **common)
    if candidate.family == "boosted":
        # One shallow tree at a time: finding a row's node again costs less than storing it at every level.
        return GBTRegressor(maxDepth=p["maxDepth"], maxBins=bins, maxIter=p["maxIter"],
                            stepSize=p["stepSize"], lossType=p["lossType"], seed=SEED,
                            maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=False, **common)
    if candidate.family == "forest":
        return RandomForestRegressor(maxDepth=p["maxDepth"], maxBins=bins,
                                     numTrees=p["numTrees"], seed=SEED,
                                     maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True, **common)
    raise ValueError(f"unknown family {candidate.family!r}")


def in_few_partitions(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has at most so many rows, in as few partitions as a search needs."""
    return df.coalesce(max(1, math.ceil(rows / SEARCH_ROWS)))


def _fold_rmse(train: DataFrame, group: list[Candidate], fold: int, scale: float, arity: int,
               fold_col: str, rows: int) -> list[float]:
    """Validation RMSE on one fold of each candidate of a group.

    Trees and forests that differ in depth or in their number of trees form a group.  Only the
    deepest is fitted and then read at every depth.  Of forests, several small ones with seeds
    of their own are fitted, and the larger ones are averages of them.
    """
    fit_rows = in_few_partitions(train.filter(F.col(fold_col) != fold), rows)
    held = train.filter(F.col(fold_col) == fold)
    if group[0].family not in ("tree", "forest"):
        (candidate,) = group
        scored = make_estimator(candidate, scale, arity).fit(fit_rows).transform(held)
        predictions = [F.col("prediction")]
    else:
        sizes = [c.params.get("numTrees", 1) for c in group]
        part = math.gcd(*sizes)
        deepest = {**group[0].params, "maxDepth": max(c.params["maxDepth"] for c in group)}
        if "numTrees" in deepest:
            deepest["numTrees"] = part
        scored, columns = held, [f"_part{i}" for i in range(max(sizes) // part)]
        for i, column in enumerate(columns):
            estimator = make_estimator(Candidate(group[0].family, deepest), scale, arity).setSeed(SEED + i)
            model = estimator.fit(fit_rows)
            scored = with_depth_predictions(model, scored, depth_table(train.sparkSession, model), column)
        predictions = [sum(at_depth(column, c.params["maxDepth"]) for column in columns[:size // part]) / (size // part)
                       for c, size in zip(group, sizes)]
    errors = scored.agg(*[rmse(LABEL, p).alias(f"_{i}") for i, p in enumerate(predictions)]).first()
    return [float("nan") if value is None else float(value) for value in errors]


def cross_validate_candidates(train: DataFrame, candidates: list[Candidate], scale: float,
                              arity: int, saved: str, fold_col: str = "fold", folds: int = 5,
                              parallelism: int | None = None) -> list[float]:
    """Mean validation RMSE of each candidate over the keyed folds.

    Scores are kept in the folder ``saved``, one part for each group and fold.  Parts that
    are there are not computed again, so searches started together share the work.
    """
    spark = train.sparkSession
    parallelism = parallelism or max(PARALLEL_FITS, spark.sparkContext.defaultParallelism)
    rows_in_all = train.count()
    groups: dict[tuple, list[Candidate]] = {}
    for c in candidates:
        shared = ("numTrees", "maxDepth") if c.family in ("tree", "forest") else ()
        rest = tuple(sorted((k, v) for k, v in c.params.items() if k not in shared))
        groups.setdefault((c.family, rest), []).append(c)
    parts = [(f"part={i:03d}-{fold}", group, fold) for i, group in enumerate(groups.values()) for fold in range(folds)]
    random.shuffle(parts)  # searches side by side then mostly take different parts
    parts.sort(key=lambda p: -max(c.params.get("maxDepth", 0) * c.params.get("numTrees", 20) for c in p[1]))

    def score(part: tuple[str, list[Candidate], int]) -> None:
        name, group, fold = part
        if path_exists(spark, f"{saved}/{name}"):
            return
        rows = [(c.family, c.text, fold, e) for c, e in
                zip(group, _fold_rmse(train, group, fold, scale, arity, fold_col, rows_in_all))]
        _save_part(spark, rows, saved, name)

    with ThreadPoolExecutor(parallelism) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(score), part) for part in parts]:
            done.result()
    means = spark.read.parquet(saved).groupBy("family", "params").agg(F.avg("rmse").alias("rmse")).collect()
    by_name = {(r["family"], r["params"]): r["rmse"] for r in means}
    return [by_name[c.family, c.text] for c in candidates]


def fit_side_by_side(train: DataFrame, candidates: list[Candidate], scale: float, arity: int,
                     parallelism: int = PARALLEL_FITS) -> dict[Candidate, Model]:
    """The model of each candidate, all fitted at the same time."""
    def fit(candidate: Candidate) -> Model:
        return make_estimator(candidate, scale, arity).fit(train)

    with ThreadPoolExecutor(parallelism) as pool:
        # The last families take longest, so they start first.
        running = {c: pool.submit(inheritable_thread_target(train.sparkSession)(fit), c) for c in reversed(candidates)}
        return {c: model.result() for c, model in running.items()}


def _save_part(spark: SparkSession, rows: list[tuple], saved: str, name: str) -> None:
    """Write a part beside the others and move it there in one step; a part that is there stays."""
    jvm = spark.sparkContext._jvm
    draft = f"{saved}-drafts/{name}-{random.getrandbits(48):012x}"
    spark.createDataFrame(rows, "family string, params string, fold int, rmse double").coalesce(1).write.parquet(draft)
    target = jvm.org.apache.hadoop.fs.Path(f"{saved}/{name}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if not files.exists(target):
        files.rename(jvm.org.apache.hadoop.fs.Path(draft), target)


def per_fold_rmse(train: DataFrame, estimator: Estimator, fold_col: str = "fold",
                  folds: int = 5) -> list[tuple[int, int, float]]:
    """``(fold, rows, rmse)`` of a model fitted on the other folds, for each fold."""
    out = []
    for k in range(folds):
        fit_rows = train.filter(F.col(fold_col) != k)
        held = train.filter(F.col(fold_col) == k)
        model = estimator.fit(fit_rows)
        row = model.transform(held).agg(F.count(F.lit(1)).alias("n"),
                                        rmse(LABEL, "prediction").alias("rmse")).first()
        out.append((k, int(row["n"]), float(row["rmse"]) if row["rmse"] is not None else math.nan))
    return out


def side_errors(model: Model, sided: DataFrame, train_mean: float,
                label: str = LABEL) -> DataFrame:
    """Per side: rows, model RMSE, and RMSE of always predicting the training mean."""
    scored = model.transform(sided)
    base = F.col(label) - F.lit(train_mean)
    return scored.groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"), rmse(label, "prediction").alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
