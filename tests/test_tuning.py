"""The life of a model: tuned with a small grid, saved, loaded and used."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tarmac.functions.metrics import rmse
from tarmac.modeling import registry, training
from tarmac.modeling.training import Candidate
from tarmac.plans import modeling
from tarmac.schemas import LABEL


@pytest.mark.parametrize("mix", [0.0, 0.5, 1.0])
def test_elastic_net_solves_the_stated_problem(spark, mix):
    """One feature: the exact coefficient follows from the loss and the two penalties."""
    draw = np.random.default_rng(1)
    x = draw.normal(size=200)
    y = 30 * x + draw.normal(size=200)
    rows = spark.createDataFrame([(Vectors.dense(float(a)), float(b)) for a, b in zip(x, y)], ["features", LABEL])
    model = training.make_estimator(Candidate("linear", {"regParam": 1.0, "elasticNetParam": mix}),
                                    training.penalty_scale(rows), 0).fit(rows)
    s, n = x.std(ddof=1), len(x)
    slope = ((x - x.mean()) * (y - y.mean())).sum() / n / s  # per standardised unit
    want = (slope - mix) / (x.var() / s ** 2 + (1 - mix)) / s
    assert model.coefficients[0] == pytest.approx(want, rel=2e-3)


def test_boosting_stores_no_row_places():
    estimator = training.make_estimator(modeling.SETTINGS["boosted"], 1.0, 301)
    assert not estimator.getCacheNodeIds()


def test_tree_error_by_depth(spark, sf0001):
    rows = modeling.tree_depth_error(spark, sf0001).collect()
    assert [r.depth for r in rows] == list(range(len(rows))) and rows[0].leaves == 1
    assert all(a.leaves < b.leaves <= 2 * a.leaves and b.train_rmse <= a.train_rmse * (1 + 1e-9)
               for a, b in zip(rows, rows[1:]))
    whole = {r.side: r for r in modeling.decision_tree_delay_model(spark, sf0001).collect()}
    assert rows[0].test_rmse == pytest.approx(whole["test"].baseline_rmse, rel=1e-9)
    assert rows[-1].test_rmse == pytest.approx(whole["test"].rmse, rel=1e-9)


def test_the_winner_is_saved_and_scores_as_reported(spark, sf0001):
    grid = [Candidate("linear", {"regParam": 0.01, "elasticNetParam": 0.0}),
            Candidate("tree", {"maxDepth": 2, "maxBins": 300}),
            Candidate("forest", {"maxDepth": 2, "numTrees": 2, "maxBins": 300}),
            Candidate("forest", {"maxDepth": 2, "numTrees": 4, "maxBins": 300})]
    run = modeling.tune_families(spark, sf0001, grid)
    board = {r.family: r for r in spark.read.parquet(f"{run}/leaderboard").collect()}
    assert set(board) == {"linear", "tree", "forest"}
    best = min(board.values(), key=lambda r: r.cv_rmse)
    assert best.is_best and best.rank == 1
    model = registry.load_model(run)
    assert registry.model_family(model) == best.family
    _, features = modeling.feature_table(spark, sf0001)
    error = model.stages[-1].transform(features.where("side = 'test'")).agg(rmse(LABEL, "prediction")).first()[0]
    assert error == pytest.approx(best.holdout_rmse, rel=1e-9)
    assert registry.latest_run(spark, sf0001, grid) == run
    scores = spark.read.parquet(f"{registry.models_root(spark, sf0001, grid)}/scores/folds")
    assert scores.count() == 5 * len(grid)


def test_training_rows_keep_their_order_on_any_cluster(spark, sf0001):
    _, features = modeling.feature_table(spark, sf0001)
    dealt = modeling.in_fixed_order(features.repartition(7), 120_000)
    again = modeling.in_fixed_order(features.repartition(2), 120_000)
    place = F.spark_partition_id().alias("part")
    rows = [[tuple(r) for r in frame.select(place, "RecordId", "features").collect()] for frame in (dealt, again)]
    assert rows[0] == rows[1] and {r[0] for r in rows[0]} == {0, 1, 2}


def test_large_tables_are_fitted_in_few_partitions(spark, sf0001):
    assert [modeling.fit_partitions(n) for n in (0, 49_999, 120_000, 1_000_000)] == [1, 1, 3, 21]
    assert modeling.fit_partitions(180_000_000) == 69
    _, features = modeling.feature_table(spark, sf0001)
    assert set(features.columns) == {*modeling.MODEL_COLUMNS, "side", "fold"}


def test_a_search_fits_on_few_partitions(spark):
    rows = spark.range(1000).repartition(7)
    assert [training.in_few_partitions(rows, n).rdd.getNumPartitions() for n in (0, 245_000, 900_001, 9_000_000)] == [1, 1, 4, 7]
    assert training.in_few_partitions(rows, 245_000).count() == 1000
