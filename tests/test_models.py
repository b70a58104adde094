"""Model properties: the ridge fit is the exact minimiser, trees beat the mean, splits are stable."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.modeling import features as fx
from tarmac.plans import modeling
from tarmac.schemas import FEATURE_SLOTS, LABEL


def _exact_ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Minimiser of (1/2n)|y - b - Xw|^2 + penalty/2 * sum (s_j w_j)^2, s_j sample deviations."""
    n = len(y)
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    s2 = x.var(axis=0, ddof=1)
    a = xc.T @ xc / n + penalty * np.diag(s2)
    w = np.linalg.solve(a, xc.T @ yc / n)
    b = y.mean() - x.mean(axis=0) @ w
    return np.append(w, b)


def test_linear_model_is_exact_ridge_minimiser(spark, sf0001):
    got = {r.feature: r.coefficient for r in modeling.linear_delay_model(spark, sf0001).collect()}
    prep, feats = modeling.feature_table(spark, sf0001)
    train = fx.with_slot_columns(feats.filter(F.col("side") == "train"))
    pdf = train.select(*FEATURE_SLOTS, LABEL).toPandas()
    want = _exact_ridge(pdf[FEATURE_SLOTS].to_numpy(float), pdf[LABEL].to_numpy(float), 0.01)
    names = FEATURE_SLOTS + ["intercept"]
    assert list(got) == names
    for name, w in zip(names, want):
        assert got[name] == pytest.approx(w, rel=1e-4, abs=1e-6), name


@pytest.mark.parametrize("query", ["decision_tree_delay_model", "random_forest_delay_model",
                                   "one_hot_linear_model"])
def test_model_beats_mean_on_test_side(spark, sf0001, query):
    rows = {r.side: r for r in getattr(modeling, query)(spark, sf0001).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"].rmse < rows["test"].baseline_rmse


def test_split_is_keyed_and_near_one_fifth(spark, sf001):
    sides = modeling.keyed_train_test_split(spark, sf001)
    per_record = sides.groupBy("RecordId").agg(F.count_distinct("side").alias("k"))
    assert per_record.filter("k > 1").count() == 0
    share = sides.agg(F.avg((F.col("side") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01
    again = modeling.keyed_train_test_split(spark, sf001).repartition(3)
    assert sides.exceptAll(again).count() == 0


def test_cross_validation_folds_are_balanced(spark, sf001):
    rows = modeling.cross_validated_rmse(spark, sf001).collect()
    sizes = [r.rows for r in rows]
    assert [r.fold for r in rows] == [0, 1, 2, 3, 4]
    assert max(sizes) - min(sizes) <= 0.02 * (sum(sizes) / len(sizes))


def test_training_and_scoring_give_a_flight_the_same_vector(spark, sf0001):
    from pyspark.ml.functions import vector_to_array

    from tarmac.operators.cleaning import one_per_record
    from tarmac.session import read_table

    flights = read_table(spark, sf0001, "flights")
    aircraft = read_table(spark, sf0001, "aircraft")
    rows = fx.training_rows(flights, aircraft)
    prep = fx.fit_preparation(rows)
    train = prep.transform(rows).select("RecordId", vector_to_array("features").alias("v"))
    scored = prep.transform(fx.prepare_rows(one_per_record(flights), aircraft)).select(
        "RecordId", vector_to_array("features").alias("v"))
    scored = scored.join(train.select("RecordId").distinct(), "RecordId", "left_semi")
    assert train.exceptAll(scored).count() == 0 and scored.exceptAll(train).count() == 0


def test_prediction_does_not_depend_on_the_batch(spark, sf0001):
    from pyspark.ml import PipelineModel
    from pyspark.ml.regression import LinearRegression

    prep, feats = modeling.feature_table(spark, sf0001)
    reg = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.1).fit(feats)
    model = PipelineModel(stages=list(prep.stages) + [reg])
    rows = fx.training_rows(modeling.read_table(spark, sf0001, "flights"),
                            modeling.read_table(spark, sf0001, "aircraft"))
    keys = ["RecordId", "TailNum", "PlaneModel", "PlaneYear", "PlaneEngineType"]
    full = model.transform(rows).select(*keys, "prediction")
    part = model.transform(rows.filter(F.col("RecordId") % 7 == 0)).select(*keys, "prediction")
    want = full.filter(F.col("RecordId") % 7 == 0)
    from collections import Counter

    def bag(df):
        return Counter((*r[:-1], round(r[-1], 9)) for r in df.collect())

    assert bag(part) == bag(want)


def test_candidate_text_is_sorted_name_value_pairs():
    from tarmac.modeling.training import all_candidates, grid

    assert len(all_candidates()) == 39
    assert [c.text for c in grid("linear")][:2] == ["elasticNetParam=0,regParam=0.01",
                                                    "elasticNetParam=0.5,regParam=0.01"]
    assert grid("linear")[-1].text == "elasticNetParam=1,regParam=1"
    assert grid("forest")[0].text == "maxBins=300,maxDepth=3,numTrees=50"
