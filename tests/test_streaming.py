"""Streaming jobs give the batch results, across restarts and late headers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tarmac.modeling import features as fx
from tarmac.schemas import FLIGHT_COLUMN_NAMES, LABEL
from tarmac.session import read_table
from tarmac.streaming.daily import run_daily_origin_delays

_COUNTER = [0]


def _arrive(df, folder):
    """Drop ``df`` into ``folder`` as the next arriving Parquet file."""
    _COUNTER[0] += 1
    part = f"{folder}/_parts/{_COUNTER[0]:06d}"
    df.coalesce(1).write.parquet(part)
    (name,) = [p for p in os.listdir(part) if p.endswith(".parquet")]
    target = f"{folder}/arrivals/{_COUNTER[0]:06d}.parquet"
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.link(f"{part}/{name}", target)
    stamp = time.time() - 1000 + _COUNTER[0]
    os.utime(target, (stamp, stamp))


def _line(values: dict) -> str:
    return ",".join(str(values.get(c, "NA")) for c in FLIGHT_COLUMN_NAMES)


def test_daily_origin_stream_matches_batch_after_restart(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tarmac-daily-")
    flights = read_table(spark, sf0001, "flights")
    chunked = flights.withColumn("_c", F.pmod(F.col("RecordId"), F.lit(4)))
    for c in (0, 1):
        _arrive(chunked.filter(F.col("_c") == c).drop("_c"), folder)
    run_daily_origin_delays(spark, f"{folder}/arrivals", f"{folder}/out")
    for c in (2, 3, 1):
        _arrive(chunked.filter(F.col("_c") == c).drop("_c"), folder)
    got = run_daily_origin_delays(spark, f"{folder}/arrivals", f"{folder}/out")
    from tarmac.functions.calendar import flight_date

    one = flights.dropDuplicates(["RecordId"]).withColumn("flight_date", flight_date())
    done = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
    want = one.groupBy("flight_date", "Origin").agg(
        F.count(F.lit(1)).alias("flights"), F.count(F.when(done, 1)).alias("completed"),
        F.avg(F.when(done, F.col(LABEL))).alias("mean_delay"))
    assert got.count() == want.count()
    diff = got.join(want, ["flight_date", "Origin"], "full_outer").filter(
        (got.flights != want.flights) | (got.completed != want.completed)
        | (F.abs(F.coalesce(got.mean_delay, F.lit(0.0)) - F.coalesce(want.mean_delay, F.lit(0.0)))
           > 1e-9))
    assert diff.count() == 0


@pytest.fixture(scope="module")
def quick_model(spark, sf0001):
    """A linear pipeline with the fitted preparation, for scoring tests."""
    rows = fx.training_rows(read_table(spark, sf0001, "flights"),
                            read_table(spark, sf0001, "aircraft"))
    prep = fx.fit_preparation(rows)
    reg = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.1)
    fitted = Pipeline(stages=[reg]).fit(prep.transform(rows)).stages[0]
    return PipelineModel(stages=list(prep.stages) + [fitted])
