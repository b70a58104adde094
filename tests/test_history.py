"""Merged history, drift and correlations on small made-up tables worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tarmac.plans import history, modeling
from tarmac.schemas import FEATURE_SLOTS, FLIGHT_COLUMNS, LABEL, RECORD_COLUMNS, struct_of
from tarmac.session import read_table


def _flight(number: int, **values) -> dict:
    empty = dict.fromkeys((name for name, _ in FLIGHT_COLUMNS))
    return {**empty, "Year": 2024, "FlightNum": number, "Origin": "AAA", **values}


def _table(spark, rows, ids=False):
    columns = RECORD_COLUMNS if ids else FLIGHT_COLUMNS
    data = [tuple((i + 10 if name == "RecordId" else row[name]) for name, _ in columns) for i, row in enumerate(rows)]
    return spark.createDataFrame(data, struct_of(columns))


def test_a_merged_file_adds_only_new_flights(spark):
    known = _table(spark, [_flight(1, DepDelay=0.0), _flight(2), _flight(3, TailNum="T")], ids=True)
    known = known.unionAll(known.limit(1))  # delivered twice
    new = _table(spark, [_flight(1, DepDelay=-0.0), _flight(2), _flight(2, TailNum="T"), _flight(3, TailNum="t"),
                         _flight(3, TailNum="t"), _flight(4, Cancelled=1)])
    merged = history.merge_history(known, new)
    rows = merged.orderBy("RecordId").collect()
    assert [r.RecordId for r in rows] == [10, 11, 12, 13, 14, 15]
    assert [r.source for r in rows] == ["flights"] * 3 + ["upload"] * 3
    assert {(r.FlightNum, r.TailNum) for r in rows[3:]} == {(2, "T"), (3, "t"), (4, None)}
    again = history.merge_history(merged, new.repartition(5))
    assert sorted(map(str, again.drop("source").collect())) == sorted(map(str, merged.drop("source").collect()))
    other = history.merge_history(known.repartition(4), new.repartition(3))
    assert sorted(map(str, other.collect())) == sorted(map(str, merged.collect()))


def test_many_new_flights_do_not_shuffle_the_history(spark, monkeypatch, capsys):
    known = _table(spark, [_flight(n) for n in range(9)], ids=True)
    new = _table(spark, [_flight(n) for n in range(7, 20)])
    few = history.broadcast_dimension
    monkeypatch.setattr(history, "broadcast_dimension", lambda df: few(df, max_rows=5))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        copies = history.possible_copies(known, new)
        copies.explain()
        assert sorted(r.FlightNum for r in copies.collect()) == [7, 8]
    finally:
        spark.conf.set(key, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_drift_of_one_file_by_hand(spark):
    base = spark.createDataFrame([(float(i), "a") for i in range(11)], "x double, t string")
    file = spark.createDataFrame([("f", 0.5, "a"), ("f", None, "b"), ("f", 99.0, None)], "file_name string, x double, t string")
    got = {r.feature: r for r in history.feature_drift(base, file, ["x"], ["t"]).collect()}
    # Deciles are 1 to 9: bins 0 and 9 of the base hold two and one values, see below.
    bins = {"x": ([2, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0], [1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1]), "t": ([11, 0, 0], [1, 1, 1])}
    for name, (in_base, in_file) in bins.items():
        k = len(in_base)
        want = 0.0
        for b, f in zip(in_base, in_file):
            p, q = (f + 0.5) / (3 + 0.5 * k), (b + 0.5) / (11 + 0.5 * k)
            want += (p - q) * math.log(p / q)
        assert got[name].psi == pytest.approx(want, rel=1e-12)
        assert (got[name].rows, got[name].missing) == (3, 1)


def test_ranks_and_correlations(spark):
    rows = [(1.0, 5.0, 2.0), (2.0, 5.0, 2.0), (2.0, 1.0, 2.0), (9.0, -3.0, 2.0)]
    frame = spark.createDataFrame(rows, "a double, b double, c double")
    ranked = history.with_ranks(frame, ["a", "b", "c"])
    assert sorted(map(tuple, ranked.select("a", "b", "c").collect())) == [
        (1.0, 3.5, 2.5), (2.5, 2.0, 2.5), (2.5, 3.5, 2.5), (4.0, 1.0, 2.5)]
    found = history.correlations(frame, ["a", "b", "c"])
    assert found[0][1] == pytest.approx(np.corrcoef([1, 2, 2, 9], [5, 5, 1, -3])[0, 1]) and math.isnan(found[0][2])


def test_feature_correlation_equals_numpy(spark, sf0001):
    got = {(r.feature_a, r.feature_b): r for r in history.feature_correlation(spark, sf0001).collect()}
    names = [*FEATURE_SLOTS, LABEL]
    assert list(got) == [(a, b) for i, a in enumerate(names) for b in names[i + 1:]] and len(got) == 105
    table = modeling.training_feature_build(spark, sf0001).select(*names).toPandas()
    for kind in ("pearson", "spearman"):
        want = (table if kind == "pearson" else table.rank()).corr()
        for (a, b), row in got.items():
            found = getattr(row, kind)
            assert (found is None and np.isnan(want[a][b])) or found == pytest.approx(want[a][b], abs=1e-9)
