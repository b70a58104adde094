"""Hand-sized cases for clocks, features, metrics, statistics and cleaning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions import calendar as cal
from tarmac.functions import clock
from tarmac.functions import metrics as m
from tarmac.functions.distributions import chi2_sf
from tarmac.operators import cleaning, stats
from tarmac.operators.joins import enrich_aircraft, encode_by_dictionary


def test_clock_formulas(spark):
    rows = [(5,), (59,), (100,), (930,), (2359,), (2400,)]
    df = spark.createDataFrame(rows, "t int")
    got = df.select("t", *[clock.minutes_since_midnight("t", f).alias(f)
                           for f in clock.MINUTE_FORMULAS],
                    clock.hhmm_to_clock("t").alias("text")).orderBy("t").collect()
    want = [
        (5, 5, 8, 5, 5.05, "00:05:00"),
        (59, 59, 94, 59, 59.59, "00:59:00"),
        (100, 60, 60, 1, 1.0, "01:00:00"),
        (930, 570, 588, 39, 39.3, "09:30:00"),
        (2359, 1439, 1474, 82, 82.59, "23:59:00"),
        (2400, 0, 1440, 24, 24.0, "00:00:00"),
    ]
    for g, w in zip(got, want):
        assert tuple(g)[:4] == w[:4]
        assert g[4] == pytest.approx(w[4])
        assert g[5] == w[5]


def test_clock_minute_has_no_carry_and_parses_back(spark):
    row = spark.createDataFrame([(1260, None)], "t int, n int").select(
        clock.hhmm_to_clock("t").alias("a"), clock.hhmm_to_clock("n").alias("b"),
        clock.clock_text(clock.parse_clock(clock.hhmm_to_clock("t"))).alias("c"),
        clock.seconds_since_midnight(clock.parse_clock(F.lit("01:02:03"))).alias("s")).first()
    assert row.a == "12:00:00" and row.b is None and row.c == "12:00:00" and row.s == 3723


def test_wrapped_delay_and_duration(spark):
    row = spark.createDataFrame([(2350, 10, 2300, 130)], "s int, a int, d int, r int").select(
        clock.departure_delay("a", "s").alias("delay"),
        clock.departure_delay("a", "s", wrap=False).alias("raw_delay"),
        clock.flight_duration("d", "r").alias("dur"),
        clock.flight_duration("d", "r", wrap=False).alias("raw_dur")).first()
    assert (row.delay, row.raw_delay, row.dur, row.raw_dur) == (20.0, -1420.0, 150.0, -1290.0)


def test_day_parts_and_hauls(spark):
    clocks = spark.createDataFrame([(c,) for c in (0, 1159, 1200, 1759, 1800, 2059, 2100)], "t int")
    parts = [r[0] for r in clocks.select(cal.day_part("t")).collect()]
    assert parts == ["morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"]
    flags = clocks.select(*[c.alias(n) for n, c in cal.day_part_flags("t").items()]).collect()
    assert all(sum(r) == 1 for r in flags)
    durations = spark.createDataFrame([(d,) for d in (179.0, 180.0, 360.0, 361.0)], "d double")
    assert [r[0] for r in durations.select(cal.haul("d")).collect()] == \
        ["short", "medium", "medium", "long"]


def test_season_weekend_route_speed(spark):
    df = spark.createDataFrame([(12, 6, "A", "B", 100.0, 0.0), (None, None, None, "B", None, 10.0)],
                               "m int, d int, o string, t string, dist double, dur double")
    r1, r2 = df.select(cal.season("m"), cal.is_weekend("d"), cal.route_key("o", "t"),
                       cal.flight_speed("dist", "dur")).collect()
    assert tuple(r1) == ("Winter", 1, "A - B", None)
    assert tuple(r2) == (None, None, None, None)


@pytest.mark.parametrize("floor,want", [
    (None, (3.968627, 0.874, 3.75, 31.666667, -1.666667)),
    (0.0, (5.873670, 0.724, 5.0, 48.333333, -18.333333)),
])
def test_metrics(spark, floor, want):
    df = spark.createDataFrame(list(zip([10.0, -10.0, 0.0, 20.0], [12.0, -5.0, 3.0, 15.0])),
                               "y double, p double")
    if floor is not None:
        df = df.withColumn("p", m.clamp_prediction("p", floor))
    row = df.agg(m.rmse("y", "p"), m.r2("y", "p"), m.mae("y", "p"), m.mape("y", "p"),
                 m.mape("y", "p", signed=True)).first()
    for g, w in zip(row, want):
        assert g == pytest.approx(w, abs=1e-6)


def test_r2_of_constant_label_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    assert df.agg(m.r2("y", "p")).first()[0] is None


def test_label_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (-121.0, -120.0, 0.0, 300.0, 301.0, None)],
                               "ArrDelay double")
    open_ = sorted(r[0] for r in cleaning.trim_outliers(df).collect())
    closed = sorted(r[0] for r in cleaning.trim_outliers(df, inclusive=True).collect())
    assert open_ == [0.0] and closed == [-120.0, 0.0, 300.0]


def test_kruskal_wallis_hand_cases(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 3, 5, 7, 9)]
                               + [("b", float(v)) for v in (2, 4, 6, 8, 10)], "g string, x double")
    row = stats.kruskal_wallis(df, "g", "x").first()
    assert row.groups == 2 and row.n == 10
    assert row.h_statistic == pytest.approx(0.272727, abs=1e-6)
    assert row.p_value == pytest.approx(0.601508, abs=1e-6)
    ties = spark.createDataFrame([("a", 1.0)] * 3 + [("b", 2.0)] * 3 + [("c", 2.0)] * 2,
                                 "g string, x double")
    row = stats.kruskal_wallis(ties, "g", "x").first()
    assert row.h_statistic == pytest.approx(7.0, abs=1e-9)
    assert row.p_value == pytest.approx(0.030197, abs=1e-6)


def test_mid_ranks_span_buckets(spark):
    # Enough distinct values that the ranks cross many buckets.
    values = [(float(v % 997), ) for v in range(5000)]
    counts = spark.createDataFrame(values, "x double").groupBy("x").agg(F.count("*").alias("t"))
    got = {r.x: r.mid_rank for r in stats.mid_ranks(counts, "x").collect()}
    running = 0
    for v in sorted(got):
        t = sum(1 for (w,) in values if w == v)
        assert got[v] == pytest.approx(running + (t + 1) / 2)
        running += t


def test_chi2_tail_matches_closed_forms():
    assert chi2_sf(2.0, 2.0) == pytest.approx(math.exp(-1.0), rel=1e-12)
    assert chi2_sf(0.0, 3.0) == 1.0
    assert chi2_sf(400.0, 11.0) < 1e-70


def test_density_matches_direct_sum(spark):
    xs = [0.0, 1.0, 1.0, 2.0, 5.0, 8.0, 8.0, 9.0]
    df = spark.createDataFrame([(v,) for v in xs], "x double")
    rows = stats.density_curve(df, "x", points=100).orderBy("point").collect()
    assert len(rows) == 100 and rows[0].x == 0.0 and rows[-1].x == 9.0
    n = len(xs)
    mean = sum(xs) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in xs) / (n - 1))
    h = s * n ** -0.2
    for r in rows:
        want = sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want, rel=1e-9)


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 8, 100)],
                               "k string, x double")
    row = stats.box_stats(df, ["k"], "x").first()
    assert (row.q1, row.median, row.q3) == (3.0, 5.0, 7.0)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1.0, 8.0, 1)
    approx = stats.box_stats(df, ["k"], "x", approx=True).first()
    assert approx.outliers == 1


def test_aircraft_join_drops_unknown_and_incomplete(spark):
    flights = spark.createDataFrame([(1, "N1"), (2, "N2"), (3, "N9")], "RecordId int, TailNum string")
    aircraft = spark.createDataFrame([("N1", "M1", "2000"), ("N2", None, "2001")],
                                     "TailNum string, PlaneModel string, PlaneYear string")
    assert [r.RecordId for r in enrich_aircraft(flights, aircraft).collect()] == [1]
    kept = enrich_aircraft(flights, aircraft, how="left", complete_only=False)
    assert kept.count() == 3


def test_dictionary_encoding_gives_unseen_code_n(spark):
    dicts = spark.createDataFrame([("Origin", "X", 0), ("Origin", "Y", 1)],
                                  "column_name string, label string, index int")
    df = spark.createDataFrame([("X",), ("Q",), (None,)], "Origin string")
    got = sorted((r.Origin or "", r.OriginIndex)
                 for r in encode_by_dictionary(df, dicts, ["Origin"]).collect())
    assert got == [("", 2), ("Q", 2), ("X", 0)]
    assert encode_by_dictionary(df, dicts, ["Origin"], unseen="drop").count() == 1


def test_route_fill(spark):
    df = spark.createDataFrame([
        ("A", "B", 10.0), ("A", "B", None), ("B", "C", 7.0), ("C", "B", None), ("D", "E", None),
    ], "Origin string, Dest string, Distance double")
    got = sorted((r.Origin, r.Dest, r.Distance, r.filled_from)
                 for r in cleaning.impute_by_route(df).collect())
    assert got == [("A", "B", 10.0, "own"), ("A", "B", 10.0, "route"), ("B", "C", 7.0, "own"),
                   ("C", "B", 7.0, "reverse"), ("D", "E", None, None)]
    gone = cleaning.route_exclude(df, cleaning.unrecoverable_routes(df))
    assert sorted(r.Origin for r in gone.collect()) == ["A", "A", "B", "C"]


def test_downcast_overflow_is_null(spark):
    df = spark.createDataFrame([(40000, 1e39, 5)], "DepTime int, ArrDelay double, Month int")
    row = cleaning.downcast_columns(df, {"DepTime": "smallint", "ArrDelay": "float",
                                         "Month": "smallint"}).first()
    assert row.DepTime is None and row.ArrDelay is None and row.Month == 5


def test_dictionary_round_trip(spark, tmp_path):
    from tarmac.sources.dictionaries import read_dictionary, write_dictionary

    # Labels with spaces and brackets, made up for the test.
    codes = spark.createDataFrame([("AB 12 (LR)", 1), ("C", 0)], "label string, index int")
    write_dictionary(codes, str(tmp_path / "d"))
    back = sorted(tuple(r) for r in read_dictionary(spark, str(tmp_path / "d"), "PlaneModel").collect())
    assert back == [("AB 12 (LR)", 1), ("C", 0)]


def test_degenerate_inputs_give_nulls_not_errors(spark):
    one = spark.createDataFrame([("g", 5.0)], "k string, x double")
    dens = stats.density_curve(one, "x", points=3).collect()
    assert len(dens) == 3 and all(r.density is None for r in dens)
    same = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "g string, x double")
    row = stats.kruskal_wallis(same, "g", "x").first()
    assert row.h_statistic is None and row.p_value is None
    single = spark.createDataFrame([("a", 1.0)], "g string, x double")
    assert stats.kruskal_wallis(single, "g", "x").first().h_statistic is None


def test_records_are_shuffled_before_repeats_are_dropped(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "RecordId long, note string")
    kept = cleaning.one_per_record(rows)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]
    assert sorted(row.note for row in kept.collect()) == ["a", "b", "c"]
