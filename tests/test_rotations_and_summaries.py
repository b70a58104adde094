"""Delay chains, records by date and stored summaries; small tables are made up and worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.modeling import features as fx
from tarmac.operators.joins import aircraft_on_date
from tarmac.operators.numbering import number_rows
from tarmac.plans import modeling, rotations, summaries
from tarmac.schemas import CATEGORY_COLUMNS, LABEL, SCALED_INPUTS
from tarmac.session import read_table
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", list(rotations.REFERENCE_SQL))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rotation_queries_equal_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_matches(getattr(rotations, name)(spark, folder), folder, rotations.REFERENCE_SQL[name])


def test_a_chain_ends_where_the_aircraft_is_on_time_or_elsewhere(spark):
    start = dt.datetime(2024, 3, 30, 22, 0)

    def leg(number, aircraft, hour, origin, dest, late):
        leaves, lands = start + dt.timedelta(hours=hour), start + dt.timedelta(hours=hour + 1)
        delay = dt.timedelta(minutes=late)
        return number, aircraft, origin, dest, leaves, lands, leaves + delay, lands + delay

    rows = [leg(1, 7, 0, "A", "B", 40), leg(2, 7, 2, "B", "C", 20), leg(3, 7, 4, "C", "D", 15),  # one chain over midnight
            leg(4, 7, 6, "D", "A", 14), leg(5, 7, 8, "A", "B", 30),  # on time, then a new one
            leg(6, 7, 10, "X", "B", 50),  # late as well, but from elsewhere
            leg(7, 8, 12, "B", "A", 60)]
    frame = spark.createDataFrame(rows + rows[:2], (
        "LegId long, AircraftId long, Origin string, Dest string, SchedDepartureUtc timestamp_ntz, "
        "SchedArrivalUtc timestamp_ntz, DepartureUtc timestamp_ntz, ArrivalUtc timestamp_ntz"))
    chains = sorted(map(tuple, rotations.delay_chains(frame).collect()))
    assert chains == [("A", 30.0, 1, 30.0), ("A", 40.0, 3, 75.0), ("B", 60.0, 1, 60.0), ("X", 50.0, 1, 50.0)]


def test_the_record_of_the_day_is_found(spark):
    day = dt.date
    flights = spark.createDataFrame([(1, "T", day(2024, 5, 1)), (2, "T", day(2024, 5, 2)), (3, "T", day(1990, 1, 1)),
                                     (4, None, day(2024, 5, 1)), (5, "U", day(2024, 5, 1))],
                                    "RecordId long, TailNum string, flight_date date")
    records = [("T", "05/02/2024", "2001", "B"), ("T", "05/02/2024", "2001", "A"), ("T", "01/01/2000", "1999", "old"),
               ("T", "13/45/2000", "1980", "undated"), ("T", "05/03/2024", None, "incomplete"), ("U", "06/01/2024", "2024", "later")]
    aircraft = spark.createDataFrame([(*r, "jet") for r in records + records[:2]],
                                     "TailNum string, IssueDate string, PlaneYear string, PlaneModel string, PlaneEngineType string")
    got = {r.RecordId: (r.issue_date, r.PlaneModel) for r in aircraft_on_date(flights, aircraft).collect()}
    assert got == {1: (day(2000, 1, 1), "old"), 2: (day(2024, 5, 2), "A"), 3: (None, "undated"), 4: (None, None), 5: (None, None)}


def test_quartiles_of_periods_are_close_and_real(spark, sf001):
    flights = read_table(spark, sf001, "flights").dropDuplicates(["RecordId"]).where(
        f"Cancelled = 0 AND Diverted = 0 AND {LABEL} IS NOT NULL").select("Month", LABEL).toPandas()
    rows = summaries.period_delay_quartiles(spark, sf001).collect()
    months = sorted(flights.Month.unique())
    assert len(rows) == len(months) * (len(months) + 1) // 2
    for row in rows:
        values = np.sort(flights[flights.Month.between(row.first_month.month, row.last_month.month)][LABEL].to_numpy())
        assert row.n == len(values)
        for share, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            assert low <= high and low - 0.01 * row.n - 1 <= share * row.n <= high + 0.01 * row.n + 1


def test_the_last_month_equals_a_full_fit(spark, sf0001):
    rows = summaries.monthly_preparation_update(spark, sf0001)
    last = rows.where("Month = 12").collect()
    codes = {(r.column_name, r.label): (r.rows, r.value) for r in last if r.column_name in CATEGORY_COLUMNS}
    whole = modeling.training_input(spark, sf0001)
    want = {(r.column_name, r.label): (r.frequency, r["index"]) for r in modeling.frequency_codes(whole, CATEGORY_COLUMNS).collect()}
    assert codes == want
    prep = fx.fit_preparation(whole)
    found = {r.column_name: r.value for r in last if r.column_name in SCALED_INPUTS}
    assert found == pytest.approx(fx.scale_deviations(prep), rel=1e-9)
    assert rows.where("label = '' and Month = 3").agg(F.max("rows")).first()[0] == whole.where("Month <= 3").count()


def test_rows_are_numbered_without_gaps_and_shuffled_by_seed(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 AS other")
    orders = [[r.id for r in number_rows(rows.repartition(parts), ["id"], "n", 5, seed).orderBy("n").collect()]
              for parts, seed in ((3, 0), (7, 0), (3, 1))]
    assert orders[0] == orders[1] != orders[2] and sorted(orders[2]) == list(range(1000))
    assert number_rows(rows, ["id"], "n", 5).agg(F.min("n"), F.max("n")).first()[:] == (5, 1004)


def test_only_features_that_tell_something_matter(spark, sf0001):
    _, features = modeling.feature_table(spark, sf0001)
    from pyspark.ml.regression import DecisionTreeRegressor

    model = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=1, maxBins=400).fit(features)
    (used,) = np.flatnonzero(model.featureImportances.toArray())
    errors = modeling.shuffled_errors(model, features)
    assert len(errors) == 15
    for slot, name in enumerate(modeling.FEATURE_SLOTS):
        assert (errors[name] > errors[""] + 1) if slot == used else errors[name] == pytest.approx(errors[""], rel=1e-9)
