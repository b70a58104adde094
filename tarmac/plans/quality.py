"""Data-quality queries over the flight and aircraft tables.

Profiles of missing values, repeated records, clock formulas, route
distances and aircraft records, plus the narrow storage form and the row
funnel of training preparation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import clock
from tarmac.functions.calendar import flight_date
from tarmac.operators import cleaning, profiling
from tarmac.operators.cleaning import is_missing, one_per_record
from tarmac.operators.joins import aircraft_on_date, broadcast_dimension, complete_aircraft
from tarmac.schemas import JUNK_TAILS, LABEL, LABEL_HIGH, LABEL_LOW
from tarmac.session import read_table, run_dir


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def first_rows_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` records with the smallest RecordId (a top-k report; repeats once)."""
    cols = ["RecordId", "Month", "DayofMonth", "UniqueCarrier", "Origin", "Dest", LABEL]
    return one_per_record(_flights(spark, tables_dir).select(*cols)).orderBy("RecordId").limit(n)


def clock_formula_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes since midnight of each departure clock value under the four formulas."""
    clocks = _flights(spark, tables_dir).select(
        F.explode(F.array_distinct(F.array("DepTime", "CRSDepTime"))).alias("hhmm"))
    counts = clocks.filter(F.col("hhmm").isNotNull()).groupBy("hhmm").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "hhmm",
        *[clock.minutes_since_midnight("hhmm", f).alias(f) for f in clock.MINUTE_FORMULAS],
        "rows")


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of missing values in every flight column, one pass."""
    return profiling.missing_profile(_flights(spark, tables_dir))


def missing_distance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows with no Distance."""
    return cleaning.rows_missing(_flights(spark, tables_dir), "Distance").select(
        "RecordId", "Origin", "Dest", "Month", "DayofMonth")


def routes_missing_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed routes with at least one flight lacking Distance, with row counts."""
    flights = _flights(spark, tables_dir)
    miss = is_missing(flights, "Distance")
    return (flights.groupBy("Origin", "Dest")
            .agg(F.count(F.when(miss, 1)).alias("missing_rows"),
                 F.count(F.when(~miss, 1)).alias("known_rows"))
            .filter(F.col("missing_rows") > 0))


def busiest_route(flights: DataFrame) -> DataFrame:
    """One row ``(Origin, Dest)``: the busiest origin and its busiest destination.

    Ties go to the smallest code.  Both steps are aggregates followed by a
    top-1, so only two small tables are ever ordered.
    """
    top_origin = (flights.groupBy("Origin").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.desc("n"), "Origin").limit(1).select("Origin"))
    from_origin = flights.join(top_origin, "Origin")
    return (from_origin.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "Dest").limit(1).select("Origin", "Dest"))


def route_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of the busiest directed route (busiest origin to its busiest destination)."""
    flights = _flights(spark, tables_dir)
    route = busiest_route(flights)
    return flights.join(F.broadcast(route), ["Origin", "Dest"]).select(
        "RecordId", "Origin", "Dest", "Month", "DayofMonth", "UniqueCarrier", "DepDelay", LABEL)


def route_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights not on a route whose distance no flight in either direction knows."""
    flights = _flights(spark, tables_dir)
    kept = cleaning.route_exclude(flights, cleaning.unrecoverable_routes(flights))
    return kept.select("RecordId", "Origin", "Dest", "Distance")


def route_distance_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance filled from the route, then from the reverse route, with its source."""
    filled = cleaning.impute_by_route(_flights(spark, tables_dir))
    return filled.select("RecordId", "Origin", "Dest", "Distance", "filled_from")


def empty_column_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of flights with no value at all; writes flights without them."""
    flights = _flights(spark, tables_dir)
    kept, empty = profiling.drop_empty_columns(flights)
    kept.write.parquet(run_dir(spark, "flights_without_empty_columns"))
    return spark.createDataFrame([(c,) for c in empty], "column_name string")


def narrow_type_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and clock columns as 16-bit integers, delays and distance as floats."""
    narrow = cleaning.downcast_columns(_flights(spark, tables_dir))
    return narrow.select("RecordId", *cleaning.NARROW_TYPES)


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once, and whether the copies agree."""
    return profiling.duplicate_records(_flights(spark, tables_dir))


def aircraft_dimension_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tail number: incomplete, repeated or conflicting records and build years."""
    return profiling.aircraft_check(read_table(spark, tables_dir, "aircraft"))


def departure_delay_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported departure delay against the one implied by the two clocks."""
    rows = one_per_record(cleaning.require_not_null(
        _flights(spark, tables_dir), ["DepTime", "CRSDepTime", "DepDelay"]))
    implied = clock.wrap_minutes(clock.clock_minutes("DepTime") - clock.clock_minutes("CRSDepTime"),
                                 -720).cast("int")
    out = rows.select("RecordId", "DepDelay", implied.alias("implied"))
    out = out.withColumn("diff", (F.col("DepDelay") - F.col("implied")).cast("double"))
    return out.withColumn("consistent", F.pmod(F.col("diff"), F.lit(1440.0)) == 0)


def tail_status(aircraft: DataFrame) -> DataFrame:
    """One row per tail: whether any of its records is complete."""
    cols = aircraft.columns
    complete = None
    for c in cols:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return aircraft.groupBy("TailNum").agg(
        F.max(complete.cast("int")).alias("_has_complete"))


def aircraft_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: flights matching a complete aircraft, only incomplete ones, none, or no tail."""
    flights = one_per_record(_flights(spark, tables_dir)).select("RecordId", "UniqueCarrier",
                                                                 "TailNum")
    status = broadcast_dimension(tail_status(read_table(spark, tables_dir, "aircraft")))
    joined = flights.join(status, "TailNum", "left")
    no_tail = F.col("TailNum").isNull() | F.col("TailNum").isin(*JUNK_TAILS)
    has = F.col("_has_complete")
    return joined.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(~no_tail & (has == 1), 1)).alias("matched"),
        F.count(F.when(~no_tail & (has == 0), 1)).alias("incomplete_only"),
        F.count(F.when(~no_tail & has.isNull(), 1)).alias("unknown"),
        F.count(F.when(no_tail, 1)).alias("no_tail"))


def aircraft_record_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one aircraft record that was valid on the date of every flight."""
    flights = one_per_record(_flights(spark, tables_dir).select("RecordId", "TailNum", flight_date().alias("flight_date")))
    return aircraft_on_date(flights, read_table(spark, tables_dir, "aircraft")).select(
        "RecordId", "TailNum", "issue_date", "PlaneYear", "PlaneModel", "PlaneEngineType")


def training_row_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each preparation step of training, in order."""
    flights = _flights(spark, tables_dir)
    dim = broadcast_dimension(complete_aircraft(read_table(spark, tables_dir, "aircraft")))
    joined = flights.select("TailNum", "Cancelled", "Diverted", LABEL).join(
        dim.select("TailNum"), "TailNum")
    done = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
    in_range = (F.col(LABEL) > LABEL_LOW) & (F.col(LABEL) < LABEL_HIGH)
    first = flights.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(1).alias("step"), F.lit("input").alias("name"), F.col("rows").alias("rows_after"))
    rest = joined.agg(F.count(F.lit(1)).alias("a"), F.count(F.when(done, 1)).alias("b"),
                      F.count(F.when(done & in_range, 1)).alias("c")).selectExpr(
        "stack(3, 2, 'aircraft_join', a, 3, 'completed', b, 4, 'label_range', c)"
        " as (step, name, rows_after)")
    steps = first.unionByName(rest)
    # Four rows: ordering them in one partition is trivial.
    w = Window.orderBy("step")
    return steps.select(
        F.col("step").cast("int").alias("step"), "name",
        F.col("rows_after").cast("bigint").alias("rows_after"),
        F.coalesce(F.lag("rows_after").over(w) - F.col("rows_after"), F.lit(0))
        .cast("bigint").alias("removed"))


# ------------------------------------------------------------- aircraft

def plane_year(col: str = "PlaneYear") -> F.Column:
    """Build year from text: all digits (after trimming) and above 0, else null."""
    y = F.trim(F.col(col))
    return F.when(y.rlike("^[0-9]+$") & (y.try_cast("int") > 0), y.try_cast("int"))


def aircraft_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration rows joined to complete aircraft records on exact tail number."""
    from tarmac.plans.exploration import exploration_rows

    dim = broadcast_dimension(complete_aircraft(read_table(spark, tables_dir, "aircraft")))
    return exploration_rows(spark, tables_dir).join(dim, "TailNum")


def aircraft_age_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay by aircraft age at the time of flight."""
    rows = aircraft_rows(spark, tables_dir).withColumn("_built", plane_year())
    rows = rows.filter(F.col("_built").isNotNull()).withColumn(
        "age", (F.col("Year") - F.col("_built")).cast("int"))
    return rows.groupBy("age").agg(F.count(F.lit(1)).alias("flights"),
                                   F.avg(LABEL).alias("mean_delay"))


def aircraft_model_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay by aircraft model and engine type."""
    return aircraft_rows(spark, tables_dir).groupBy("PlaneModel", "PlaneEngineType").agg(
        F.count(F.lit(1)).alias("flights"), F.count_distinct("TailNum").alias("tails"),
        F.avg(LABEL).alias("mean_delay"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over tables registered under their names.

def _flight_column_names() -> list[str]:
    from tarmac.schemas import RECORD_COLUMNS

    return [n for n, _ in RECORD_COLUMNS]


def _missing_test(name: str) -> str:
    from tarmac.schemas import RECORD_COLUMNS

    kind = dict(RECORD_COLUMNS)[name]
    return f"{name} IS NULL OR isnan({name})" if kind == "double" else f"{name} IS NULL"


FIRST_ROWS_PREVIEW_SQL = """
SELECT DISTINCT ON (RecordId) RecordId, Month, DayofMonth, UniqueCarrier, Origin, Dest, ArrDelay
FROM flights ORDER BY RecordId LIMIT 5
"""

CLOCK_FORMULA_COMPARISON_SQL = """
WITH c AS (
  SELECT DepTime AS hhmm FROM flights WHERE DepTime IS NOT NULL
  UNION ALL
  SELECT CRSDepTime FROM flights
  WHERE CRSDepTime IS NOT NULL AND (DepTime IS NULL OR DepTime <> CRSDepTime)
)
SELECT hhmm,
  CAST((60 * floor(hhmm / 100) + hhmm % 100) % 1440 AS INT) AS exact,
  CAST(floor(60 * hhmm / 100) + hhmm % 100 AS INT) AS scaled_hhmm,
  CAST(floor(hhmm / 100) + hhmm % 100 AS INT) AS hour_plus_minute,
  hhmm / 100 + hhmm % 100 AS fractional_hour_plus_minute,
  count(*) AS rows
FROM c GROUP BY hhmm
"""

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, 100.0 * count(*) FILTER (WHERE {_missing_test(n)}) / count(*)"
    f" AS missing_pct FROM flights" for n in _flight_column_names())

MISSING_DISTANCE_ROWS_SQL = """
SELECT RecordId, Origin, Dest, Month, DayofMonth FROM flights
WHERE Distance IS NULL OR isnan(Distance)
"""

ROUTES_MISSING_DISTANCE_SQL = """
SELECT Origin, Dest,
       count(*) FILTER (WHERE Distance IS NULL OR isnan(Distance)) AS missing_rows,
       count(*) FILTER (WHERE NOT (Distance IS NULL OR isnan(Distance))) AS known_rows
FROM flights GROUP BY ALL HAVING missing_rows > 0
"""

ROUTE_FLIGHTS_SQL = """
WITH a AS (SELECT Origin FROM flights GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1),
b AS (SELECT f.Origin, f.Dest FROM flights f JOIN a USING (Origin)
      GROUP BY ALL ORDER BY count(*) DESC, f.Dest LIMIT 1)
SELECT RecordId, f.Origin, f.Dest, Month, DayofMonth, UniqueCarrier, DepDelay, ArrDelay
FROM flights f JOIN b ON f.Origin = b.Origin AND f.Dest = b.Dest
"""

ROUTE_EXCLUSION_SQL = """
WITH known AS (SELECT DISTINCT Origin, Dest FROM flights
               WHERE Distance IS NOT NULL AND NOT isnan(Distance))
SELECT RecordId, Origin, Dest, Distance FROM flights f
WHERE EXISTS (SELECT 1 FROM known k WHERE k.Origin = f.Origin AND k.Dest = f.Dest)
   OR EXISTS (SELECT 1 FROM known k WHERE k.Origin = f.Dest AND k.Dest = f.Origin)
"""

ROUTE_DISTANCE_FILL_SQL = """
WITH rm AS (SELECT Origin, Dest, min(Distance) AS d FROM flights
            WHERE Distance IS NOT NULL AND NOT isnan(Distance) GROUP BY ALL)
SELECT f.RecordId, f.Origin, f.Dest,
       coalesce(CASE WHEN NOT isnan(f.Distance) THEN f.Distance END, a.d, b.d) AS Distance,
       CASE WHEN f.Distance IS NOT NULL AND NOT isnan(f.Distance) THEN 'own'
            WHEN a.d IS NOT NULL THEN 'route' WHEN b.d IS NOT NULL THEN 'reverse' END AS filled_from
FROM flights f LEFT JOIN rm a ON a.Origin = f.Origin AND a.Dest = f.Dest
               LEFT JOIN rm b ON b.Origin = f.Dest AND b.Dest = f.Origin
"""

EMPTY_COLUMN_DROP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name FROM flights HAVING count(*) FILTER (WHERE NOT ({_missing_test(n)})) = 0"
    for n in _flight_column_names())

NARROW_TYPE_CAST_SQL = """
SELECT RecordId,
  CASE WHEN Month BETWEEN -32768 AND 32767 THEN CAST(Month AS SMALLINT) END AS Month,
  CASE WHEN DayofMonth BETWEEN -32768 AND 32767 THEN CAST(DayofMonth AS SMALLINT) END AS DayofMonth,
  CASE WHEN DayOfWeek BETWEEN -32768 AND 32767 THEN CAST(DayOfWeek AS SMALLINT) END AS DayOfWeek,
  CASE WHEN DepTime BETWEEN -32768 AND 32767 THEN CAST(DepTime AS SMALLINT) END AS DepTime,
  CASE WHEN CRSDepTime BETWEEN -32768 AND 32767 THEN CAST(CRSDepTime AS SMALLINT) END AS CRSDepTime,
  CAST(DepDelay AS FLOAT) AS DepDelay, CAST(ArrDelay AS FLOAT) AS ArrDelay,
  CAST(Distance AS FLOAT) AS Distance
FROM flights
"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT RecordId, count(*) AS copies, count(DISTINCT f) = 1 AS identical
FROM flights f GROUP BY RecordId HAVING count(*) > 1
"""

AIRCRAFT_DIMENSION_CHECK_SQL = """
SELECT TailNum, count(*) AS records,
  count(*) FILTER (WHERE TailNum IS NOT NULL AND AircraftType IS NOT NULL AND Manufacturer IS NOT NULL
    AND IssueDate IS NOT NULL AND PlaneModel IS NOT NULL AND Status IS NOT NULL
    AND PlaneEngineType IS NOT NULL AND PlaneYear IS NOT NULL) AS complete_records,
  count(DISTINCT a) AS distinct_records,
  count(DISTINCT a) > 1 AS conflicting,
  coalesce(bool_or(regexp_full_match(trim(PlaneYear), '[0-9]+')
                   AND TRY_CAST(trim(PlaneYear) AS BIGINT) > 0), false) AS year_parses,
  count(*) FILTER (WHERE TailNum IS NOT NULL AND AircraftType IS NOT NULL AND Manufacturer IS NOT NULL
    AND IssueDate IS NOT NULL AND PlaneModel IS NOT NULL AND Status IS NOT NULL
    AND PlaneEngineType IS NOT NULL AND PlaneYear IS NOT NULL) >= 1
  AND coalesce(bool_or(regexp_full_match(trim(PlaneYear), '[0-9]+')
                       AND TRY_CAST(trim(PlaneYear) AS BIGINT) > 0), false) AS usable
FROM aircraft a GROUP BY TailNum
"""

DEPARTURE_DELAY_CONSISTENCY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (RecordId) RecordId, DepTime, CRSDepTime, DepDelay FROM flights
  WHERE DepTime IS NOT NULL AND CRSDepTime IS NOT NULL AND DepDelay IS NOT NULL
), m AS (
  SELECT RecordId, DepDelay,
    CAST(((60 * (CAST(floor(DepTime / 100) AS INT) % 24) + (DepTime % 100) % 60
          - 60 * (CAST(floor(CRSDepTime / 100) AS INT) % 24) - (CRSDepTime % 100) % 60
          + 720) % 1440 + 1440) % 1440 - 720 AS INT) AS implied
  FROM r
)
SELECT RecordId, DepDelay, implied, DepDelay - implied AS diff,
       ((DepDelay - implied) % 1440 + 1440) % 1440 = 0 AS consistent
FROM m
"""

_SQL_COMPLETE_AIRCRAFT = """
ca AS (
  SELECT * FROM aircraft
  WHERE TailNum IS NOT NULL AND AircraftType IS NOT NULL AND Manufacturer IS NOT NULL
    AND IssueDate IS NOT NULL AND PlaneModel IS NOT NULL AND Status IS NOT NULL
    AND PlaneEngineType IS NOT NULL AND PlaneYear IS NOT NULL
)"""

AIRCRAFT_MATCH_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT ON (RecordId) RecordId, UniqueCarrier, TailNum FROM flights),
""" + _SQL_COMPLETE_AIRCRAFT + """,
c AS (
  SELECT r.*,
    TailNum IS NULL OR TailNum IN ('0', '000000', 'UNKNOW') AS no_tail,
    TailNum IN (SELECT TailNum FROM ca) AS matched,
    TailNum IN (SELECT TailNum FROM aircraft) AS known
  FROM r
)
SELECT UniqueCarrier, count(*) AS flights,
  count(*) FILTER (WHERE NOT no_tail AND matched) AS matched,
  count(*) FILTER (WHERE NOT no_tail AND NOT matched AND known) AS incomplete_only,
  count(*) FILTER (WHERE NOT no_tail AND NOT known) AS unknown,
  count(*) FILTER (WHERE no_tail) AS no_tail
FROM c GROUP BY UniqueCarrier
"""

TRAINING_ROW_FUNNEL_SQL = "WITH " + _SQL_COMPLETE_AIRCRAFT + """,
j AS (SELECT f.* FROM flights f JOIN ca USING (TailNum)),
s AS (
  SELECT 1 AS step, 'input' AS name, (SELECT count(*) FROM flights) AS rows_after
  UNION ALL SELECT 2, 'aircraft_join', (SELECT count(*) FROM j)
  UNION ALL SELECT 3, 'completed', (SELECT count(*) FROM j WHERE Cancelled = 0 AND Diverted = 0)
  UNION ALL SELECT 4, 'label_range', (SELECT count(*) FROM j WHERE Cancelled = 0 AND Diverted = 0
                                      AND ArrDelay > -120 AND ArrDelay < 300)
)
SELECT CAST(step AS INT) AS step, name, rows_after,
       coalesce(lag(rows_after) OVER (ORDER BY step) - rows_after, 0) AS removed
FROM s
"""


def _aircraft_join_sql(select: str) -> str:
    from tarmac.plans.exploration import _SQL_BASE

    return _SQL_BASE + ", " + _SQL_COMPLETE_AIRCRAFT + """,
j AS (SELECT e.*, ca.PlaneModel, ca.PlaneEngineType, ca.PlaneYear FROM e JOIN ca USING (TailNum))
""" + select


AIRCRAFT_AGE_DELAYS_SQL = _aircraft_join_sql("""
SELECT CAST(Year - CAST(trim(PlaneYear) AS INT) AS INT) AS age, count(*) AS flights,
       avg(ArrDelay) AS mean_delay
FROM j WHERE regexp_full_match(trim(PlaneYear), '[0-9]+') AND TRY_CAST(trim(PlaneYear) AS INT) > 0
GROUP BY ALL
""")

AIRCRAFT_MODEL_DELAYS_SQL = _aircraft_join_sql("""
SELECT PlaneModel, PlaneEngineType, count(*) AS flights, count(DISTINCT TailNum) AS tails,
       avg(ArrDelay) AS mean_delay
FROM j GROUP BY ALL
""")

REFERENCE_SQL = {
    "first_rows_preview": FIRST_ROWS_PREVIEW_SQL,
    "clock_formula_comparison": CLOCK_FORMULA_COMPARISON_SQL,
    "missing_value_profile": MISSING_VALUE_PROFILE_SQL,
    "missing_distance_rows": MISSING_DISTANCE_ROWS_SQL,
    "routes_missing_distance": ROUTES_MISSING_DISTANCE_SQL,
    "route_flights": ROUTE_FLIGHTS_SQL,
    "route_exclusion": ROUTE_EXCLUSION_SQL,
    "route_distance_fill": ROUTE_DISTANCE_FILL_SQL,
    "empty_column_drop": EMPTY_COLUMN_DROP_SQL,
    "narrow_type_cast": NARROW_TYPE_CAST_SQL,
    "duplicate_record_report": DUPLICATE_RECORD_REPORT_SQL,
    "aircraft_dimension_check": AIRCRAFT_DIMENSION_CHECK_SQL,
    "departure_delay_consistency": DEPARTURE_DELAY_CONSISTENCY_SQL,
    "aircraft_match_coverage": AIRCRAFT_MATCH_COVERAGE_SQL,
    "training_row_funnel": TRAINING_ROW_FUNNEL_SQL,
    "aircraft_age_delays": AIRCRAFT_AGE_DELAYS_SQL,
    "aircraft_model_delays": AIRCRAFT_MODEL_DELAYS_SQL,
}
