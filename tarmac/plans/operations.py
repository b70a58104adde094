"""Operational views of the schedule: aircraft rotations, hubs, routes, delay causes and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import flight_date
from tarmac.functions.clock import clock_hour
from tarmac.operators import cleaning
from tarmac.operators.joins import broadcast_dimension
from tarmac.plans.exploration import daily_delay_series, exploration_rows
from tarmac.schemas import JUNK_TAILS, LABEL
from tarmac.session import cut_lineage, read_table

# Arrival delay (minutes) from which an inbound leg counts as late.
LATE_MINUTES = 15


def aircraft_legs(flights: DataFrame) -> DataFrame:
    """Completed flights of identified aircraft with the previous leg's arrival delay.

    Legs of one tail on one day are ordered by scheduled departure (then
    record id).  Each window partition is one aircraft-day, a handful of
    rows; flights without a usable tail number are left out rather than
    lumped into one partition.
    """
    legs = cleaning.one_per_record(cleaning.completed_flights(flights))
    legs = legs.filter(F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(*JUNK_TAILS))
    legs = legs.withColumn("flight_date", flight_date())
    w = Window.partitionBy("TailNum", "flight_date").orderBy("CRSDepTime", "RecordId")
    return legs.withColumn("inbound_delay", F.lag(LABEL).over(w))


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: how much departure delay follows a late versus an on-time inbound leg."""
    legs = aircraft_legs(read_table(spark, tables_dir, "flights")).filter(
        F.col("inbound_delay").isNotNull())
    late = F.col("inbound_delay") >= LATE_MINUTES
    return legs.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count(F.when(late, 1)).alias("late_inbound"),
        F.avg(F.when(late, F.col("DepDelay"))).alias("mean_dep_delay_after_late"),
        F.avg(F.when(~late, F.col("DepDelay"))).alias("mean_dep_delay_after_on_time"))


def hub_hour_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, mean taxi-out and mean departure delay per origin and scheduled hour."""
    rows = exploration_rows(spark, tables_dir).withColumn("hour", clock_hour("CRSDepTime"))
    return rows.groupBy("Origin", "hour").agg(
        F.count(F.lit(1)).alias("departures"), F.avg("TaxiOut").alias("mean_taxi_out"),
        F.avg("DepDelay").alias("mean_dep_delay"))


def carrier_route_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of flights and of late minutes on every directed route."""
    per_carrier = exploration_rows(spark, tables_dir).groupBy("Origin", "Dest", "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.greatest(F.col(LABEL), F.lit(0.0))).alias("delay_minutes"))
    route = Window.partitionBy("Origin", "Dest")  # at most one row for each carrier
    late = F.sum("delay_minutes").over(route)
    return per_carrier.select(
        "Origin", "Dest", "UniqueCarrier", "flights",
        (F.col("flights") / F.sum("flights").over(route)).alias("flight_share"), "delay_minutes",
        F.when(late > 0, F.col("delay_minutes") / late).alias("delay_share"))


DELAY_CAUSES = ["Carrier", "Weather", "NAS", "Security", "LateAircraft"]


def delay_cause_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes of each reported cause, per carrier and month."""
    flights = cleaning.one_per_record(read_table(spark, tables_dir, "flights").select(
        "RecordId", "UniqueCarrier", "Month", *[f"{c}Delay" for c in DELAY_CAUSES]))
    sums = [F.struct(F.lit(c).alias("cause"), F.count(F.when(F.col(f"{c}Delay") > 0, 1)).alias("flights"),
                     F.coalesce(F.sum(f"{c}Delay"), F.lit(0.0)).alias("minutes")) for c in DELAY_CAUSES]
    cells = flights.groupBy("UniqueCarrier", "Month").agg(F.array(*sums).alias("causes"))
    total = F.aggregate("causes", F.lit(0.0), lambda total, c: total + c.minutes)
    return (cells.withColumn("total", total).select("UniqueCarrier", "Month", "total", F.inline("causes"))
            .select("UniqueCarrier", "Month", "cause", "flights", "minutes",
                    F.when(F.col("total") != 0, F.col("minutes") / F.col("total")).alias("share")))


def _clock_minutes(clock: str) -> F.Column:
    hhmm = F.col(clock)
    return F.floor(hhmm / 100) % 24 * 60 + hhmm % 100 % 60


def with_utc_times(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Add departure_utc, arrival_utc and duration_minutes of the scheduled clocks.

    Local clocks are moved by the offset of their airport.  A flight from or to an airport
    without a known offset keeps its row; what can't be told is null.
    """
    zones = broadcast_dimension(zones)
    origin = zones.select(F.col("airport").alias("Origin"), F.col("utc_offset_minutes").alias("_from"))
    dest = zones.select(F.col("airport").alias("Dest"), F.col("utc_offset_minutes").alias("_to"))
    leaves, arrives = _clock_minutes("CRSDepTime") - F.col("_from"), _clock_minutes("CRSArrTime") - F.col("_to")
    timed = flights.join(origin, "Origin", "left").join(dest, "Dest", "left").withColumns({
        "_leaves": leaves.cast("int"), "duration_minutes": F.pmod(arrives - leaves, F.lit(1440)).cast("int"),
        "_day": flight_date().cast("timestamp_ntz")})
    return timed.withColumns({
        "departure_utc": F.expr("_day + make_dt_interval(0, 0, _leaves, 0)"),
        "arrival_utc": F.expr("_day + make_dt_interval(0, 0, _leaves + duration_minutes, 0)"),
    }).drop("_from", "_to", "_leaves", "_day")


def scheduled_times_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled departure, arrival and duration of every flight in absolute time."""
    flights = cleaning.one_per_record(read_table(spark, tables_dir, "flights").select(
        "RecordId", "Year", "Month", "DayofMonth", "CRSDepTime", "CRSArrTime", "Origin", "Dest", "CRSElapsedTime"))
    timed = with_utc_times(flights, read_table(spark, tables_dir, "airport_zones"))
    return timed.select("RecordId", "departure_utc", "arrival_utc", "duration_minutes",
                        (F.col("CRSElapsedTime") - F.col("duration_minutes")).alias("elapsed_gap"))


def aircraft_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft and day: legs, scheduled minutes, first and last departure, mean delay."""
    legs = read_table(spark, tables_dir, "flights").filter(
        (F.col("Cancelled") == 0) & F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(*JUNK_TAILS))
    legs = with_utc_times(cleaning.one_per_record(legs), read_table(spark, tables_dir, "airport_zones"))
    usable = (F.col("Diverted") == 0) & F.col(LABEL).between(-120, 300)
    return legs.groupBy("TailNum", flight_date().alias("flight_date")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("CRSElapsedTime").alias("block_minutes"),
        F.min("departure_utc").alias("first_departure_utc"), F.max("departure_utc").alias("last_departure_utc"),
        F.avg(F.when(usable, F.col(LABEL))).alias("mean_arr_delay"))


def daily_delay_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean arrival delay as trend, weekly pattern and remainder.

    The trend is the mean of the seven days around a date.  The weekly pattern is each
    weekday's mean distance from it, centred on 0.
    """
    days = cut_lineage(daily_delay_series(spark, tables_dir).select("flight_date", "mean_delay"))
    trend = (days.filter(F.col("mean_delay").isNotNull())
             .select(F.explode(F.sequence(F.date_sub("flight_date", 3), F.date_add("flight_date", 3)))
                     .alias("flight_date"), "mean_delay")
             .groupBy("flight_date").agg(F.avg("mean_delay").alias("trend"), F.count(F.lit(1)).alias("n"))
             .filter("n = 7").drop("n"))
    days = days.join(trend, "flight_date", "left").withColumn("weekday", F.dayofweek("flight_date"))
    weekly = days.groupBy("weekday").agg(F.avg(F.col("mean_delay") - F.col("trend")).alias("w")).filter("w IS NOT NULL")
    known, centre = weekly.agg(F.count(F.lit(1)), F.avg("w")).first()
    seasonal = F.when(F.lit(known == 7), F.col("w") - F.lit(centre))
    return (days.join(weekly, "weekday", "left").withColumn("seasonal", seasonal)
            .select("flight_date", "mean_delay", "trend", "seasonal",
                    (F.col("mean_delay") - F.col("trend") - F.col("seasonal")).alias("residual")))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over tables registered under their names.

DELAY_PROPAGATION_SQL = """
WITH legs AS (
  SELECT DISTINCT ON (RecordId) * FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND TailNum IS NOT NULL
    AND TailNum NOT IN ('0', '000000', 'UNKNOW')
), ordered AS (
  SELECT *, lag(ArrDelay) OVER (PARTITION BY TailNum, make_date(Year, Month, DayofMonth)
                                ORDER BY CRSDepTime, RecordId) AS inbound_delay
  FROM legs
)
SELECT UniqueCarrier, count(*) AS legs, count(*) FILTER (WHERE inbound_delay >= 15) AS late_inbound,
       avg(DepDelay) FILTER (WHERE inbound_delay >= 15) AS mean_dep_delay_after_late,
       avg(DepDelay) FILTER (WHERE inbound_delay < 15) AS mean_dep_delay_after_on_time
FROM ordered WHERE inbound_delay IS NOT NULL GROUP BY UniqueCarrier
"""


def _hub_sql() -> str:
    from tarmac.plans.exploration import _SQL_BASE

    return _SQL_BASE + """
SELECT Origin, CAST(floor(CRSDepTime / 100) AS INT) % 24 AS hour, count(*) AS departures,
       avg(TaxiOut) AS mean_taxi_out, avg(DepDelay) AS mean_dep_delay
FROM e GROUP BY ALL
"""


HUB_HOUR_CONGESTION_SQL = _hub_sql()

def _share_sql() -> str:
    from tarmac.plans.exploration import _SQL_BASE

    return _SQL_BASE + """
, c AS (SELECT Origin, Dest, UniqueCarrier, count(*) AS flights, sum(greatest(ArrDelay, 0)) AS delay_minutes
        FROM e GROUP BY ALL)
SELECT Origin, Dest, UniqueCarrier, flights, flights / sum(flights) OVER r AS flight_share, delay_minutes,
       delay_minutes / nullif(sum(delay_minutes) OVER r, 0) AS delay_share
FROM c WINDOW r AS (PARTITION BY Origin, Dest)
"""


CARRIER_ROUTE_SHARE_SQL = _share_sql()

DELAY_CAUSE_BREAKDOWN_SQL = """
WITH f AS (SELECT DISTINCT ON (RecordId) * FROM flights),
long AS (
  SELECT UniqueCarrier, Month, unnest(['Carrier', 'Weather', 'NAS', 'Security', 'LateAircraft']) AS cause,
         unnest([CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay]) AS m FROM f),
cells AS (SELECT UniqueCarrier, Month, cause, count(*) FILTER (WHERE m > 0) AS flights,
                 coalesce(sum(m), 0) AS minutes FROM long GROUP BY ALL)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY UniqueCarrier, Month), 0) AS share FROM cells
"""

_UTC_SQL = """
WITH f AS (SELECT DISTINCT ON (RecordId) * FROM flights),
t AS (
  SELECT f.*, 60 * ((CRSDepTime // 100) % 24) + (CRSDepTime % 100) % 60 - o.utc_offset_minutes AS leaves,
         60 * ((CRSArrTime // 100) % 24) + (CRSArrTime % 100) % 60 - d.utc_offset_minutes AS arrives
  FROM f LEFT JOIN airport_zones o ON o.airport = Origin LEFT JOIN airport_zones d ON d.airport = Dest),
u AS (
  SELECT *, CAST((arrives - leaves + 14400) % 1440 AS INT) AS duration_minutes,
         make_date(Year, Month, DayofMonth) AS flight_date,
         make_date(Year, Month, DayofMonth) + to_minutes(leaves) AS departure_utc FROM t)
"""

SCHEDULED_TIMES_UTC_SQL = _UTC_SQL + """
SELECT RecordId, departure_utc, departure_utc + to_minutes(duration_minutes) AS arrival_utc, duration_minutes,
       CRSElapsedTime - duration_minutes AS elapsed_gap FROM u
"""

AIRCRAFT_UTILISATION_SQL = _UTC_SQL + """
SELECT TailNum, flight_date, count(*) AS legs, sum(CRSElapsedTime) AS block_minutes,
       min(departure_utc) AS first_departure_utc, max(departure_utc) AS last_departure_utc,
       avg(ArrDelay) FILTER (WHERE Diverted = 0 AND ArrDelay BETWEEN -120 AND 300) AS mean_arr_delay
FROM u WHERE Cancelled = 0 AND TailNum NOT IN ('0', '000000', 'UNKNOW') GROUP BY ALL
"""

REFERENCE_SQL = {
    "delay_propagation": DELAY_PROPAGATION_SQL,
    "hub_hour_congestion": HUB_HOUR_CONGESTION_SQL,
    "carrier_route_share": CARRIER_ROUTE_SHARE_SQL,
    "delay_cause_breakdown": DELAY_CAUSE_BREAKDOWN_SQL,
    "scheduled_times_utc": SCHEDULED_TIMES_UTC_SQL,
    "aircraft_utilisation": AIRCRAFT_UTILISATION_SQL,
}
