"""How delay travels along the legs that an aircraft flies one after the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.operations import LATE_MINUTES
from tarmac.session import read_table

#: Ground times are grouped in steps of so many minutes.
GROUND_STEP = 15


def _minutes(later: str, earlier: str) -> Column:
    """Time between two columns, whatever the session's time zone."""
    return (F.col(later) - F.col(earlier)).cast("interval second").cast("decimal(20,6)").cast("double") / 60


def linked_legs(rotations: DataFrame) -> DataFrame:
    """Flown legs of known aircraft with the leg before: its delay and the ground time after it.

    ``ground`` is null unless the leg leaves from where the one before ended, and not before its
    scheduled arrival.  A window holds the legs of one aircraft.
    """
    legs = rotations.dropDuplicates(["LegId"]).dropna(subset=["AircraftId", "DepartureUtc", "ArrivalUtc"])
    order = Window.partitionBy("AircraftId").orderBy("SchedDepartureUtc", "LegId")
    legs = legs.withColumns({
        "delay": _minutes("ArrivalUtc", "SchedArrivalUtc"), "late_start": _minutes("DepartureUtc", "SchedDepartureUtc"),
        "from_before": F.lag("Dest").over(order), "arrival_before": F.lag("SchedArrivalUtc").over(order)})
    ground = _minutes("SchedDepartureUtc", "arrival_before")
    return (legs.withColumn("delay_before", F.lag("delay").over(order))
            .withColumn("ground", F.when((F.col("from_before") == F.col("Origin")) & (ground >= 0), ground)))


def turnaround_slack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of a late arrival the ground time absorbs before the next departure, by its length."""
    turns = linked_legs(read_table(spark, tables_dir, "rotations")).where("ground is not null")
    late, leaves = F.col("delay_before") > 0, F.greatest("late_start", F.lit(0.0))
    return turns.groupBy((F.floor(F.col("ground") / GROUND_STEP) * GROUND_STEP).cast("int").alias("ground_from")).agg(
        F.count(F.lit(1)).alias("turnarounds"), F.count(F.when(late, 1)).alias("late_arrivals"),
        F.avg(F.when(late, F.col("delay_before"))).alias("mean_arrival_delay"),
        F.avg(F.when(late, F.col("delay_before") - leaves)).alias("mean_absorbed"),
        F.avg(F.when(late, (leaves == 0).cast("double"))).alias("recovered_share"))


def delay_chains(rotations: DataFrame) -> DataFrame:
    """One row for each run of late legs in which every leg and the next are linked.

    Columns: Origin of the first leg, first_minutes, legs and minutes (of all its legs).
    """
    late = F.col("delay") >= LATE_MINUTES
    goes_on = late & F.col("ground").isNotNull() & (F.col("delay_before") >= LATE_MINUTES)
    order = Window.partitionBy("AircraftId").orderBy("SchedDepartureUtc", "LegId")
    legs = linked_legs(rotations).withColumn("chain", F.count(F.when(late & ~goes_on, 1)).over(order)).where(late)
    first = F.min_by(F.struct("Origin", "delay"), F.struct("SchedDepartureUtc", "LegId"))
    return (legs.groupBy("AircraftId", "chain").agg(first.alias("first"), F.count(F.lit(1)).alias("legs"),
                                                    F.sum("delay").alias("minutes"))
            .select("first.Origin", F.col("first.delay").alias("first_minutes"), "legs", "minutes"))


def delay_chain_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport: delay chains that began there, and the delay that followed from them anywhere."""
    chains = delay_chains(read_table(spark, tables_dir, "rotations"))
    return chains.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("chains"), F.sum("first_minutes").alias("first_minutes"),
        F.sum(F.col("legs") - 1).alias("knock_on_legs"), F.sum(F.col("minutes") - F.col("first_minutes")).alias("knock_on_minutes"),
        F.max("legs").alias("longest"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over tables registered under their names.

_SQL_LEGS = """
WITH legs AS (
  SELECT DISTINCT * FROM rotations
  WHERE AircraftId IS NOT NULL AND DepartureUtc IS NOT NULL AND ArrivalUtc IS NOT NULL
), linked AS (
  SELECT *, epoch(ArrivalUtc - SchedArrivalUtc) / 60 AS delay,
    greatest(epoch(DepartureUtc - SchedDepartureUtc) / 60, 0) AS leaves,
    lag(epoch(ArrivalUtc - SchedArrivalUtc) / 60) OVER w AS before,
    CASE WHEN lag(Dest) OVER w = Origin AND SchedDepartureUtc >= lag(SchedArrivalUtc) OVER w
      THEN epoch(SchedDepartureUtc - lag(SchedArrivalUtc) OVER w) / 60 END AS ground
  FROM legs WINDOW w AS (PARTITION BY AircraftId ORDER BY SchedDepartureUtc, LegId)
)
"""

TURNAROUND_SLACK_SQL = _SQL_LEGS + """
SELECT CAST(15 * floor(ground / 15) AS INT) AS ground_from, count(*) AS turnarounds,
  count(*) FILTER (WHERE before > 0) AS late_arrivals, avg(before) FILTER (WHERE before > 0) AS mean_arrival_delay,
  avg(before - leaves) FILTER (WHERE before > 0) AS mean_absorbed,
  avg(CASE WHEN leaves = 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE before > 0) AS recovered_share
FROM linked WHERE ground IS NOT NULL GROUP BY ALL
"""

DELAY_CHAIN_ORIGINS_SQL = _SQL_LEGS + """
, numbered AS (
  SELECT *, count(*) FILTER (WHERE delay >= 15 AND NOT (ground IS NOT NULL AND before >= 15))
    OVER (PARTITION BY AircraftId ORDER BY SchedDepartureUtc, LegId) AS chain
  FROM linked
), chains AS (
  SELECT arg_min(Origin, (SchedDepartureUtc, LegId)) AS Origin, arg_min(delay, (SchedDepartureUtc, LegId)) AS first,
    count(*) AS legs, sum(delay) AS minutes
  FROM numbered WHERE delay >= 15 GROUP BY AircraftId, chain
)
SELECT Origin, count(*) AS chains, sum(first) AS first_minutes, CAST(sum(legs - 1) AS BIGINT) AS knock_on_legs,
  sum(minutes - first) AS knock_on_minutes, max(legs) AS longest
FROM chains GROUP BY Origin
"""

REFERENCE_SQL = {"turnaround_slack": TURNAROUND_SLACK_SQL, "delay_chain_origins": DELAY_CHAIN_ORIGINS_SQL}
