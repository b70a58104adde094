"""Exploration of arrival delay: the cleaned flight table and its summaries.

``clean_for_exploration`` is the shared base: completed flights with a usable
label, one row per record, with clock text, calendar, day-part, haul, speed
and route features.  Each query function takes ``(spark, tables_dir)`` and
returns a DataFrame; only aggregates are computed, nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import calendar as cal
from tarmac.functions import clock
from tarmac.operators import cleaning, stats
from tarmac.operators.cleaning import one_per_record
from tarmac.operators.joins import flag_holidays
from tarmac.operators.profiling import count_bands, value_counts
from tarmac.schemas import LABEL, LABEL_HIGH, LABEL_LOW
from tarmac.session import read_table, run_dir

SEGMENT_KEYS = ["IsWeekend", "Season", "Morning", "Afternoon", "Evening", "Night"]

EXPLORATION_COLUMNS = [
    "RecordId", "Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "Origin", "Dest",
    "Route", "DepClock", "CRSDepClock", "CRSArrClock", "DepartureDelay", "FlightDuration",
    "FlightSpeed", "IsWeekend", "Season", "Morning", "Afternoon", "Evening", "Night",
    "ShortHaul", "MediumHaul", "LongHaul", "Distance", "DepDelay", "TaxiOut", "ArrDelay",
]


def completed_records(flights: DataFrame) -> DataFrame:
    """One row per record that was neither cancelled nor diverted (null flags drop)."""
    return one_per_record(cleaning.completed_flights(flights))


def add_exploration_features(df: DataFrame) -> DataFrame:
    """Clock text, wrapped delay and duration, speed, calendar, day-part, haul and route."""
    duration = clock.flight_duration("CRSDepTime", "CRSArrTime")
    df = df.withColumns({
        "DepClock": clock.hhmm_to_clock("DepTime"),
        "CRSDepClock": clock.hhmm_to_clock("CRSDepTime"),
        "CRSArrClock": clock.hhmm_to_clock("CRSArrTime"),
        "DepartureDelay": clock.departure_delay("DepTime", "CRSDepTime"),
        "FlightDuration": duration,
        "IsWeekend": cal.is_weekend("DayOfWeek"),
        "Season": cal.season("Month"),
        "Route": cal.route_key("Origin", "Dest"),
        **cal.day_part_flags("DepTime"),
    })
    return df.withColumns({
        "FlightSpeed": cal.flight_speed("Distance", "FlightDuration"),
        **cal.haul_flags("FlightDuration"),
    })


def clean_for_exploration(flights: DataFrame) -> DataFrame:
    """Completed flights with both departure clocks and a label in [-120, 300], with features.

    Filters run before the one-per-record shuffle so they push down to the
    scan; the columns known only after landing are dropped.
    """
    base = cleaning.completed_flights(flights)
    base = cleaning.require_not_null(base, ["DepTime", "CRSDepTime"])
    base = cleaning.trim_outliers(base, LABEL, LABEL_LOW, LABEL_HIGH, inclusive=True)
    base = cleaning.drop_leakage(base)
    return add_exploration_features(one_per_record(base))


def exploration_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_for_exploration(read_table(spark, tables_dir, "flights"))


def exploration_clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned exploration table and return it as read back."""
    out = run_dir(spark, "exploration_clean_flights")
    exploration_rows(spark, tables_dir).select(*EXPLORATION_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def segment_delay_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay per observed weekend x season x day-part cell."""
    return stats.segment_means(exploration_rows(spark, tables_dir), SEGMENT_KEYS, LABEL)


def factor_delay_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay per level of each of the six segment factors alone."""
    return stats.factor_means(exploration_rows(spark, tables_dir), SEGMENT_KEYS, LABEL)


def calendar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = read_table(spark, tables_dir, "flights")
    base = cleaning.trim_outliers(cleaning.completed_flights(flights), LABEL, LABEL_LOW,
                                  LABEL_HIGH, inclusive=True)
    return one_per_record(base)


def calendar_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per month, per day of month and per weekday, sorted by value."""
    counts = value_counts(calendar_rows(spark, tables_dir), ["Month", "DayofMonth", "DayOfWeek"])
    return counts.orderBy("dimension", "value")


def calendar_count_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and one-deviation band of each calendar frequency table."""
    counts = value_counts(calendar_rows(spark, tables_dir), ["Month", "DayofMonth", "DayOfWeek"])
    return count_bands(counts)


def _stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed records with a label, tagged 'raw'; the trimmed copy tagged 'trimmed'."""
    rows = completed_records(read_table(spark, tables_dir, "flights")).filter(
        F.col(LABEL).isNotNull()).select(LABEL)
    trimmed = rows.filter(F.col(LABEL).between(LABEL_LOW, LABEL_HIGH))
    return (rows.withColumn("stage", F.lit("raw"))
            .unionByName(trimmed.withColumn("stage", F.lit("trimmed"))))


def arrival_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, interpolated quartiles and max, raw and trimmed."""
    return stats.describe_column(_stage_rows(spark, tables_dir), LABEL, by=["stage"])


def arrival_delay_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`arrival_delay_summary` with sketch quartiles."""
    return stats.describe_column(_stage_rows(spark, tables_dir), LABEL, by=["stage"], approx=True)


def delay_tail_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of flights more than 300 minutes late, after dropping arrivals 120+ early."""
    rows = completed_records(read_table(spark, tables_dir, "flights")).filter(
        F.col(LABEL) >= LABEL_LOW)
    return stats.tail_share(rows, LABEL, LABEL_HIGH)


def _by_month_and_weekday(df: DataFrame) -> DataFrame:
    """Rows repeated under ``by`` = 'Month' and 'DayOfWeek' with the group in ``value``."""
    return df.select(LABEL, "Month", "DayOfWeek").unpivot(
        [LABEL], ["Month", "DayOfWeek"], "by", "value")


def delay_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of arrival delay by month and by weekday."""
    return stats.box_stats(_by_month_and_weekday(exploration_rows(spark, tables_dir)),
                           ["by", "value"], LABEL)


def delay_box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`delay_box_stats` with sketch quartiles."""
    return stats.box_stats(_by_month_and_weekday(exploration_rows(spark, tables_dir)),
                           ["by", "value"], LABEL, approx=True)


def delay_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of arrival delay on 100 points, raw and trimmed."""
    return stats.density_curve(_stage_rows(spark, tables_dir), LABEL, by=["stage"])


def delay_kruskal_wallis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kruskal-Wallis test of arrival delay across months and across weekdays."""
    long = _by_month_and_weekday(exploration_rows(spark, tables_dir)).withColumnRenamed(
        "by", "factor")
    return stats.kruskal_wallis(long, "value", LABEL, by=["factor"]).select(
        "factor", "groups", "n", "h_statistic", "p_value")


def carrier_month_kruskal_wallis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kruskal-Wallis test across months within each carrier (two months or more)."""
    rows = exploration_rows(spark, tables_dir)
    out = stats.kruskal_wallis(rows, "Month", LABEL, by=["UniqueCarrier"])
    return out.filter(F.col("groups") >= 2).select(
        "UniqueCarrier", "groups", "n", "h_statistic", "p_value")


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct levels of carrier, origin, destination, season and route, coded."""
    from pyspark.sql import Window

    cols = ["UniqueCarrier", "Origin", "Dest", "Season", "Route"]
    levels = (exploration_rows(spark, tables_dir).select(*cols)
              .unpivot([], cols, "column_name", "level")
              .filter(F.col("level").isNotNull()).distinct())
    # One window partition per column over its distinct levels only.
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def day_part_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A categorical day part for each flight row with an actual departure clock."""
    flights = read_table(spark, tables_dir, "flights").filter(F.col("DepTime").isNotNull())
    return flights.select("RecordId", "DepTime", cal.day_part("DepTime").alias("day_part"))


def holiday_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each flight row flying on a holiday, with the holiday names of that date."""
    flights = read_table(spark, tables_dir, "flights").select(
        "RecordId", cal.flight_date().alias("flight_date"))
    flagged = flag_holidays(flights, read_table(spark, tables_dir, "holidays"))
    return flagged.select("RecordId", "flight_date", "is_holiday", "holiday_names")


def holiday_delay_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay on holidays versus other days, by month."""
    rows = exploration_rows(spark, tables_dir).withColumn(
        "flight_date", cal.flight_date())
    flagged = flag_holidays(rows, read_table(spark, tables_dir, "holidays"))
    return flagged.groupBy("Month", "is_holiday").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(LABEL).alias("mean_delay"))


def departure_hour_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, mean departure and arrival delay and share late by scheduled hour."""
    rows = exploration_rows(spark, tables_dir).withColumn("hour", clock.clock_hour("CRSDepTime"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg(LABEL).alias("mean_arr_delay"),
        F.avg((F.col(LABEL) >= 15).cast("double")).alias("share_late"))


def haul_delay_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay and speed of short, medium and long scheduled flights."""
    rows = exploration_rows(spark, tables_dir).withColumn("haul", cal.haul("FlightDuration"))
    return rows.filter(F.col("haul").isNotNull()).groupBy("haul").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(LABEL).alias("mean_delay"),
        F.avg("FlightSpeed").alias("mean_speed"))


def origin_daypart_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean taxi-out and arrival delay by origin and day part (map-side combined)."""
    rows = exploration_rows(spark, tables_dir).withColumn("day_part", cal.day_part("DepTime"))
    return rows.groupBy("Origin", "day_part").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("TaxiOut").alias("mean_taxi_out"),
        F.avg(LABEL).alias("mean_delay"))


def monthly_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of untrimmed arrival delay by month."""
    rows = completed_records(read_table(spark, tables_dir, "flights")).filter(
        F.col(LABEL).isNotNull())
    return rows.groupBy("Month").agg(
        F.count(F.lit(1)).alias("flights"),
        stats.quantiles(LABEL, [0.5, 0.9, 0.99]).alias("_q")).select(
        "Month", "flights", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def _usable_label() -> F.Column:
    return ((F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
            & F.col(LABEL).between(LABEL_LOW, LABEL_HIGH))


def carrier_performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and month: flights, cancellations, diversions and delay statistics."""
    rows = one_per_record(read_table(spark, tables_dir, "flights"))
    usable = _usable_label()
    delay = F.when(usable, F.col(LABEL))
    return rows.groupBy("UniqueCarrier", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("Cancelled") == 1, 1)).alias("cancelled"),
        F.count(F.when(F.col("Diverted") == 1, 1)).alias("diverted"),
        F.count(F.when((F.col("Cancelled") == 0) & (F.col("Diverted") == 0), 1)).alias("completed"),
        F.avg(delay).alias("mean_arr_delay"),
        F.percentile(delay, F.lit(0.5)).cast("double").alias("median_arr_delay"),
        F.avg(F.when(usable, (F.col(LABEL) >= 15).cast("double"))).alias("share_late"))


def daily_delay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flights, cancellations and mean delay, with a 7-day mean of daily means.

    The 7-day mean spreads each day's mean to the six following days and
    averages per target day, so no window has to order the whole series.
    """
    rows = one_per_record(read_table(spark, tables_dir, "flights")).withColumn(
        "flight_date", cal.flight_date())
    daily = rows.filter(F.col("flight_date").isNotNull()).groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("Cancelled") == 1, 1)).alias("cancelled"),
        F.avg(F.when(_usable_label(), F.col(LABEL))).alias("mean_delay"))
    spread = (daily.filter(F.col("mean_delay").isNotNull())
              .select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_lag"), "flight_date",
                      "mean_delay")
              .select(F.date_add("flight_date", F.col("_lag")).alias("flight_date"), "mean_delay")
              .groupBy("flight_date").agg(F.avg("mean_delay").alias("mean_delay_7d")))
    return daily.join(spread, "flight_date", "left").select(
        "flight_date", "flights", "cancelled", "mean_delay", "mean_delay_7d")


def route_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed route: flights, filled distance, duration, speed and delay."""
    flights = read_table(spark, tables_dir, "flights").select("Origin", "Dest", "Distance")
    rows = cleaning.impute_by_route(exploration_rows(spark, tables_dir), source_col=None,
                                    donors=flights)
    dur = F.col("FlightDuration")
    agg = rows.groupBy("Route", "Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"), F.min("Distance").alias("distance"),
        F.avg(dur).alias("mean_duration"),
        F.avg(F.when(dur > 0, 1.0 / dur)).alias("_inv"),
        F.avg(LABEL).alias("mean_delay"),
        F.percentile(F.col(LABEL), F.lit(0.9)).cast("double").alias("p90_delay"))
    return agg.select("Route", "Origin", "Dest", "flights", "distance", "mean_duration",
                      (F.col("distance") * F.col("_inv")).alias("mean_speed"),
                      "mean_delay", "p90_delay")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over tables registered under their names.  Tests compare
# each query above with the statement of the same name.

_SQL_BASE = """
WITH base AS (
  SELECT DISTINCT ON (RecordId) *
  FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND DepTime IS NOT NULL AND CRSDepTime IS NOT NULL
    AND ArrDelay BETWEEN -120 AND 300
), clocks AS (
  SELECT *,
    CAST(floor(DepTime / 100) AS INT) % 24 AS dep_hour,
    60 * (CAST(floor(DepTime / 100) AS INT) % 24) + (DepTime % 100) % 60 AS dep_min,
    60 * (CAST(floor(CRSDepTime / 100) AS INT) % 24) + (CRSDepTime % 100) % 60 AS crs_dep_min,
    60 * (CAST(floor(CRSArrTime / 100) AS INT) % 24) + (CRSArrTime % 100) % 60 AS crs_arr_min
  FROM base
), e AS (
  SELECT *,
    CAST(((crs_arr_min - crs_dep_min) % 1440 + 1440) % 1440 AS DOUBLE) AS FlightDuration,
    CAST(((dep_min - crs_dep_min + 720) % 1440 + 1440) % 1440 - 720 AS DOUBLE) AS DepartureDelay,
    CAST(DayOfWeek IN (6, 7) AS TINYINT) AS IsWeekend,
    CASE WHEN Month IN (12, 1, 2) THEN 'Winter' WHEN Month IN (3, 4, 5) THEN 'Spring'
         WHEN Month IN (6, 7, 8) THEN 'Summer' WHEN Month IN (9, 10, 11) THEN 'Fall' END AS Season,
    CAST(dep_hour < 12 AS TINYINT) AS Morning,
    CAST(dep_hour >= 12 AND dep_hour < 18 AS TINYINT) AS Afternoon,
    CAST(dep_hour >= 18 AND dep_hour < 21 AS TINYINT) AS Evening,
    CAST(dep_hour >= 21 AS TINYINT) AS Night,
    Origin || ' - ' || Dest AS Route
  FROM clocks
)
"""

EXPLORATION_CLEAN_FLIGHTS_SQL = _SQL_BASE + """
SELECT RecordId, Month, DayofMonth, DayOfWeek, UniqueCarrier, Origin, Dest, Route,
  printf('%02d:%02d:00', dep_hour, (DepTime % 100) % 60) AS DepClock,
  printf('%02d:%02d:00', CAST(floor(CRSDepTime / 100) AS INT) % 24, (CRSDepTime % 100) % 60) AS CRSDepClock,
  printf('%02d:%02d:00', CAST(floor(CRSArrTime / 100) AS INT) % 24, (CRSArrTime % 100) % 60) AS CRSArrClock,
  DepartureDelay, FlightDuration,
  CASE WHEN FlightDuration <> 0 THEN Distance / FlightDuration END AS FlightSpeed,
  IsWeekend, Season, Morning, Afternoon, Evening, Night,
  CAST(FlightDuration < 180 AS TINYINT) AS ShortHaul,
  CAST(FlightDuration >= 180 AND FlightDuration <= 360 AS TINYINT) AS MediumHaul,
  CAST(FlightDuration > 360 AS TINYINT) AS LongHaul,
  Distance, DepDelay, TaxiOut, ArrDelay
FROM e
"""

SEGMENT_DELAY_MEANS_SQL = _SQL_BASE + """
SELECT IsWeekend, Season, Morning, Afternoon, Evening, Night,
       count(*) AS flights, avg(ArrDelay) AS mean_delay
FROM e GROUP BY ALL
"""

FACTOR_DELAY_MEANS_SQL = _SQL_BASE + """
, long AS (
  SELECT 'IsWeekend' AS factor, CAST(IsWeekend AS VARCHAR) AS level, ArrDelay FROM e
  UNION ALL SELECT 'Season', Season, ArrDelay FROM e
  UNION ALL SELECT 'Morning', CAST(Morning AS VARCHAR), ArrDelay FROM e
  UNION ALL SELECT 'Afternoon', CAST(Afternoon AS VARCHAR), ArrDelay FROM e
  UNION ALL SELECT 'Evening', CAST(Evening AS VARCHAR), ArrDelay FROM e
  UNION ALL SELECT 'Night', CAST(Night AS VARCHAR), ArrDelay FROM e
)
SELECT factor, level, count(*) AS flights, avg(ArrDelay) AS mean_delay
FROM long WHERE level IS NOT NULL GROUP BY ALL
"""

_SQL_CALENDAR = """
WITH base AS (
  SELECT DISTINCT ON (RecordId) * FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay BETWEEN -120 AND 300
), counts AS (
  SELECT 'Month' AS dimension, Month AS value, count(*) AS flights FROM base
    WHERE Month IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'DayofMonth', DayofMonth, count(*) FROM base
    WHERE DayofMonth IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'DayOfWeek', DayOfWeek, count(*) FROM base
    WHERE DayOfWeek IS NOT NULL GROUP BY ALL
)
"""

CALENDAR_VALUE_COUNTS_SQL = _SQL_CALENDAR + """
SELECT dimension, CAST(value AS INT) AS value, flights FROM counts ORDER BY dimension, value
"""

CALENDAR_COUNT_BANDS_SQL = _SQL_CALENDAR + """
SELECT dimension, avg(flights) AS mean_count, stddev_pop(flights) AS std_count,
       avg(flights) - stddev_pop(flights) AS lower, avg(flights) + stddev_pop(flights) AS upper
FROM counts GROUP BY dimension
"""

_SQL_STAGES = """
WITH r AS (
  SELECT DISTINCT ON (RecordId) RecordId, ArrDelay FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL
), s AS (
  SELECT 'raw' AS stage, ArrDelay FROM r
  UNION ALL SELECT 'trimmed', ArrDelay FROM r WHERE ArrDelay BETWEEN -120 AND 300
)
"""

ARRIVAL_DELAY_SUMMARY_SQL = _SQL_STAGES + """
SELECT stage, count(*) AS n, avg(ArrDelay) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(ArrDelay) END AS std,
       min(ArrDelay) AS min, quantile_cont(ArrDelay, 0.25) AS q1,
       quantile_cont(ArrDelay, 0.5) AS median, quantile_cont(ArrDelay, 0.75) AS q3,
       max(ArrDelay) AS max
FROM s GROUP BY stage
"""

DELAY_TAIL_SHARE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (RecordId) RecordId, ArrDelay FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay >= -120
)
SELECT count(*) AS rows, count(*) FILTER (WHERE ArrDelay > 300) AS above,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE ArrDelay > 300) / count(*) END
         AS pct_above
FROM r
"""

DELAY_BOX_STATS_SQL = _SQL_BASE + """
, long AS (
  SELECT 'Month' AS "by", Month AS value, ArrDelay FROM e
  UNION ALL SELECT 'DayOfWeek', DayOfWeek, ArrDelay FROM e
), q AS (
  SELECT "by", value, count(*) AS flights, quantile_cont(ArrDelay, 0.25) AS q1,
         quantile_cont(ArrDelay, 0.5) AS median, quantile_cont(ArrDelay, 0.75) AS q3
  FROM long GROUP BY ALL
), w AS (
  SELECT q."by", q.value,
         min(ArrDelay) FILTER (WHERE ArrDelay >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(ArrDelay) FILTER (WHERE ArrDelay <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM long JOIN q USING ("by", value) GROUP BY ALL
)
SELECT q."by", CAST(q.value AS INT) AS value, flights, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM long l WHERE l."by" = q."by" AND l.value = q.value
          AND (l.ArrDelay < w.lower_whisker OR l.ArrDelay > w.upper_whisker)) AS outliers
FROM q JOIN w USING ("by", value)
"""

DELAY_DENSITY_CURVE_SQL = _SQL_STAGES + """
, p AS (
  SELECT stage, count(*) AS n, stddev_samp(ArrDelay) * pow(count(*), -0.2) AS h,
         min(ArrDelay) AS lo, (max(ArrDelay) - min(ArrDelay)) / 99 AS step
  FROM s GROUP BY stage
), g AS (
  SELECT stage, CAST(k AS INT) AS point, lo + k * step AS x, n, h
  FROM p, range(100) t(k)
)
SELECT g.stage, g.point, g.x,
       sum(exp(-0.5 * pow((g.x - s.ArrDelay) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN s ON g.stage = s.stage GROUP BY g.stage, g.point, g.x, g.n, g.h
"""

CATEGORY_LEVELS_SQL = _SQL_BASE + """
, lv AS (
  SELECT DISTINCT 'UniqueCarrier' AS column_name, UniqueCarrier AS level FROM e
  UNION SELECT 'Origin', Origin FROM e UNION SELECT 'Dest', Dest FROM e
  UNION SELECT 'Season', Season FROM e UNION SELECT 'Route', Route FROM e
)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "C") - 1 AS INT) AS code
FROM lv WHERE level IS NOT NULL
"""

DAY_PART_LABEL_SQL = """
SELECT RecordId, DepTime,
  CASE WHEN CAST(floor(DepTime / 100) AS INT) % 24 < 12 THEN 'morning'
       WHEN CAST(floor(DepTime / 100) AS INT) % 24 < 18 THEN 'afternoon'
       WHEN CAST(floor(DepTime / 100) AS INT) % 24 < 21 THEN 'evening' ELSE 'night' END AS day_part
FROM flights WHERE DepTime IS NOT NULL
"""

HOLIDAY_FLAG_SQL = """
WITH d AS (
  SELECT holiday_date, string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name) AS names
  FROM holidays GROUP BY holiday_date
)
SELECT f.RecordId, make_date(f.Year, f.Month, f.DayofMonth) AS flight_date,
       CAST(d.names IS NOT NULL AS TINYINT) AS is_holiday, d.names AS holiday_names
FROM flights f LEFT JOIN d ON d.holiday_date = make_date(f.Year, f.Month, f.DayofMonth)
"""

HOLIDAY_DELAY_MEANS_SQL = _SQL_BASE + """
, d AS (SELECT DISTINCT holiday_date FROM holidays)
SELECT e.Month, CAST(d.holiday_date IS NOT NULL AS TINYINT) AS is_holiday, count(*) AS flights,
       avg(ArrDelay) AS mean_delay
FROM e LEFT JOIN d ON d.holiday_date = make_date(e.Year, e.Month, e.DayofMonth)
GROUP BY ALL
"""

DEPARTURE_HOUR_DELAYS_SQL = _SQL_BASE + """
SELECT CAST(floor(CRSDepTime / 100) AS INT) % 24 AS hour, count(*) AS flights,
       avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay,
       avg(CASE WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) AS share_late
FROM e GROUP BY ALL
"""

HAUL_DELAY_MEANS_SQL = _SQL_BASE + """
SELECT CASE WHEN FlightDuration < 180 THEN 'short' WHEN FlightDuration <= 360 THEN 'medium'
            ELSE 'long' END AS haul,
       count(*) AS flights, avg(ArrDelay) AS mean_delay,
       avg(CASE WHEN FlightDuration <> 0 THEN Distance / FlightDuration END) AS mean_speed
FROM e GROUP BY ALL
"""

ORIGIN_DAYPART_DELAYS_SQL = _SQL_BASE + """
SELECT Origin,
  CASE WHEN dep_hour < 12 THEN 'morning' WHEN dep_hour < 18 THEN 'afternoon'
       WHEN dep_hour < 21 THEN 'evening' ELSE 'night' END AS day_part,
  count(*) AS flights, avg(TaxiOut) AS mean_taxi_out, avg(ArrDelay) AS mean_delay
FROM e GROUP BY ALL
"""

MONTHLY_DELAY_PERCENTILES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (RecordId) RecordId, Month, ArrDelay FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL
)
SELECT Month, count(*) AS flights, quantile_cont(ArrDelay, 0.5) AS p50,
       quantile_cont(ArrDelay, 0.9) AS p90, quantile_cont(ArrDelay, 0.99) AS p99
FROM r GROUP BY Month
"""

CARRIER_PERFORMANCE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (RecordId) * FROM flights),
u AS (
  SELECT *, Cancelled = 0 AND Diverted = 0 AND ArrDelay BETWEEN -120 AND 300 AS usable FROM r
)
SELECT UniqueCarrier, Month, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted,
       count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0) AS completed,
       avg(ArrDelay) FILTER (WHERE usable) AS mean_arr_delay,
       quantile_cont(ArrDelay, 0.5) FILTER (WHERE usable) AS median_arr_delay,
       avg(CASE WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) FILTER (WHERE usable) AS share_late
FROM u GROUP BY ALL
"""

DAILY_DELAY_SERIES_SQL = """
WITH r AS (SELECT DISTINCT ON (RecordId) * FROM flights),
d AS (
  SELECT make_date(Year, Month, DayofMonth) AS flight_date, count(*) AS flights,
         count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
         avg(ArrDelay) FILTER (WHERE Cancelled = 0 AND Diverted = 0
                                 AND ArrDelay BETWEEN -120 AND 300) AS mean_delay
  FROM r GROUP BY ALL
)
SELECT a.flight_date, a.flights, a.cancelled, a.mean_delay,
       (SELECT avg(b.mean_delay) FROM d b
        WHERE b.flight_date BETWEEN a.flight_date - INTERVAL 6 DAY AND a.flight_date) AS mean_delay_7d
FROM d a
"""

ROUTE_DELAY_PROFILE_SQL = _SQL_BASE + """
, rm AS (SELECT Origin, Dest, min(Distance) AS d FROM flights
         WHERE Distance IS NOT NULL AND NOT isnan(Distance) GROUP BY ALL),
filled AS (
  SELECT e.*, coalesce(CASE WHEN NOT isnan(e.Distance) THEN e.Distance END, a.d, b.d) AS fd
  FROM e LEFT JOIN rm a ON a.Origin = e.Origin AND a.Dest = e.Dest
         LEFT JOIN rm b ON b.Origin = e.Dest AND b.Dest = e.Origin
), agg AS (
  SELECT Route, Origin, Dest, count(*) AS flights, min(fd) AS distance,
         avg(FlightDuration) AS mean_duration, avg(ArrDelay) AS mean_delay,
         quantile_cont(ArrDelay, 0.9) AS p90_delay
  FROM filled GROUP BY ALL
)
SELECT agg.Route, agg.Origin, agg.Dest, flights, distance, mean_duration,
       (SELECT avg(agg.distance / f.FlightDuration) FROM filled f
         WHERE f.Route = agg.Route AND f.FlightDuration > 0) AS mean_speed,
       mean_delay, p90_delay
FROM agg
"""

REFERENCE_SQL = {
    "exploration_clean_flights": EXPLORATION_CLEAN_FLIGHTS_SQL,
    "segment_delay_means": SEGMENT_DELAY_MEANS_SQL,
    "factor_delay_means": FACTOR_DELAY_MEANS_SQL,
    "calendar_value_counts": CALENDAR_VALUE_COUNTS_SQL,
    "calendar_count_bands": CALENDAR_COUNT_BANDS_SQL,
    "arrival_delay_summary": ARRIVAL_DELAY_SUMMARY_SQL,
    "delay_tail_share": DELAY_TAIL_SHARE_SQL,
    "delay_box_stats": DELAY_BOX_STATS_SQL,
    "delay_density_curve": DELAY_DENSITY_CURVE_SQL,
    "category_levels": CATEGORY_LEVELS_SQL,
    "day_part_label": DAY_PART_LABEL_SQL,
    "holiday_flag": HOLIDAY_FLAG_SQL,
    "holiday_delay_means": HOLIDAY_DELAY_MEANS_SQL,
    "departure_hour_delays": DEPARTURE_HOUR_DELAYS_SQL,
    "haul_delay_means": HAUL_DELAY_MEANS_SQL,
    "origin_daypart_delays": ORIGIN_DAYPART_DELAYS_SQL,
    "monthly_delay_percentiles": MONTHLY_DELAY_PERCENTILES_SQL,
    "carrier_performance_summary": CARRIER_PERFORMANCE_SUMMARY_SQL,
    "daily_delay_series": DAILY_DELAY_SERIES_SQL,
    "route_delay_profile": ROUTE_DELAY_PROFILE_SQL,
}
