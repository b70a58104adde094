"""Declared schemas and the flight preset: columns, bounds and model grids."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of an on-time flight file, in the usual file order, with the
# type each is read as.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "int"),
    ("CRSDepTime", "int"),
    ("ArrTime", "int"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "double"),
    ("CRSElapsedTime", "double"),
    ("AirTime", "double"),
    ("ArrDelay", "double"),
    ("DepDelay", "double"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "double"),
    ("TaxiIn", "double"),
    ("TaxiOut", "double"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "double"),
    ("WeatherDelay", "double"),
    ("NASDelay", "double"),
    ("SecurityDelay", "double"),
    ("LateAircraftDelay", "double"),
]

FLIGHT_COLUMN_NAMES = [name for name, _ in FLIGHT_COLUMNS]
FLIGHT_TYPES = dict(FLIGHT_COLUMNS)

# Stored flight records carry a record id in front of the file columns.
RECORD_COLUMNS: list[tuple[str, str]] = [("RecordId", "bigint")] + FLIGHT_COLUMNS

_SPARK_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(),
                "double": T.DoubleType(), "string": T.StringType()}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in columns])


FLIGHT_SCHEMA = struct_of(FLIGHT_COLUMNS)
RECORD_SCHEMA = struct_of(RECORD_COLUMNS)

# Columns known only after landing; a model of arrival delay at takeoff must
# not see them.
LEAKAGE_COLUMNS = [
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Tail numbers that stand for "no aircraft recorded".
JUNK_TAILS = ["0", "000000", "UNKNOW"]

LABEL = "ArrDelay"
# Label bounds for modelling (open) and exploration (closed).
LABEL_LOW = -120.0
LABEL_HIGH = 300.0

# Category columns coded by falling frequency.
CATEGORY_COLUMNS = ["Origin", "UniqueCarrier", "PlaneModel"]

# The four columns divided by their deviation before modelling.
SCALED_INPUTS = ["DepMinutes", "CRSDepMinutes", "CRSElapsedTime", "Distance"]

# The 14 feature slots, in model order.
FEATURE_SLOTS = [
    "Month", "DayofMonth", "DayOfWeek", "OriginIndex", "DepMinutesScaled",
    "PlaneAgeYears", "PlaneModelIndex", "CRSDepMinutesScaled", "CRSArrTime",
    "UniqueCarrierIndex", "CRSElapsedTimeScaled", "DepDelay", "DistanceScaled",
    "TaxiOut",
]

# Model families in their tie-breaking order, with the tuning grids.
FAMILIES = ["linear", "tree", "boosted", "forest"]
GRIDS: dict[str, dict[str, list]] = {
    "linear": {"regParam": [0.01, 0.1, 1.0], "elasticNetParam": [0.0, 0.5, 1.0]},
    "tree": {"maxDepth": [3, 5, 10], "maxBins": [300, 400]},
    "boosted": {"maxDepth": [3, 5, 7], "maxBins": [300, 400]},
    "forest": {"maxDepth": [3, 5, 10], "numTrees": [50, 100, 200], "maxBins": [300, 400]},
}
# Settings of the families that are not tuned.
FIXED_PARAMS: dict[str, dict] = {
    "linear": {},
    "tree": {},
    "boosted": {"maxIter": 20, "stepSize": 0.1, "lossType": "squared"},
    "forest": {},
}
SEED = 42
