"""The 14-slot feature vector and the preparation fitted once for training and scoring.

Row preparation (aircraft join, plane age, clock minutes, zero-fill) is a
pure function of each row, applied identically to training rows, stored
flights and uploaded rows.  The fitted part, category codes and scale
factors, lives in one MLlib ``PipelineModel`` that is saved with the model,
so a flight gets the same vector whichever path scores it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import minutes_since_midnight
from tarmac.operators import cleaning
from tarmac.operators.joins import enrich_aircraft
from tarmac.schemas import CATEGORY_COLUMNS, FEATURE_SLOTS, LABEL, SCALED_INPUTS

# Numeric inputs whose nulls become 0 before assembling.
ZERO_FILLED = ["Month", "DayofMonth", "DayOfWeek", "PlaneAgeYears", "CRSArrTime",
               "DepDelay", "TaxiOut", "CRSElapsedTime", "Distance", "DepMinutes",
               "CRSDepMinutes"]

# Columns packed before slicing: unscaled features, then the scaled block.
_UNSCALED = ["Month", "DayofMonth", "DayOfWeek", "OriginIndex", "PlaneAgeYears",
             "PlaneModelIndex", "CRSArrTime", "UniqueCarrierIndex", "DepDelay", "TaxiOut"]
_SCALED_NAMES = [f"{c}Scaled" for c in SCALED_INPUTS]
_PACKED = _UNSCALED + _SCALED_NAMES
# Position in the packed vector of each feature slot, in slot order.
SLOT_INDICES = [_PACKED.index(name) for name in FEATURE_SLOTS]

FEATURES = "features"


def prepare_rows(rows: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Join complete aircraft records and derive plane age and clock minutes.

    PlaneYear text that is not an integer gives a null age; every numeric
    input's null then becomes 0.  The label is carried through untouched.
    """
    joined = enrich_aircraft(rows, aircraft)
    built = F.col("PlaneYear").try_cast("int")
    out = joined.withColumns({
        "PlaneAgeYears": (F.col("Year") - built).cast("int"),
        "DepMinutes": minutes_since_midnight("DepTime"),
        "CRSDepMinutes": minutes_since_midnight("CRSDepTime"),
    })
    out = out.withColumns({c: F.col(c).cast("double") for c in ZERO_FILLED})
    return out.fillna(0.0, subset=ZERO_FILLED)


def training_rows(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Training rows: one per (record, complete aircraft record), completed, label in (-120, 300)."""
    base = cleaning.trim_outliers(cleaning.completed_flights(flights), LABEL, inclusive=False)
    return prepare_rows(cleaning.one_per_record(base), aircraft)


def preparation_pipeline() -> Pipeline:
    """Unfitted stages: frequency codes, deviation scaling, and the ordered vector.

    Codes follow falling frequency with ties by label; a value never seen in
    fitting (or null) gets the code n.  Scaling divides by the sample
    deviation without centring; a constant column becomes 0.
    """
    indexer = StringIndexer(inputCols=CATEGORY_COLUMNS,
                            outputCols=[f"{c}Index" for c in CATEGORY_COLUMNS],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    raw = VectorAssembler(inputCols=SCALED_INPUTS, outputCol="_raw_scaled")
    scaler = StandardScaler(inputCol="_raw_scaled", outputCol="_scaled", withMean=False,
                            withStd=True)
    packed = VectorAssembler(inputCols=_UNSCALED + ["_scaled"], outputCol="_packed")
    slicer = VectorSlicer(inputCol="_packed", outputCol=FEATURES, indices=SLOT_INDICES)
    return Pipeline(stages=[indexer, raw, scaler, packed, slicer])


def fit_preparation(rows: DataFrame) -> PipelineModel:
    """Fit codes and scale factors on prepared training rows (two aggregation passes)."""
    return preparation_pipeline().fit(rows)


def category_labels(prep: PipelineModel) -> dict[str, list[str]]:
    """Fitted labels per category column, in code order."""
    indexer = prep.stages[0]
    return dict(zip(CATEGORY_COLUMNS, indexer.labelsArray))


def scale_deviations(prep: PipelineModel) -> dict[str, float]:
    """Fitted sample deviation per scaled input."""
    return dict(zip(SCALED_INPUTS, prep.stages[2].std.toArray().tolist()))


def category_arity(prep: PipelineModel) -> int:
    """Largest number of codes of a category feature, the unseen code included."""
    return max(len(labels) for labels in category_labels(prep).values()) + 1


def with_slot_columns(df: DataFrame) -> DataFrame:
    """Add the 14 slots as double columns taken from the ``features`` vector."""
    arr = vector_to_array(F.col(FEATURES))
    return df.withColumn("_slots", arr).withColumns(
        {name: F.col("_slots")[i] for i, name in enumerate(FEATURE_SLOTS)}).drop("_slots")


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop("_raw_scaled", "_scaled", "_packed")
