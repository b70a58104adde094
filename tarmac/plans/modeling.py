"""Training-side queries: feature table, codes, scaling, splits, models and tuning.

The feature table is built once per query from flights and aircraft: rows
are prepared, the preparation pipeline is fitted on them, and the result is
persisted while models are fitted on it.  Tuning runs are saved to the model
registry and reused by later queries of the same session on the same input.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.metrics import mae, mape, r2, rmse
from tarmac.modeling import features as fx
from tarmac.modeling import registry, splits, training
from tarmac.modeling.tree_tables import depth_table, with_depth_predictions
from tarmac.operators import cleaning
from tarmac.operators.joins import encode_by_dictionary
from tarmac.operators.numbering import number_rows
from tarmac.schemas import CATEGORY_COLUMNS, FAMILIES, FEATURE_SLOTS, LABEL, SCALED_INPUTS
from tarmac.session import read_table, run_dir
from tarmac.sources.dictionaries import write_dictionary

TRAINING_COLUMNS = ["RecordId", "TailNum"] + FEATURE_SLOTS + [LABEL]

# The usual setting of each model family, used where nothing is tuned.
SETTINGS = {
    "linear": training.Candidate("linear", {"regParam": 0.01, "elasticNetParam": 0.0}),
    "tree": training.Candidate("tree", {"maxDepth": 10, "maxBins": 300}),
    "boosted": training.Candidate("boosted", {"maxDepth": 7, "maxBins": 400}),
    "forest": training.Candidate("forest", {"maxDepth": 10, "numTrees": 20, "maxBins": 400}),
}


def training_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.training_rows(read_table(spark, tables_dir, "flights"),
                            read_table(spark, tables_dir, "aircraft"))


# Rows in a partition of the feature table while models are fitted, in a small table and in
# what a large one has beyond that.  Every partition sends statistics of all tree nodes, so
# their number must grow much slower than the table.  Forests draw their samples per partition,
# so other values give another (equally good) forest.
FIT_ROWS = 50_000
FIT_ROWS_MORE = 4_000_000
FIT_PARTITIONS = 24

# What models, their preparation and reports need of a training row.
MODEL_INPUTS = ["RecordId", "TailNum", "Dest", *CATEGORY_COLUMNS, *fx.ZERO_FILLED, LABEL]
MODEL_COLUMNS = ["RecordId", "TailNum", "Dest", *CATEGORY_COLUMNS, LABEL, fx.FEATURES]


def fit_partitions(rows: int) -> int:
    """Partitions for fitting on so many rows."""
    return min(rows // FIT_ROWS + 1, FIT_PARTITIONS + rows // FIT_ROWS_MORE)


def in_fixed_order(df: DataFrame, rows: int) -> DataFrame:
    """Deal rows to partitions by record id and sort them, whatever the cluster's size."""
    return (df.repartition(fit_partitions(rows), "RecordId")
            .sortWithinPartitions("RecordId", vector_to_array(F.col(fx.FEATURES))))


def feature_table(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fitted preparation and the persisted feature rows, with ``side`` and ``fold``.

    The prepared rows are persisted while the preparation is fitted (one
    pass for the codes, one for the deviations) and replaced by the
    persisted feature rows afterwards.  Both hold only the columns that
    models and reports use.
    """
    rows = training_input(spark, tables_dir).select(*MODEL_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    prep = fx.fit_preparation(rows)
    feats = prep.transform(rows).select(*MODEL_COLUMNS)
    feats = in_fixed_order(feats, rows.count())
    feats = splits.with_fold(splits.with_side(feats)).persist(StorageLevel.MEMORY_AND_DISK)
    feats.count()
    rows.unpersist()
    return prep, feats


# ------------------------------------------------------------- feature build

def write_dictionaries(codes: DataFrame, out: str) -> None:
    """One headed ``label,index`` CSV folder per category column."""
    for name in CATEGORY_COLUMNS:
        write_dictionary(codes.filter(F.col("column_name") == name), f"{out}/{name}")


def frequency_codes(rows: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, label, frequency, index``: codes by falling frequency, ties by label."""
    long = rows.select(*cols).unpivot([], cols, "column_name", "label")
    counts = long.filter(F.col("label").isNotNull()).groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("frequency"))
    # Ordered within a column over its distinct labels only.
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), "label")
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def category_code_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of origin, carrier and aircraft model by falling frequency; writes dictionaries."""
    codes = frequency_codes(training_input(spark, tables_dir), CATEGORY_COLUMNS)
    out = run_dir(spark, "category_dictionaries")
    codes.write.parquet(f"{out}/codes")
    saved = spark.read.parquet(f"{out}/codes")
    write_dictionaries(saved, out)
    return saved.select("column_name", "label", "frequency", "index")


def training_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-slot feature table; writes it, the dictionaries and the fitted preparation."""
    prep, feats = feature_table(spark, tables_dir)
    out = registry.new_preparation(spark, tables_dir)
    table = fx.with_slot_columns(feats).select(*TRAINING_COLUMNS, fx.FEATURES)
    table.write.parquet(f"{out}/features")
    prep.write().save(f"{out}/preparation")
    labels = fx.category_labels(prep)
    codes = spark.createDataFrame(
        [(c, lab, i) for c, labs in labels.items() for i, lab in enumerate(labs)],
        "column_name string, label string, index int")
    write_dictionaries(codes, f"{out}/dictionaries")
    feats.unpersist()
    return spark.read.parquet(f"{out}/features").select(*TRAINING_COLUMNS)


def feature_scaling_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation and scale factor of each scaled input over the training rows."""
    rows = training_input(spark, tables_dir)
    wide = rows.agg(F.count(F.lit(1)).alias("n"),
                    *[F.stddev_samp(c).alias(c) for c in SCALED_INPUTS])
    pairs = ", ".join(f"'{c}', {c}" for c in SCALED_INPUTS)
    long = wide.selectExpr("n", f"stack({len(SCALED_INPUTS)}, {pairs}) as (feature, std)")
    return long.select("feature", "n", "std",
                       F.when(F.col("std") != 0, 1.0 / F.col("std")).otherwise(0.0)
                       .alias("factor"))


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every training row, fixed by its record id."""
    return splits.with_side(training_input(spark, tables_dir)).select("RecordId", "side")


# ------------------------------------------------------------- single models

def _side_report(spark: SparkSession, tables_dir: str, candidate: training.Candidate) -> DataFrame:
    prep, feats = feature_table(spark, tables_dir)
    train = feats.filter(F.col("side") == "train")
    scale = training.penalty_scale(train)
    model = training.make_estimator(candidate, scale, fx.category_arity(prep)).fit(train)
    mean = float(train.agg(F.avg(LABEL)).first()[0])
    return training.side_errors(model, feats, mean)


def linear_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the ridge fit (penalty 0.01) on the training side."""
    prep, feats = feature_table(spark, tables_dir)
    train = feats.filter(F.col("side") == "train")
    model = training.make_estimator(SETTINGS["linear"], training.penalty_scale(train),
                                    fx.category_arity(prep)).fit(train)
    rows = [(name, float(w)) for name, w in zip(FEATURE_SLOTS, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def decision_tree_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree of depth 10 (300 bins, raised to the category count): error per side."""
    return _side_report(spark, tables_dir, SETTINGS["tree"])


def tree_depth_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves and error per side of the depth-10 tree when cut at each depth, from one fit."""
    prep, feats = feature_table(spark, tables_dir)
    tree = training.make_estimator(SETTINGS["tree"], 1.0, fx.category_arity(prep)).fit(
        feats.filter(F.col("side") == "train"))
    table = depth_table(spark, tree)
    scored = with_depth_predictions(tree, feats.select("side", LABEL, fx.FEATURES), table, "by_depth")
    depths = range(len(table.leaves))
    errors = {row["side"]: row for row in scored.groupBy("side").agg(
        *[rmse(LABEL, F.get("by_depth", F.lit(d))).alias(f"d{d}") for d in depths]).collect()}
    feats.unpersist()
    rows = [(d, table.leaves[d], *[errors[side][f"d{d}"] if side in errors else None for side in ("train", "test")])
            for d in depths]
    return spark.createDataFrame(rows, "depth int, leaves bigint, train_rmse double, test_rmse double")


def boosted_trees_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty depth-7 boosted trees, step 0.1: error per side."""
    return _side_report(spark, tables_dir, SETTINGS["boosted"])


def shuffled_errors(model: Model, rows: DataFrame) -> dict[str, float]:
    """Error of the model on ``rows``, as they are (key "") and with one feature at a time shuffled.

    Every row takes the feature's value from a partner row; each row is partner once.
    """
    rows = rows.select("RecordId", LABEL, vector_to_array(fx.FEATURES).alias("own"))
    keys = ["RecordId", "own"]
    partners = number_rows(rows, keys, "place", seed=1).select("place", F.col("own").alias("other"))
    both = number_rows(rows, keys, "place").join(partners, "place")
    variants = [F.struct(F.lit("").alias("feature"), F.col("own").alias("slots"))] + [
        F.struct(F.lit(name).alias("feature"), F.array(
            *[F.col("other" if i == slot else "own")[i] for i in range(len(FEATURE_SLOTS))]).alias("slots"))
        for slot, name in enumerate(FEATURE_SLOTS)]
    tested = both.select(LABEL, F.explode(F.array(*variants)).alias("v")).select(
        LABEL, "v.feature", array_to_vector("v.slots").alias(fx.FEATURES))
    return dict(model.transform(tested).groupBy("feature").agg(rmse(LABEL, "prediction")).collect())


def delay_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the boosted trees' test error grows when a feature's values are shuffled."""
    prep, feats = feature_table(spark, tables_dir)
    model = training.make_estimator(SETTINGS["boosted"], 1.0, fx.category_arity(prep)).fit(
        feats.filter(F.col("side") == "train"))
    errors = shuffled_errors(model, feats.filter(F.col("side") == "test"))
    feats.unpersist()
    whole = errors.pop("", None)
    # The order of a sum changes its last digits; that is no increase.
    errors = {name: whole if math.isclose(error, whole, rel_tol=1e-12) else error for name, error in errors.items()}
    ranked = sorted(FEATURE_SLOTS, key=lambda name: -errors[name]) if errors else []
    return spark.createDataFrame([(name, whole, errors[name], errors[name] - whole, rank)
                                  for rank, name in enumerate(ranked, start=1)],
                                 "feature string, rmse double, shuffled_rmse double, increase double, rank int")


def random_forest_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty seeded trees of depth 10: error per side."""
    return _side_report(spark, tables_dir, SETTINGS["forest"])


def cross_validated_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fold validation RMSE of the ridge setting under keyed 5-fold cross-validation."""
    prep, feats = feature_table(spark, tables_dir)
    train = feats.filter(F.col("side") == "train")
    est = training.make_estimator(SETTINGS["linear"], training.penalty_scale(train), fx.category_arity(prep))
    rows = training.per_fold_rmse(train, est)
    return spark.createDataFrame(rows, "fold int, rows bigint, rmse double")


# ------------------------------------------------------------- tuning

def tune_families(spark: SparkSession, tables_dir: str,
                  candidates: list[training.Candidate] | None = None) -> str:
    """Cross-validate all 39 candidates (or those given), refit each family's best, save the winner.

    Returns the registry folder of the run.  The winner is the family with
    the lowest mean cross-validated RMSE (earlier family on ties); it is
    saved with its fitted preparation as one PipelineModel, and every
    family's result is appended to the run log.
    """
    candidates = candidates or training.all_candidates()
    prep, feats = feature_table(spark, tables_dir)
    train = feats.filter(F.col("side") == "train")
    test = feats.filter(F.col("side") == "test")
    scale = training.penalty_scale(train)
    arity = fx.category_arity(prep)
    scores = training.cross_validate_candidates(
        train, candidates, scale, arity, f"{registry.models_root(spark, tables_dir, candidates)}/scores/folds")
    cand_rows, best = [], {}
    for family in FAMILIES:
        members = [(c, s) for c, s in zip(candidates, scores) if c.family == family]
        if members:
            best_i = min(range(len(members)), key=lambda i: (members[i][1], i))
            best[family] = members[best_i]
            cand_rows += [(family, c.text, s, i == best_i) for i, (c, s) in enumerate(members)]
    models = training.fit_side_by_side(train, [c for c, _ in best.values()], scale, arity)
    board = [(family, c.text, cv_rmse, float(models[c].transform(test).agg(rmse(LABEL, "prediction")).first()[0]))
             for family, (c, cv_rmse) in best.items()]
    winner = min(range(len(board)), key=lambda i: (board[i][2], i))
    leaderboard = spark.createDataFrame(
        [(f, p, cv, ho, i == winner, rank) for i, (f, p, cv, ho) in enumerate(board)
         for rank in [1 + sorted(range(len(board)), key=lambda j: (board[j][2], j)).index(i)]],
        "family string, params string, cv_rmse double, holdout_rmse double, "
        "is_best boolean, rank int")
    cand_df = spark.createDataFrame(
        cand_rows, "family string, params string, mean_rmse double, is_family_best boolean")
    champion = PipelineModel(stages=list(prep.stages) + [models[best[board[winner][0]][0]]])
    run = registry.new_run(spark, tables_dir, candidates)
    registry.save_run(run, champion, board[winner][0], leaderboard, cand_df)
    registry.append_run_log(spark, tables_dir, candidates, leaderboard.withColumn("run", F.lit(run)))
    feats.unpersist()
    return run


def tuned_run(spark: SparkSession, tables_dir: str, reuse: bool = True) -> str:
    """The newest saved tuning run for this input and grid, tuning first if there is none."""
    run = registry.latest_run(spark, tables_dir, training.all_candidates()) if reuse else None
    return run or tune_families(spark, tables_dir)


def model_training_selection(spark: SparkSession, tables_dir: str,
                             retrain: bool = False) -> DataFrame:
    """Tune the four families, save the lowest-error one, report each family.

    Tuning is seeded and keyed, so for an unchanged input (same files, same
    library version) the newest saved run is the result; ``retrain`` forces
    a new run.
    """
    run = tuned_run(spark, tables_dir, reuse=not retrain)
    return spark.read.parquet(f"{run}/leaderboard").select(
        "family", "params", "cv_rmse", "holdout_rmse", "is_best")


def hyperparameter_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated RMSE of every candidate of the four grids."""
    run = tuned_run(spark, tables_dir)
    return spark.read.parquet(f"{run}/candidates")


def champion_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard ranks; the saved model is the rank-1 family's."""
    run = tuned_run(spark, tables_dir)
    return spark.read.parquet(f"{run}/leaderboard").select(
        "family", "rank", "cv_rmse", "holdout_rmse")


def deployed_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """The saved champion for this input and its family name."""
    model = registry.load_model(tuned_run(spark, tables_dir))
    return model, registry.model_family(model)


# ------------------------------------------------------------- one-hot

ONE_HOT_COLUMNS = ["UniqueCarrier", "Origin", "Dest"]


def one_hot_stages(cols: list[str]) -> list:
    """Frequency codes and drop-last one-hot vectors (last level is the reference)."""
    indexer = StringIndexer(inputCols=cols, outputCols=[f"{c}_code" for c in cols],
                            stringOrderType="frequencyDesc", handleInvalid="error")
    encoder = OneHotEncoder(inputCols=[f"{c}_code" for c in cols],
                            outputCols=[f"{c}_onehot" for c in cols], dropLast=True)
    return [indexer, encoder]


def one_hot_design(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and one-hot width of carrier, origin and destination for each record."""
    from pyspark.ml import Pipeline

    from tarmac.plans.exploration import exploration_rows

    rows = exploration_rows(spark, tables_dir).select("RecordId", *ONE_HOT_COLUMNS)
    coded = Pipeline(stages=one_hot_stages(ONE_HOT_COLUMNS)).fit(rows).transform(rows)
    parts = [coded.select("RecordId", F.lit(c).alias("column_name"),
                          F.col(f"{c}_code").cast("int").alias("level_index"),
                          F.size(vector_to_array(F.col(f"{c}_onehot"))).cast("int").alias("width"))
             for c in ONE_HOT_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_hot_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge model with one-hot carrier, origin and destination: error per side."""
    from pyspark.ml import Pipeline

    prep, feats = feature_table(spark, tables_dir)
    slots = fx.with_slot_columns(feats)
    hot = Pipeline(stages=one_hot_stages(ONE_HOT_COLUMNS)).fit(slots)
    coded = hot.transform(slots)
    inputs = []
    for name in FEATURE_SLOTS:
        if name == "OriginIndex":
            inputs.append("Origin_onehot")
        elif name == "UniqueCarrierIndex":
            inputs.append("UniqueCarrier_onehot")
        else:
            inputs.append(name)
    inputs.append("Dest_onehot")
    design = VectorAssembler(inputCols=inputs, outputCol="design").transform(coded)
    train = design.filter(F.col("side") == "train")
    from pyspark.ml.regression import LinearRegression

    scale = training.penalty_scale(train)
    model = LinearRegression(featuresCol="design", labelCol=LABEL,
                             **training.linear_penalty(0.01, 0.0, scale),
                             standardization=True).fit(train)
    mean = float(train.agg(F.avg(LABEL)).first()[0])
    return training.side_errors(model, design, mean)


# ------------------------------------------------------------- baselines and dictionaries

def naive_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of departure delay as the arrival-delay forecast, as is and floored at 0, per carrier."""
    flights = read_table(spark, tables_dir, "flights")
    rows = cleaning.trim_outliers(cleaning.completed_flights(flights), LABEL, inclusive=False)
    rows = cleaning.one_per_record(rows.filter(F.col("DepDelay").isNotNull()))
    variants = rows.select("UniqueCarrier", LABEL, F.col("DepDelay").alias("p")).withColumn(
        "variants", F.array(
            F.struct(F.lit("as_predicted").alias("variant"), F.col("p").alias("pred")),
            F.struct(F.lit("floored").alias("variant"),
                     F.when(F.col("p") < 0, 0.0).otherwise(F.col("p")).alias("pred"))))
    long = variants.select("UniqueCarrier", LABEL, F.inline("variants"))
    return long.groupBy("UniqueCarrier", "variant").agg(
        F.count(F.lit(1)).alias("n"), rmse(LABEL, "pred").alias("rmse"),
        r2(LABEL, "pred").alias("r2"), mae(LABEL, "pred").alias("mae"),
        mape(LABEL, "pred").alias("mape"), mape(LABEL, "pred", signed=True).alias("signed_mape"))


def saved_dictionary_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and carrier codes from saved dictionaries; unseen values get code n."""
    flights = read_table(spark, tables_dir, "flights").select("RecordId", "Origin", "UniqueCarrier")
    coded = encode_by_dictionary(flights, read_table(spark, tables_dir, "code_maps"),
                                 ["Origin", "UniqueCarrier"], unseen="keep")
    return coded.select("RecordId", "Origin", "OriginIndex", "UniqueCarrier", "UniqueCarrierIndex")



# ------------------------------------------------------------------ reference SQL
# DuckDB statements over tables registered under their names.

_SQL_TRAINING = """
WITH ca AS (
  SELECT * FROM aircraft
  WHERE TailNum IS NOT NULL AND AircraftType IS NOT NULL AND Manufacturer IS NOT NULL
    AND IssueDate IS NOT NULL AND PlaneModel IS NOT NULL AND Status IS NOT NULL
    AND PlaneEngineType IS NOT NULL AND PlaneYear IS NOT NULL
), base AS (
  SELECT DISTINCT ON (RecordId) * FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay > -120 AND ArrDelay < 300
), t AS (
  SELECT b.RecordId, b.TailNum, b.Origin, b.UniqueCarrier, ca.PlaneModel, b.ArrDelay,
    coalesce(CAST(b.Month AS DOUBLE), 0) AS Month,
    coalesce(CAST(b.DayofMonth AS DOUBLE), 0) AS DayofMonth,
    coalesce(CAST(b.DayOfWeek AS DOUBLE), 0) AS DayOfWeek,
    coalesce(CAST(b.Year - TRY_CAST(ca.PlaneYear AS INT) AS DOUBLE), 0) AS PlaneAgeYears,
    coalesce(CAST(b.CRSArrTime AS DOUBLE), 0) AS CRSArrTime,
    coalesce(b.DepDelay, 0) AS DepDelay, coalesce(b.TaxiOut, 0) AS TaxiOut,
    coalesce(b.CRSElapsedTime, 0) AS CRSElapsedTime, coalesce(b.Distance, 0) AS Distance,
    coalesce(CAST((60 * floor(b.DepTime / 100) + b.DepTime % 100) % 1440 AS DOUBLE), 0) AS DepMinutes,
    coalesce(CAST((60 * floor(b.CRSDepTime / 100) + b.CRSDepTime % 100) % 1440 AS DOUBLE), 0)
      AS CRSDepMinutes
  FROM base b JOIN ca USING (TailNum)
)
"""

_SQL_CODES = """
, long AS (
  SELECT 'Origin' AS column_name, Origin AS label FROM t
  UNION ALL SELECT 'UniqueCarrier', UniqueCarrier FROM t
  UNION ALL SELECT 'PlaneModel', PlaneModel FROM t
), codes AS (
  SELECT column_name, label, count(*) AS frequency FROM long WHERE label IS NOT NULL GROUP BY ALL
), coded AS (
  SELECT column_name, label, frequency,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label COLLATE "C")
         - 1 AS INT) AS index
  FROM codes
)
"""

CATEGORY_CODE_FIT_SQL = _SQL_TRAINING + _SQL_CODES + """
SELECT column_name, label, frequency, index FROM coded
"""


def _scaled(col: str) -> str:
    return (f"CASE WHEN stddev_samp({col}) OVER () = 0 THEN 0.0 "
            f"ELSE {col} / stddev_samp({col}) OVER () END")


TRAINING_FEATURE_BUILD_SQL = _SQL_TRAINING + _SQL_CODES + f"""
SELECT t.RecordId, t.TailNum, t.Month, t.DayofMonth, t.DayOfWeek,
  CAST(o.index AS DOUBLE) AS OriginIndex,
  {_scaled("t.DepMinutes")} AS DepMinutesScaled,
  t.PlaneAgeYears, CAST(m.index AS DOUBLE) AS PlaneModelIndex,
  {_scaled("t.CRSDepMinutes")} AS CRSDepMinutesScaled,
  t.CRSArrTime, CAST(u.index AS DOUBLE) AS UniqueCarrierIndex,
  {_scaled("t.CRSElapsedTime")} AS CRSElapsedTimeScaled,
  t.DepDelay, {_scaled("t.Distance")} AS DistanceScaled, t.TaxiOut, t.ArrDelay
FROM t
JOIN coded o ON o.column_name = 'Origin' AND o.label = t.Origin
JOIN coded u ON u.column_name = 'UniqueCarrier' AND u.label = t.UniqueCarrier
JOIN coded m ON m.column_name = 'PlaneModel' AND m.label = t.PlaneModel
"""

FEATURE_SCALING_FACTORS_SQL = _SQL_TRAINING + """
, s AS (
  SELECT 'DepMinutes' AS feature, count(*) AS n, stddev_samp(DepMinutes) AS std FROM t
  UNION ALL SELECT 'CRSDepMinutes', count(*), stddev_samp(CRSDepMinutes) FROM t
  UNION ALL SELECT 'CRSElapsedTime', count(*), stddev_samp(CRSElapsedTime) FROM t
  UNION ALL SELECT 'Distance', count(*), stddev_samp(Distance) FROM t
)
SELECT feature, n, std, CASE WHEN std <> 0 THEN 1.0 / std ELSE 0.0 END AS factor FROM s
"""

KEYED_TRAIN_TEST_SPLIT_SQL = _SQL_TRAINING + """
SELECT RecordId,
  CASE WHEN ((RecordId % 2147483647) * 48271) % 2147483647 % 100 < 20 THEN 'test'
       ELSE 'train' END AS side
FROM t
"""

NAIVE_FORECAST_METRICS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (RecordId) RecordId, UniqueCarrier, ArrDelay, DepDelay FROM flights
  WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay > -120 AND ArrDelay < 300
    AND DepDelay IS NOT NULL
), v AS (
  SELECT UniqueCarrier, 'as_predicted' AS variant, ArrDelay, DepDelay AS p FROM r
  UNION ALL
  SELECT UniqueCarrier, 'floored', ArrDelay, CASE WHEN DepDelay < 0 THEN 0.0 ELSE DepDelay END FROM r
)
SELECT UniqueCarrier, variant, count(*) AS n,
  sqrt(avg((p - ArrDelay) * (p - ArrDelay))) AS rmse,
  CASE WHEN var_pop(ArrDelay) <> 0
       THEN 1 - avg((p - ArrDelay) * (p - ArrDelay)) / var_pop(ArrDelay) END AS r2,
  avg(abs(p - ArrDelay)) AS mae,
  100 * avg(CASE WHEN ArrDelay <> 0 THEN abs(p - ArrDelay) / abs(ArrDelay) END) AS mape,
  100 * avg(CASE WHEN ArrDelay <> 0 THEN abs(p - ArrDelay) / ArrDelay END) AS signed_mape
FROM v GROUP BY ALL
"""

SAVED_DICTIONARY_ENCODING_SQL = """
WITH m AS (SELECT DISTINCT column_name, label, index FROM code_maps),
n AS (SELECT column_name, CAST(count(*) AS INT) AS n FROM m GROUP BY column_name)
SELECT f.RecordId, f.Origin,
  CAST(coalesce(o.index, (SELECT n FROM n WHERE column_name = 'Origin'), 0) AS INT) AS OriginIndex,
  f.UniqueCarrier,
  CAST(coalesce(u.index, (SELECT n FROM n WHERE column_name = 'UniqueCarrier'), 0) AS INT)
    AS UniqueCarrierIndex
FROM flights f
LEFT JOIN m o ON o.column_name = 'Origin' AND o.label = f.Origin
LEFT JOIN m u ON u.column_name = 'UniqueCarrier' AND u.label = f.UniqueCarrier
"""


def _one_hot_sql() -> str:
    from tarmac.plans.exploration import _SQL_BASE

    return _SQL_BASE + """
, long AS (
  SELECT RecordId, 'UniqueCarrier' AS column_name, UniqueCarrier AS level FROM e
  UNION ALL SELECT RecordId, 'Origin', Origin FROM e
  UNION ALL SELECT RecordId, 'Dest', Dest FROM e
), freq AS (
  SELECT column_name, level, count(*) AS k FROM long GROUP BY ALL
), coded AS (
  SELECT column_name, level,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY k DESC, level COLLATE "C") - 1 AS INT)
      AS level_index,
    CAST(count(*) OVER (PARTITION BY column_name) - 1 AS INT) AS width
  FROM freq
)
SELECT l.RecordId, l.column_name, c.level_index, c.width
FROM long l JOIN coded c USING (column_name, level)
"""


ONE_HOT_DESIGN_SQL = _one_hot_sql()

REFERENCE_SQL = {
    "category_code_fit": CATEGORY_CODE_FIT_SQL,
    "training_feature_build": TRAINING_FEATURE_BUILD_SQL,
    "feature_scaling_factors": FEATURE_SCALING_FACTORS_SQL,
    "keyed_train_test_split": KEYED_TRAIN_TEST_SPLIT_SQL,
    "naive_forecast_metrics": NAIVE_FORECAST_METRICS_SQL,
    "saved_dictionary_encoding": SAVED_DICTIONARY_ENCODING_SQL,
    "one_hot_design": ONE_HOT_DESIGN_SQL,
}
