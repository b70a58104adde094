"""Where fitted models and their leaderboards live.

Each training run writes a new folder ``<work>/models/<input and grid key>/runs/<run id>``
holding the saved ``PipelineModel`` (preparation stages plus the
regressor), the leaderboard and the candidate scores.  Nothing is
overwritten: the newest complete run is the deployed one.  A run log table
collects every family's result across runs (append only).
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import CATEGORY_COLUMNS, FIXED_PARAMS, SEED
from tarmac.session import list_dirs, path_exists, work_dir


def input_fingerprint(spark: SparkSession, tables_dir: str,
                      tables: tuple[str, ...] = ("flights", "aircraft")) -> str:
    """Key of the training input: table paths with their sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    from tarmac import __version__

    parts = [__version__]
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{t}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path) if fs.exists(path) else None
        status = fs.getFileStatus(path) if fs.exists(path) else None
        parts.append(f"{path.toString()}:{summary.getLength() if summary else -1}:"
                     f"{status.getModificationTime() if status else -1}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def models_root(spark: SparkSession, tables_dir: str, candidates: list) -> str:
    """Folder of the runs that tuned these candidates on this input."""
    grid = "|".join([f"{c.family}:{c.text}" for c in candidates] + [repr(FIXED_PARAMS), str(SEED)])
    return (f"{work_dir(spark)}/models/{input_fingerprint(spark, tables_dir)}-"
            f"{hashlib.sha1(grid.encode()).hexdigest()[:8]}")


def new_run(spark: SparkSession, tables_dir: str, candidates: list) -> str:
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{models_root(spark, tables_dir, candidates)}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


def save_run(run: str, model: PipelineModel, family: str, leaderboard: DataFrame,
             candidates: DataFrame | None = None) -> None:
    """Save the deployed model first, then the tables; the leaderboard marks completion."""
    model.write().save(f"{run}/model")
    if candidates is not None:
        candidates.write.parquet(f"{run}/candidates")
    leaderboard.write.parquet(f"{run}/leaderboard")


def latest_run(spark: SparkSession, tables_dir: str, candidates: list) -> str | None:
    root = f"{models_root(spark, tables_dir, candidates)}/runs"
    for name in reversed(list_dirs(spark, root)):
        run = f"{root}/{name}"
        if path_exists(spark, f"{run}/leaderboard/_SUCCESS"):
            return run
    return None


def _preparations(spark: SparkSession, tables_dir: str) -> str:
    return f"{work_dir(spark)}/models/{input_fingerprint(spark, tables_dir)}-preparation"


def new_preparation(spark: SparkSession, tables_dir: str) -> str:
    """A new folder for the feature table, the fitted preparation and, written last, the dictionaries."""
    return f"{_preparations(spark, tables_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_preparation(spark: SparkSession, tables_dir: str) -> str | None:
    """The newest folder from :func:`new_preparation` that was written to its end."""
    root = _preparations(spark, tables_dir)
    for name in reversed(list_dirs(spark, root)):
        if path_exists(spark, f"{root}/{name}/dictionaries/{CATEGORY_COLUMNS[-1]}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def load_model(run: str) -> PipelineModel:
    return PipelineModel.load(f"{run}/model")


def model_family(model: PipelineModel) -> str:
    """Family name of a saved model, from its last stage."""
    last = type(model.stages[-1]).__name__
    return {"LinearRegressionModel": "linear", "DecisionTreeRegressionModel": "tree",
            "GBTRegressionModel": "boosted", "RandomForestRegressionModel": "forest"}.get(last, last)


def append_run_log(spark: SparkSession, tables_dir: str, candidates: list, leaderboard: DataFrame) -> None:
    leaderboard.write.mode("append").parquet(f"{models_root(spark, tables_dir, candidates)}/run_log")
