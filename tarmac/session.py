"""Session helpers: the shared work folder and table loading.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting uses a folder under the system temporary folder, so tests and
notebooks work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}


def _session_key(spark: SparkSession) -> int:
    return id(spark.sparkContext)


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables and checkpoints that jobs write.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, everything runs on this machine, so a fixed folder under
    the system temporary folder is used (saved models stay findable across
    processes) and registered as the context's checkpoint folder.  A cluster
    session without the setting is an error, because a machine-local folder
    is not shared.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        configured = configured.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster")
    key = _session_key(spark)
    if key not in _LOCAL_WORK_DIRS:
        root = os.path.join(tempfile.gettempdir(), "tarmac-work")
        os.makedirs(root, exist_ok=True)
        _LOCAL_WORK_DIRS[key] = root
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return _LOCAL_WORK_DIRS[key]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of one job, under :func:`work_dir`."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
