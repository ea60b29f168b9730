"""Reading the stored tables and finding a shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the scan because callers only
    select and filter."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None where nothing was stored yet; any
    other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh local folder is made and set as the session's checkpoint folder.  A
    cluster session without the setting is an error: a machine-local folder
    would not be visible to other executors."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sahmflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder.

    Jobs write their output tables here; nothing else is ever placed in it,
    and every call gets its own folder, so runs never collide."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
