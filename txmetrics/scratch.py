"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from txmetrics import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def _application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, initialising it if needed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not shared_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="txmetrics-"))
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder scoped to the application's lifetime."""
    path = f"{_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    files.make_temp_folder(spark, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, preserving partitioning and order."""
    _application_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise `rows` as Parquet so that downstream reads scan only the data they need."""
    path = create_scratch_folder(rows.sparkSession, purpose)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
