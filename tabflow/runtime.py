"""Session-level helpers: where jobs write their tables and checkpoints.

Jobs never invent a machine-local folder on a cluster. Output goes below the
shared folder named by ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory). Only a local-mode session without that setting gets a
fresh private folder, so tests and interactive sessions work out of the box.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    path = spark.conf.get(_CONF_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"Set {_CONF_KEY} to a folder every executor can reach before running tabflow jobs"
            )
        # The setting itself is fixed once a session runs; the context keeps the folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabflow-"))
        path = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one written table or model."""
    run_id = time.strftime("%Y%m%d-%H%M%S") + "-" + uuid.uuid4().hex[:12]
    return f"{work_dir(spark)}/tabflow/{name}/{run_id}"


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and return the table read back.

    Reading back cuts the lineage, so later steps restart from the written
    files if an executor is lost instead of recomputing the whole job.
    """
    spark = df.sparkSession
    target = path or new_output_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
