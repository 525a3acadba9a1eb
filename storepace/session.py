"""Session settings and shared folders.

Intermediate tables, checkpoints and saved models go under the folder the
cluster names in ``spark.checkpoint.dir``: a shared location every
executor can read, so lineage cut there survives the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset.

    On a cluster an unset folder is an error: a machine-local temporary
    folder would not survive executor loss.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storepace-ckpt-"))
    return sc.getCheckpointDir()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables and models under the shared checkpoint location."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # Spark puts checkpoints in a per-application subfolder of the one set.
        root = os.path.dirname(_strip_scheme(ensure_checkpoint_dir(spark)).rstrip("/"))
    return os.path.join(_strip_scheme(root), "storepace", *parts)


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` once as Parquet under the shared work folder and read it
    back: a full lineage cut that a lost executor cannot undo, and a small
    plan for the many jobs that reuse the table."""
    path = work_dir(spark, "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def configure(spark: SparkSession) -> SparkSession:
    """Runtime settings the jobs rely on (all safe to set on a live session)."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def local_session(cores: int = 8, app: str = "storepace") -> SparkSession:
    """A local session for development and tests."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
