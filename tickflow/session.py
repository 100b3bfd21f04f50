"""Spark session defaults and the shared work folder for jobs.

Jobs that checkpoint or materialize intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a cluster).  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings of local sessions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def job_session(app_name: str) -> SparkSession:
    """The session of a submitted job: master, partitions and memory are the cluster's; times are UTC."""
    return SparkSession.builder.appName(app_name).config("spark.sql.session.timeZone", "UTC").getOrCreate()


def local_session(cores: int | str = "*", app_name: str = "tickflow", extra: dict | None = None) -> SparkSession:
    """A local session with the package defaults, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialized intermediates.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session with neither set gets a new temporary folder, which
    is then registered as its checkpoint folder; on a cluster the setting is
    required, since task-local disks do not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="tickflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def keeping_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, whose session now reads JSON objects that repeat a key as variants, too: the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df
