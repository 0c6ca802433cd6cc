"""Spark session settings and shared storage for jobs that keep state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: zone-less times are read and shown in UTC, and
# adaptive execution re-plans joins and partition counts from the sizes it
# measures at run time (broadcasting small per-station statistics,
# coalescing small shuffles, splitting skewed partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "stationframe", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line runs and tests)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for state, checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``.  Only when it is unset
    and Spark runs in local mode is a private folder created and registered
    as the checkpoint directory; on a cluster an unset setting is an error,
    since a machine-local folder would be invisible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stateful jobs")
    path = tempfile.mkdtemp(prefix="stationframe-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A Parquet table that an earlier run may have stored; None if there is none yet.

    Every other failure to read is raised, so that a damaged or unreachable table
    is never taken for an empty one.
    """
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
