"""Spark session and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lexiclass") -> SparkSession:
    """A session with the settings these jobs are planned for.

    AQE re-plans joins and coalesces partitions at runtime, and its skew-join rule
    splits a hot key's partition. Streaming state lives in RocksDB (on disk, not on
    the JVM heap); the UI stays off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's ``spark.checkpoint.dir``.

    Stored models, written tables and streaming checkpoints live below it. They survive the loss
    of any executor, and a later session with the same setting finds them. Where the setting is
    absent, the folder given to ``setCheckpointDir`` counts. Without either, a local session gets a
    folder of its own, and a cluster an error, as a folder chosen here would not be shared.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    if named:
        return named.rstrip("/")
    if not sc.getCheckpointDir() and re.match(r"local(\[|$)", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexiclass-"))
    if not sc.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]  # below it lies one folder per session


def job_dir(spark: SparkSession, name: str, unique: bool = False) -> str:
    """A folder for one job's outputs below the shared folder."""
    base = f"{shared_dir(spark)}/lexiclass/{name}"
    return f"{base}/{uuid.uuid4().hex}" if unique else base


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder, cutting its lineage.

    The folder is the session's ``spark.checkpoint.dir`` (see :func:`shared_dir`), so the
    materialised rows survive the loss of the executors that computed them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
