"""Session helpers: building a local session and finding the checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "mesura", extra: dict | None = None) -> SparkSession:
    """A session with AQE on, the web UI off and UTC timestamps.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.caseSensitive", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("MESURA_DRIVER_MEMORY", "16g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    On a cluster this must be set by the cluster (a folder every executor can
    reach).  Only when it is unset, as in a local session, a fresh local folder
    is created and recorded in the session so that later calls agree.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="mesura-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for a written intermediate table."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, *owner: str) -> str:
    """The sub-folder of the checkpoint folder that ``name`` has for an owner, such as a data folder; always the same one."""
    import hashlib

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{hashlib.sha256('|'.join(owner).encode()).hexdigest()[:16]}"
