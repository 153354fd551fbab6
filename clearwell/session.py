"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "clearwell", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for.

    On a cluster, build the session with spark-submit instead and keep the
    same settings: UTC session time zone, adaptive execution with skew
    handling, and a shared ``spark.checkpoint.dir``.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which a cluster sets to a
    location every executor can reach. Only a local-mode session without it
    gets a folder of its own (as tests do); a cluster session without it is
    an error, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="clearwell-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    work_dir(df.sparkSession, "lineage")
    return df.checkpoint(eager=True)
