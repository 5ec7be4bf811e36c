"""Session settings and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcasting a side only once its materialised size is known to be small, and
# splitting skewed partitions otherwise), ANSI mode stays on, and times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "annolytics", **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if directory:
        spark.sparkContext.setCheckpointDir(directory)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the shared checkpoint folder.

    On a local master without a configured folder a private temporary folder is
    used instead; on a cluster the shared folder is required.
    """
    base = shared_dir(spark)
    if base is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="annolytics-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` in the shared checkpoint folder.

    Long iterative jobs call this so that later actions, and a lost executor, read
    the checkpoint rather than compute from the source files again.
    """
    if shared_dir(df.sparkSession) is None:
        work_dir(df.sparkSession, "checkpoints")
    return df.checkpoint(eager=eager)
