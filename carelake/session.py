"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "carelake", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, pass no master and let spark-submit decide; size
    ``spark.sql.shuffle.partitions`` to the data (about 128-256 MB per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context).  ``fallback`` is used only when the session names none.  Without
    either, a session that runs in this process alone gets a temporary folder;
    on a cluster the call fails, since executors would not see each other's
    files in a local one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    chosen = configured or fallback
    if not chosen and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        chosen = tempfile.mkdtemp(prefix="carelake-")
    if not chosen:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    spark.sparkContext.setCheckpointDir(chosen)
    return spark.sparkContext.getCheckpointDir() or chosen
