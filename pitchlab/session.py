"""Spark session defaults and the shared storage folder for written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes; UTC keeps ExportTime stable.
# The window-group-limit threshold is turned off because the latest-version dedup would
# otherwise sort every map partition before the shuffle, to drop copies that almost never
# share a map partition (a re-export comes in another file); results are the same.
SESSION_DEFAULTS = {
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pitchlab", **conf: str) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables: the cluster's ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (tests, a laptop), a fresh
    folder is made and registered as the checkpoint folder. On a cluster an unset
    setting is an error, since a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pitchlab jobs")
    local = tempfile.mkdtemp(prefix="pitchlab-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the storage folder for a table or state written by one job."""
    return os.path.join(storage_dir(spark), name)
