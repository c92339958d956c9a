"""Session settings and shared folders.

The warehouse works with zone-less timestamps (``timestamp_ntz``) and
decimal money, so results do not depend on the machine's time zone or on
how rows are partitioned.  Adaptive query execution stays on: it sizes
shuffle partitions from the data, turns small joins into broadcast joins
once their real size is known, and splits skewed join partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every warehouse session needs; the builder sets them, and
# ``configure`` applies them to a session made elsewhere.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Batch jobs run without the web UI, which would otherwise open a port.
# Checkpoint files go when the table that they hold is no longer in use.
BUILD_CONF = {"spark.ui.enabled": "false", "spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def build_session(master: str | None = None, app_name: str = "orderlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BUILD_CONF, **SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, the default home of written layers."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one job run's output, in storage that all executors share.

    That is the folder named in ``spark.checkpoint.dir``, or else the warehouse.
    The job's result is read from there, so the folder stays; give a job its
    own output folder to keep runs in one place.
    """
    base = (_configured_checkpoints(spark) or warehouse_dir(spark)).rstrip("/")
    return f"{base}/orderlake_runs/{purpose}-{uuid.uuid4().hex[:12]}"


def _configured_checkpoints(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context has a reliable checkpoint folder and return it.

    The cluster names its shared folder in ``spark.checkpoint.dir``; that
    setting wins.  Only when it is unset does the warehouse folder (shared
    storage on a cluster) get a checkpoint sub-folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = _configured_checkpoints(spark) or f"{warehouse_dir(spark)}/orderlake_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
