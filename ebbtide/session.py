"""Spark session helpers: a local session for development and the workspace
folder where jobs keep their own tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.ebbtide.workspace"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ebbtide") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    no web UI, UTC session time zone."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    it is; a cluster session without it is an error, since a folder on one
    machine would not survive the loss of that machine.  Only a local session
    (a laptop or a test) with the setting unset gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        configured = tempfile.mkdtemp(prefix="ebbtide-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def workspace_root(spark: SparkSession) -> str:
    """Folder under which jobs keep their tables.

    ``spark.ebbtide.workspace`` wins when set; otherwise a folder below the
    session's (shared) checkpoint directory.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/ebbtide"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    return f"{workspace_root(spark)}/{purpose}/{uuid.uuid4().hex}"
