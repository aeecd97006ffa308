"""Session settings and shared work folders.

barflow works in UTC throughout: market time, ingest time and run names are
all UTC. Jobs call :func:`use_utc` so that parsing, truncation and formatting
of timestamps do not depend on the machine's zone.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "barflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone every table is stored in."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and stores that jobs create.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder, which is then also set as the
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def running_stream(spark: SparkSession) -> str:
    """The id of the stream whose micro-batch is being handled.

    Spark keeps it in the checkpoint: it outlives restarts, and a new
    checkpoint, which counts its batches from 0 again, has another one.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")
