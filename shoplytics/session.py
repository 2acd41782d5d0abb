"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library expects; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "shoplytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for streaming queries beside ``spark``, with its settings and tables but its own temporary views.

    State is kept in RocksDB, which holds more than memory does. A query that starts
    afresh spreads its state over ``state_partitions`` and keeps that number for good.
    """
    session = spark.newSession()
    own = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
    if state_partitions:
        own["spark.sql.shuffle.partitions"] = str(state_partitions)
    for key, value in {**spark.conf.getAll, **own}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``. When a session has none, the
    checkpoint folder of the SparkContext is used, and failing that a folder
    inside the session's warehouse. On a cluster that must not be a local folder,
    since each executor would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith(("local[", "local:")) \
                and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to shared storage: the warehouse is a local folder")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job_name``."""
    return f"{checkpoint_root(spark)}/{job_name}/{uuid.uuid4().hex}"
