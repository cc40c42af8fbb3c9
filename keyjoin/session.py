"""Session helpers: the shared scratch folder and a session for command-line runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staging folders, checkpoints and stream sinks of this package live under it,
    so they survive the loss of any executor and are visible to every node.
    Only a local-mode session without the setting gets a fresh scratch folder
    on its one machine; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyjoin-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root (not created here)."""
    return f"{shared_root(spark)}/keyjoin/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "keyjoin", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI.

    Stream state (message de-duplication) is kept in RocksDB, so it can grow
    beyond executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
