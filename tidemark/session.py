"""Session helpers: a local session for tests and timing, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "tidemark", shuffle_partitions: int | None = None) -> SparkSession:
    """A local-mode session configured the way the library expects (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TIDEMARK_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.conf.set("tidemark.scan.partitions", str(2 * cores))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints and written intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh private folder, because there
    the driver and the executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-work-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def cut_lineage(df):
    """Materialise a DataFrame that several branches read, in the shared checkpoint folder.

    A reliable checkpoint survives lost executors (the data is in the shared folder,
    not on the executor), and later branches read it instead of recomputing fits or
    feature windows.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
