"""Session helpers: a tuned local session and the shared working folder.

Jobs that must write intermediate or final tables (cleaned tables, quarantine
tables, stream checkpoints, saved models) write below the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be on shared storage so
that any executor, and a restarted job, can read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "crashlens") -> SparkSession:
    """A session with the settings the jobs assume: UTC wall-clock times,
    adaptive execution on, and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streams that remember every message keep their state on disk.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the
    SparkContext with ``setCheckpointDir``).

    Raises when the session names none: a job must never fall back to a
    machine-local folder, which other executors cannot see.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path below the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/crashlens/{purpose}-{uuid.uuid4().hex[:12]}"
