"""Session helpers: a tuned session for local runs and the shared work folder.

Jobs that write tables or text reports, and iterative jobs that cut their
lineage, put their files under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared by all executors (HDFS,
object store, NFS), so a lost executor never loses a finished stage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "richlens") -> SparkSession:
    """A local session with adaptive execution and UTC timestamps, for tests and development."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    Uses the checkpoint folder the session already has (``spark.checkpoint.dir``).
    Only a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would be
    lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="richlens-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder, for one run of one job."""
    return f"{work_dir(spark).rstrip('/')}/richlens/{name}-{uuid.uuid4().hex}"
