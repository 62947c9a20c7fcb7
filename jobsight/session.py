"""Session defaults and the shared work folder.

Jobs that write intermediate tables (snapshots, checkpoints, stream state) put
them under the folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages vary widely in size: bound the Arrow batches handed to the page
    # parser by bytes as well as by rows, so Python worker memory stays bounded.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Streams that keep every key need state that isn't bounded by executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "jobsight",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without ``spark.checkpoint.dir`` gets a fresh private
    folder; a cluster session without it is a configuration error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="jobsight-")
    sc.setCheckpointDir(root)
    return root


def checkpointed(rows: DataFrame) -> DataFrame:
    """rows, computed once and stored in the shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no other run uses."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/jobsight/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
