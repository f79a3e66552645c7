"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that write intermediate or final tables (checkpoints, stream outputs,
text exports) place them under the folder named by ``spark.checkpoint.dir``.
On a cluster this is a shared, fault-tolerant location (HDFS, object store),
so any executor can read what another wrote and lost executors do not lose
checkpointed data.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "clickpulse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution re-plans joins and coalesces shuffle partitions at
    run time, and splits skewed join partitions; times are read and written in
    UTC.  Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  If that is unset, a session that runs
    in this one process gets a new temporary folder; on a cluster, where
    executors could not see such a folder, the job refuses to guess.  The Spark
    context's checkpoint folder is pointed at the same place so
    ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="clickpulse-work-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder for checkpoints and job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the work root for one job run."""
    return f"{work_root(spark)}/clickpulse/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")
