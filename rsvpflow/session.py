"""Session settings and the shared folder for checkpoints and job state."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC for all time arithmetic, adaptive execution for skewed
# shuffles and small final stages, and a state store that keeps streaming state (which the hourly
# windows hold without a watermark) in RocksDB on local disk rather than on the JVM heap.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rsvpflow", **conf: str) -> SparkSession:
    """A session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: the session's ``spark.checkpoint.dir``.

    Where a local session names none, a fresh local folder is created and recorded in the session so
    later calls agree; a cluster's session must name one, as its machines share no local folder. It is also made the RDD checkpoint folder so
    ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rsvpflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder under the shared folder that a job over these tables uses in every run, so that a
    stream resumes from its checkpoint and a stored result replaces the last one."""
    return os.path.join(shared_dir(spark), f"{name}-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
