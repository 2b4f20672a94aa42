"""Session settings and the shared working folder.

Jobs that persist intermediate tables (version logs, ledgers, checkpoints)
write them below the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh private folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps are read and written as UTC wall
# clock, and a JSON object with a repeated key keeps its last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "invoicelake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create a session with adaptive execution and the required settings; the
    number of shuffle partitions stays as configured unless given."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` of the session.

    A local-mode session without the setting gets a new private folder, which
    is then registered as its checkpoint folder.  On a cluster the setting is
    required, because a machine-local folder would not survive the loss of an
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for job state on a cluster")
    root = tempfile.mkdtemp(prefix="invoicelake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root."""
    return os.path.join(shared_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
