"""Session settings and the shared work folder.

Jobs that write (archive, quarantine, cache versions, stores, staging
tables) write under the folder the cluster names in `spark.checkpoint.dir`,
which must be shared storage on a cluster.  When it is unset and Spark runs in
local mode (tests, a laptop), a fresh folder is created and registered as the
checkpoint folder; on a cluster an unset value is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.postlens.workDir"
PARSE_TASKS_CONF = "spark.postlens.parseTasks"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "postlens", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for.

    Shuffle partitions are left to the cluster's configuration unless
    `partitions` is given; AQE then coalesces small partitions and splits
    skewed ones at run time.  In local mode without a setting, two
    partitions per core are used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if partitions is None and master.startswith("local"):
            partitions = 2 * (os.cpu_count() or 4)
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_scalable_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The default provider holds all state (every post id seen, for
    instance) in executor memory; RocksDB keeps it on local disk with
    changelog checkpoints, so state can outgrow memory.  It must be chosen
    before a query first starts on a checkpoint.
    """
    default_provider = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    current = spark.conf.get(STATE_STORE_CONF, default_provider)
    if current == default_provider:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def parse_tasks(spark: SparkSession) -> int | None:
    """Tasks to deal a log to before parsing it, for logs of a few large files; None reads it as it is stored."""
    tasks = spark.conf.get(PARSE_TASKS_CONF, None)
    return int(tasks) if tasks else None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up locally when it is unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster"
        )
    local = tempfile.mkdtemp(prefix="postlens-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def work_dir(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/postlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused, never shared."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
