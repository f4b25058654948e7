"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs assume.

    AQE stays on so shuffle partition counts adapt to the data; the time zone is pinned
    to UTC so timestamp text round-trips; the UI stays off for batch runs; Spark removes
    the checkpoint files of data no longer referenced (ordered outputs checkpoint their
    sorted partitions), so the shared checkpoint folder does not grow run after run. In
    local mode the driver is also the executor, so ``driver_memory`` sizes the only heap
    there is; it takes effect only when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints and job output.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint directory already set on
    the context). Only a local-mode session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="quarry-ckpt-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/quarry-{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def table_path(folder: str, name: str) -> str:
    """Path of the one-file Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
