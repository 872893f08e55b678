"""Session settings and the shared folders that jobs write to.

Jobs cut lineage with reliable checkpoints and write their tables under one
shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir``; a job never falls back to a machine-local folder
there. Only a local session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.dialtrail.warehouse"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "dialtrail",
    driver_memory: str = "8g",
    checkpoint: str | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI.

    ``checkpoint`` names the shared checkpoint folder (``spark.checkpoint.dir``).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    if checkpoint:
        builder = builder.config(CHECKPOINT_CONF, checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


WIDE_RECORD_SETTINGS = {
    # Call records carry 50 converted fields; deriving constraints from every
    # alias of such projections costs the optimizer more than it saves.
    "spark.sql.constraintPropagation.enabled": "false",
}


def tune_for_wide_records(spark: SparkSession) -> None:
    """Settings the record-conforming jobs rely on, applied to the session."""
    for key, value in WIDE_RECORD_SETTINGS.items():
        spark.conf.set(key, value)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store.

    Streams whose state grows with the number of distinct keys (one entry per
    contact id, kept for good) would otherwise hold all of it in executor
    memory; RocksDB keeps it on the executors' disks and snapshots it into the
    stream checkpoint. A checkpoint keeps the provider it was started with.
    """
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(STATE_STORE_CONF, default) == default:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Operators that run Python inside tasks (pandas UDFs, stateful stream
    functions, the feed data source) need the package on every executor; it is
    zipped on the driver and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="dialtrail-package-"), "dialtrail.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="dialtrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write, beside the checkpoints unless set."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:") :]
    parent = os.path.dirname(base) if os.path.basename(base) and _looks_like_spark_uuid(base) else base
    return f"{parent}/warehouse"


def _looks_like_spark_uuid(path: str) -> bool:
    try:
        uuid.UUID(os.path.basename(path))
        return True
    except ValueError:
        return False


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the warehouse."""
    return f"{warehouse_dir(spark)}/{name}/{uuid.uuid4().hex}"
