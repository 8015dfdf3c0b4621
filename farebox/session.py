"""Session settings and the shared work folder.

Jobs that write tables put them below the folder that the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so written tables
and checkpoints survive the loss of an executor.  The setting is read from
the running session; a local session without it gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts, AQE with skew handling, and a
# UTC session zone so instant timestamps print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for large inputs on a cluster: shuffle partitions are coalesced
# towards a target size rather than kept many and small, file splits and
# shuffle partitions aim at about 256 MB, and stream state lives in RocksDB
# instead of the executor heap.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "farebox",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  large_data: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``large_data`` adds the cluster settings of ``LARGE_DATA_CONF``; give it
    a ``shuffle_partitions`` sized to the largest shuffle (its bytes over
    about 256 MB), which adaptive execution then coalesces where smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if large_data:
        conf.update(LARGE_DATA_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on in an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder of its own; a cluster
    session without it is a configuration error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared "
                "by the cluster before running jobs that write tables")
        configured = tempfile.mkdtemp(prefix="farebox-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_workspace(spark: SparkSession, job: str) -> str:
    """Return a fresh folder for one run of a job, below the checkpoint root.

    Each run gets its own folder, so a rerun never sees half-written output
    of another run and nothing has to be cleared first.
    """
    root = checkpoint_root(spark)
    return join_path(root, "farebox", f"{job}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part.strip('/')}"
    return path


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Give a runtime setting another value for as long as the block runs."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def smaller_tasks(spark: SparkSession, parts: int):
    """Let adaptive execution give each task a ``parts``-th of the usual shuffled
    bytes, for rows that become that much wider after their shuffle.

    A task then holds about as many rows, and as much memory, as if the wide rows
    had been shuffled.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
    return setting(spark, key, f"{usual // parts}b")


def shuffle_files_removed(spark: SparkSession):
    """Remove the shuffle files of each action in the block as soon as it ends.

    Jobs of several steps that store their results in between need no shuffle
    files of earlier steps.  A DataFrame computed in the block must not be
    computed again after it.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


_SHIPPED_KEY = "spark.farebox.pyfile"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Jobs that run Python code in tasks (``mapInPandas``, pandas UDFs) call
    this first.  The package is zipped once per session into a temporary
    folder of the driver, and ``addPyFile`` hands the archive to every
    executor, so the checkpoint folder may be in any store.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="farebox-pyfiles-"),
                          f"farebox-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(root, name)
                    arc = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, arc)
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, target)
