"""Session settings and shared working folders.

Jobs that write tables (streaming layers, training tables, exports) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder
must be shared storage on a cluster; only a local session without the setting
gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: instants are rendered in UTC, adaptive query
# execution re-plans joins and shuffle sizes at run time, Arrow carries pandas
# batches, and streaming state (per run, person and window) lives in RocksDB
# off the JVM heap, checkpointed as change logs.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "moodlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone so dates and rendered times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which keyed map states need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(name, SESSION_DEFAULTS[name])


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query that runs inside as soon as it ends, not when Java next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and the session is
    local, a fresh folder is made and recorded in the session; on a cluster an
    unset setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="moodlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{job}/{uuid.uuid4().hex}"


def local_part(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
