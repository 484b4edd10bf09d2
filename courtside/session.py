"""Session defaults and the shared work folder for written tables and checkpoints.

Jobs that write (loads, streams, the nightly refresh) put their output under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so it survives the loss of any one of them.  Library code reads
the setting and never invents a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "courtside", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above (``conf`` entries win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from the session's checkpoint directory.  Only a local-mode session
    without one gets a fresh temporary folder (there every task runs on this
    machine); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Within this block, Spark deletes a query's shuffle files when it ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def scratch_folder(spark: SparkSession, job: str):
    """A new folder under the work root for tables that only this block needs; they are deleted when it ends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_folder(spark, job))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    try:
        yield path.toString()
    finally:
        files.delete(path, True)
