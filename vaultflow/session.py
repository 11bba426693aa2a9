"""Session settings and the shared scratch folder.

Jobs that write (vault loads, marts, streams) put their files under a folder of
their own inside ``spark.checkpoint.dir``, the shared folder a cluster names for
checkpoints.  On a cluster that setting must point at shared storage; only a
local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

_UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC session time and adaptive execution.

    All times in the data are UTC; pinning the session zone makes displayed
    instants and date arithmetic match.  Adaptive execution lets Spark switch a
    join to broadcast only after measuring the smaller side at run time, and
    split skewed join partitions.  A task that writes to a few partition folders
    keeps a file open in each, instead of sorting its rows first.
    """
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != _UTC:
        conf.set("spark.sql.session.timeZone", _UTC)
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.maxConcurrentOutputFileWriters", "16"),
    ):
        if conf.get(key, None) != value:
            conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this job's files: ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a new temporary folder is
    created and registered as the checkpoint folder.  On a cluster an unset
    value is an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="vaultflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints that no DataFrame refers to any more.

    Spark's cleaner only learns of them from garbage collection, which may not run for
    half an hour in a session that itself does little.  Jobs with many passes call this
    after each one, so that disk use follows what is still needed.  Checkpoints are only
    deleted where ``spark.cleaner.referenceTracking.cleanCheckpoints`` allows it.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def local_session(cores: int = 8, app: str = "vaultflow", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for trying the library out or running its tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", _UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
