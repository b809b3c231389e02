"""Session set-up and the shared working folder.

Jobs that write (prepared tables, quarantine tables, stream checkpoints,
models) put their output under one working root.  On a cluster that root is
the shared folder named by ``spark.checkpoint.dir``; it is read from the
session and never invented.  Only a local session without that setting gets a
fresh temporary root, which is then registered as the checkpoint folder so
that every later call in the same session agrees on it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage for the distributed rankings; let Spark delete
    # a checkpoint's files once the dataset that wrote it is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
    # Stored pages are tens of kilobytes each; small Arrow batches keep the
    # HTML parsing worker's memory flat however large the pages get.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(app_name: str = "matchflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def work_root(spark: SparkSession) -> str:
    """The shared working root for this session's job output.

    The configured folder also becomes the context's checkpoint folder if the
    context has none yet, so ``DataFrame.checkpoint()`` writes there too.
    """
    root = _configured_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs keep their output, checkpoints and models there")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the working root that no earlier run used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
