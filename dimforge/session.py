"""Spark session settings and the shared working folder.

Jobs that write tables (snapshots, quarantines, CSV files, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage; the library
only picks its own when running in local mode with the setting unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "dimforge") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode, a fresh folder is
    created and registered as the checkpoint folder; on a cluster an unset
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="dimforge-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
