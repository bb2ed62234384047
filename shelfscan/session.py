"""Spark session settings the jobs are tuned for, and the shared work folder.

The jobs never depend on the session time zone: all timestamps are
``timestamp_ntz``. Adaptive execution is what sizes shuffles, turns small
build sides into broadcasts at run time (a checked size, with sort-merge
beyond it) and splits skewed join partitions, so it is switched on here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "shelfscan", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so one
    shuffle partition holds roughly 128 MB; adaptive execution coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged writes.

    Read from ``spark.checkpoint.dir`` as the cluster sets it. Where it is
    unset, a session that runs in one process gets a fresh temporary folder;
    on a cluster, whose executors could not see that folder, it is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not runs_in_one_process(sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="shelfscan-work-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def runs_in_one_process(master: str) -> bool:
    """Whether driver and executors of this master share one process, and so one disk."""
    return master == "local" or master.startswith("local[")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and go on from the copy.

    Cuts the lineage, so that later passes and lost executors read the copy
    instead of running the steps before it again.
    """
    folder, sc = shared_work_dir(df.sparkSession), df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the shared work folder."""
    return os.path.join(shared_work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
