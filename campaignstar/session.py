"""Session helpers: the shared folder for checkpoints and stored job output."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Checkpoints cut lineage so that a lost executor never forces a rerun of a
    whole job. On a cluster the folder must be set (a machine-local folder is
    not visible to other executors); only a local-mode session without one
    gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="campaignstar-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/campaignstar/{job}/{uuid.uuid4().hex}"


@contextmanager
def unsorted_tasks(spark: SparkSession) -> Iterator[None]:
    """Spares tasks two sorts of wide rows, which they would hold in memory.

    Adaptive execution then hashes the smaller side of a join if every
    partition of it is small, and sorts as usual if not. A partitioned write
    keeps up to 64 files open in a task and sorts only rows of further
    partitions. Settings that the session already has stay as they are.
    """
    settings = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
                "spark.sql.maxConcurrentOutputFileWriters": "64"}
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def tuned_builder(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Settings the jobs are designed for: adaptive execution (runtime
    broadcast of small join sides, skew-join splitting, partition coalescing),
    UTC session time, streaming state on disk, and no web UI."""
    b = (builder
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
         .config("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
         .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
