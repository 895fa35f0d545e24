"""Shared working folders and lineage cuts.

Iterative training refers to the previous model more than once per round, so
the logical plan would grow without bound unless it is cut. Every cut is a
reliable ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor. Jobs that
write side outputs (rejects, model versions) also place them under that folder
when the caller gives no explicit path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    SparkContext). Only a local-mode session without a setting gets a fresh
    folder of its own; a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="clickwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder for one run's outputs."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return it.

    The rows are cached while the checkpoint is written, so the plan runs once
    (a reliable checkpoint otherwise computes its input a second time to write
    it). The result keeps its physical partitioning, so a model
    hash-partitioned by feature id stays co-located with the next round's
    updates.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
