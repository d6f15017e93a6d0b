"""Shared scratch space for jobs that write intermediate or output tables.

Jobs never use a machine-local temporary folder: on a cluster every executor
must see the same files and a lost executor must not lose them. The root is
the session's checkpoint folder (``spark.checkpoint.dir``), which the cluster
points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/ledgerkpi/{name}-{uuid.uuid4().hex[:12]}"
