"""Where jobs put the tables they write when the caller names no target.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``:
storage every executor can reach and that survives the loss of any one of
them. Each run takes a fresh sub-folder, so nothing earlier is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; storeflow jobs need a shared folder to write to")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/storeflow/{name}/{uuid.uuid4().hex}"
