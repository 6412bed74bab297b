"""Where jobs write: a folder under the cluster's shared checkpoint directory.

The location comes from the session (``spark.checkpoint.dir``, the folder every executor
can reach).  Only a local-mode session without that setting gets a fresh temporary folder,
which is also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for one run of a job; Spark makes the folder when it writes there."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/shelfwise/{name}-{uuid.uuid4().hex[:12]}"
