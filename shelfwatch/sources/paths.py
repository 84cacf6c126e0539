"""Working folders on shared storage.

Jobs that must write files (checkpoints, landed copies, split output) place
them under the session's checkpoint directory, which a cluster points at shared
storage. When the session has none, one is created under the SQL warehouse
directory, which is shared storage on a cluster as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set under the warehouse if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the work root, named for its purpose."""
    return f"{work_root(spark)}/shelfwatch-{purpose}-{uuid.uuid4().hex[:12]}"
