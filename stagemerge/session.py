"""Where runs keep what they write.

Snapshots, archives, materialised intermediates and stream checkpoints go
under the shared folder the cluster names in ``spark.checkpoint.dir``.  Each
run takes a fresh sub-folder, so concurrent or repeated runs never share or
clear each other's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, else its warehouse folder.

    Both name storage every executor reaches; a machine-local temporary
    folder would lose the files with the machine."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/stagemerge/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def new_database_name(prefix: str = "sm") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
