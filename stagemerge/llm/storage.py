"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, later steps read
the files again instead of repeating the work behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stagemerge.session import new_run_folder


#: Lets Spark drop an execution's shuffle files when it ends, not when memory is next cleaned.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` under the shared folder and return it as read back."""
    path = new_run_folder(frame.sparkSession, label)
    settings = frame.sparkSession.conf
    before = settings.get(SHUFFLE_CLEANUP)
    settings.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        settings.set(SHUFFLE_CLEANUP, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, extended until no column of ``frame`` has that name."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
