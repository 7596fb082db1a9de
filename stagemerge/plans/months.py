"""Apply runs on a destination stored by month, which rewrite only the months that change.

The destination is partitioned by the month of its source time.  A run

1. compacts the changes, and looks up the months of the rows that they match, reading only keys;
2. archives the staged rows;
3. merges the changes into those months alone and writes them to a fresh folder;
4. notes that as an open run in the table's properties, in one catalog update;
5. points each of those months at its new files, drops months without rows, drains staging and
   closes the run.

Files of other months are neither read nor written.  A failure before step 4 leaves the table as it
was.  After it, the next run first finishes the open one: repeating step 5 changes nothing.  Between
the two, readers may see some months before and some after the run.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stagemerge.functions.names import col, quote
from stagemerge.functions.ops import is_upsert_op
from stagemerge.functions.stamp import utc_wall_clock
from stagemerge.operators.changes import filter_unversioned, latest_changes
from stagemerge.operators.merge import merge_conflicts
from stagemerge.plans.apply import apply_changes, archive_rows
from stagemerge.plans.jobs import (DEFAULT_MAX_BROADCAST_BYTES, ApplyError, TableFamily,
                                   choose_strategy, write_measured)
from stagemerge.sources.store import ChangeStore
from stagemerge.spec import MergeSpec, SpecError

MONTH = "month"
#: Month of rows without a source time; partition values can't be NULL in catalog statements.
UNDATED = "undated"
OPEN_RUN = "stagemerge.open_run"


def month_of(frame: DataFrame, ts: str) -> Column:
    """``YYYY-MM`` in UTC; whole numbers are milliseconds since 1970."""
    value = col(ts)
    if isinstance(frame.schema[ts].dataType, IntegralType):
        value = F.date_add(F.lit("1970-01-01").cast("date"),
                           F.floor(value / F.lit(86_400_000)).cast("int"))
    return F.coalesce(F.substring(value.cast("string"), 1, 7), F.lit(UNDATED))


def load_by_month(store: ChangeStore, table: str, rows: DataFrame, ts: str) -> None:
    """Create ``table`` from ``rows``, one partition per month of ``ts``."""
    (rows.withColumn(MONTH, month_of(rows, ts)).write.format("parquet").partitionBy(MONTH)
     .option("path", store.new_path(table, "months")).saveAsTable(store.name(table)))


def read_by_month(store: ChangeStore, table: str) -> DataFrame:
    """The table's rows; ``month`` is NULL where the source time is."""
    return store.read(table).withColumn(MONTH, F.nullif(F.col(MONTH), F.lit(UNDATED)))


def apply_to_months(store: ChangeStore, spec: MergeSpec, tables: TableFamily, *,
                    now: datetime | None = None,
                    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                    on_step: Callable[[str], None] | None = None) -> list[str]:
    """Apply all pending batches as one; returns the months that were rewritten."""
    step = on_step or (lambda name: None)
    try:
        finish_open_run(store, spec, tables, step)
        batches = store.pending_batches(tables.staging)
        if not batches:
            return []
        changes = store.read(tables.staging).where(col(spec.batch_column).isin(*batches))
        destination = store.read(tables.destination)
        path = store.new_path(tables.destination, "work")
        size = write_measured(latest_changes(changes, spec), path)
        latest = store.spark.read.parquet(path)
        months = _touched_months(destination, changes, latest, spec)
        touched = destination.where(F.col(MONTH).isin(*months)).drop(MONTH)
        applied = apply_changes(touched, changes, spec, utc_wall_clock(now),
                                choose_strategy(size, max_broadcast_bytes), latest=latest)
        if not spec.dedupe_within_keys and not merge_conflicts(applied.base, latest, spec).isEmpty():
            raise SpecError(f"more than one change would hit a row of {tables.destination}")
        store.overwrite_batches(tables.archive, archive_rows(changes, spec), spec.batch_column,
                                batches, tables.staging)
        step("archive")
        path = store.new_path(tables.destination, "months")
        merged = applied.destination
        merged.withColumn(MONTH, month_of(merged, spec.source_ts)).write.partitionBy(MONTH).parquet(path)
        step("write")
        written = store.spark.read.parquet(path).select(F.col(MONTH).cast("string")).distinct()
        written = sorted(row[0] for row in written.collect())
        store.set_property(tables.destination, OPEN_RUN, json.dumps(
            {"path": path, "written": written, "empty": sorted(set(months) - set(written)),
             "batches": batches}))
        step("open")
        finish_open_run(store, spec, tables, step)
        return months
    except Exception as exc:
        raise ApplyError(f"Error in {spec.name}: {exc}") from exc


def finish_open_run(store: ChangeStore, spec: MergeSpec, tables: TableFamily,
                    step: Callable[[str], None] = lambda name: None) -> None:
    """Publish and drain what a run has written but not finished; does nothing if there is none."""
    noted = store.property(tables.destination, OPEN_RUN)
    if not noted:
        return
    run = json.loads(noted)
    for month in run["written"]:
        store.point_partition(tables.destination, MONTH, month, f"{run['path']}/{MONTH}={month}")
        step("publish")
    for month in run["empty"]:
        store.spark.sql(f"ALTER TABLE {store.name(tables.destination)} DROP IF EXISTS "
                        f"PARTITION ({quote(MONTH)} = '{month}')")
    store.spark.catalog.refreshTable(store.name(tables.destination))
    store.drop_batches(tables.staging, spec.batch_column, run["batches"])
    step("drain")
    store.set_property(tables.destination, OPEN_RUN, "")


def _touched_months(destination: DataFrame, changes: DataFrame, latest: DataFrame,
                    spec: MergeSpec) -> list[str]:
    """Months of the rows that the changes match, and of those that they bring."""
    keys = list(spec.keys)
    matched = (destination.select(*[col(k) for k in keys], MONTH)
               .join(latest.select(*[col(k) for k in keys]), keys, "left_semi").select(MONTH))
    upserts = latest.where(is_upsert_op(col(spec.op_column)))
    brought = upserts.select(month_of(latest, spec.source_ts).alias(MONTH))
    undated = filter_unversioned(changes, spec.source_ts).select(F.lit(UNDATED).alias(MONTH))
    months = matched.unionByName(brought).unionByName(undated).distinct().collect()
    return sorted(row[0] for row in months)
