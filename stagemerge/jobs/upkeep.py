"""Upkeep of the outreach target: promotion, repair, withdrawal and its history.

Each job writes a new snapshot and publishes it when it is complete, so readers
see the old target until then.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stagemerge.jobs import outreach
from stagemerge.operators.upkeep import (change_feed, changed_rows, one_row_per_key, replace_keys,
                                         with_newest_states, without_deleted_keys)
from stagemerge.plans.apply import archive_rows
from stagemerge.plans.jobs import TableFamily, apply_in_order, apply_pending
from stagemerge.session import new_run_folder
from stagemerge.sources.store import ChangeStore
from stagemerge.sources.tables import read_table
from stagemerge.spec import MergeSpec

# The load batch that withdraw_batch takes back.
FAULTY_BATCH = 24
# Of target rows with one key: the newest, then the greatest values.
NEWEST_ROW = (outreach.SPEC.source_ts, "kafka_timestamp_ms", outreach.SPEC.modified_ts,
              *outreach.SPEC.columns)


def _rewritten(spark: SparkSession, folder: str, label: str,
               change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    store, tables = outreach.open_store(spark, folder, label, with_staging=False)
    path = store.write_snapshot(tables.destination, change(store.read(tables.destination)),
                                store.last_applied(tables.destination))
    store.publish_snapshot(tables.destination, path)
    return store.read(tables.destination)


def promote_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The target with the incremental table's rows in place of its own for all their keys."""
    state = read_table(spark, folder, outreach.INCREMENTAL)
    return _rewritten(spark, folder, "promote_incremental", lambda target: replace_keys(
        target, state, outreach.SPEC, outreach.RUN_CLOCK))


def repair_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The target with only the newest row of each (id, client_id)."""
    return _rewritten(spark, folder, "repair_repeated_keys",
                      lambda target: one_row_per_key(target, outreach.SPEC.keys, NEWEST_ROW))


def restore_newest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The target after in-order runs, with the newest state of every key in place of what late
    changes left there."""
    store, tables = outreach.open_store(spark, folder, "restore_newest_state",
                                        buckets=outreach.snapshot_buckets(spark))
    before = store.read(tables.destination)
    staged = read_table(spark, folder, outreach.STAGING)
    apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK)
    restored = with_newest_states(store.read(tables.destination), before, staged, outreach.SPEC,
                                  NEWEST_ROW, outreach.RUN_CLOCK)
    store.publish_snapshot(tables.destination, store.write_snapshot(
        tables.destination, restored, store.last_applied(tables.destination)))
    return store.read(tables.destination)


def publish_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending changes, and write every row that the target lost or gained as a feed."""
    store, tables = outreach.open_store(spark, folder, "publish_change_feed")
    before = read_table(spark, folder, outreach.TABLE)
    apply_pending(store, outreach.SPEC, tables, batches="all", now=outreach.RUN_CLOCK)
    # The changed rows are read twice; written once, they are found once.
    changed, feed = new_run_folder(spark, "changed-rows"), new_run_folder(spark, "change-feed")
    changed_rows(before, store.read(tables.destination)).write.parquet(changed)
    change_feed(spark.read.parquet(changed), outreach.SPEC.keys).write.parquet(feed)
    return spark.read.parquet(feed)


def purge_deleted_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The archive of all batches without any row of entities that their source has deleted."""
    store, tables = outreach.open_store(spark, folder, "purge_deleted_entities", with_archive=True)
    store.overwrite_batches(tables.archive, archive_rows(store.read(tables.staging), outreach.SPEC),
                            outreach.SPEC.batch_column, store.pending_batches(tables.staging),
                            tables.staging)
    store.rewrite_partitions(tables.archive, lambda archive: without_deleted_keys(
        archive, outreach.SPEC, outreach.HISTORY_TIE_BREAKERS))
    return store.read(tables.archive)


def withdraw(store: ChangeStore, spec: MergeSpec, tables: TableFamily, batch: int, now) -> None:
    """Publish the destination as it would be without ``batch``.

    Goes back to the last snapshot before the batch and repeats the later runs on a
    branch from there.  Their staged files must still be in place."""
    history = store.history(tables.destination)
    runs = [applied.get(tables.staging, {}).get("batches", []) for _, applied in history]
    first = next((n for n, batches in enumerate(runs) if batch in batches), None)
    if not first:
        raise ValueError(f"no kept snapshot of {tables.destination} starts before batch {batch}")
    branch = replace(tables, destination=f"{tables.destination}_without_{batch}",
                     archive=f"{tables.archive}_without_{batch}")
    store.branch(branch.destination, history[first - 1][0], tables.destination)
    store.create_partitioned(branch.archive, store.read(tables.archive).limit(0), spec.batch_column)
    for batches in runs[first:]:
        again = [b for b in batches if b != batch]
        if again:
            store.register_partitions(tables.staging, spec.batch_column, again)
            apply_pending(store, spec, branch, batches=again, now=now)
    store.publish_snapshot(tables.destination, store.location(branch.destination))


def withdraw_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending batches in order, then take the faulty one back out."""
    store, tables = outreach.open_store(spark, folder, "withdraw_batch",
                                        buckets=outreach.snapshot_buckets(spark))
    apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK)
    withdraw(store, outreach.SPEC, tables, FAULTY_BATCH, outreach.RUN_CLOCK)
    return store.read(tables.destination)


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot of the target after in-order runs: its last batch and its rows."""
    store, tables = outreach.open_store(spark, folder, "snapshot_history",
                                        buckets=outreach.snapshot_buckets(spark))
    apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK)
    schema = store.read(tables.destination).schema
    rows = [(number, max(applied.get(tables.staging, {}).get("batches", []), default=None),
             spark.read.schema(schema).parquet(path).count())
            for number, (path, applied) in enumerate(store.history(tables.destination))]
    return spark.createDataFrame(rows, "snapshot_no int, last_batch_no int, rows long")
