"""Rebuilding a destination from its change history.

Because every staged row is archived, a destination can be rebuilt from
nothing by replaying the archived batches and then the pending ones in batch
order, each by the rules of an apply run of its own.  Only the final state is
written, so a long history costs one snapshot.

Archived rows keep no Kafka position, so changes with equal source times
are ordered by arrival time, load time and then their values instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stagemerge.jobs import outreach
from stagemerge.operators.upkeep import compare_keys
from stagemerge.plans.apply import archive_rows
from stagemerge.plans.jobs import TableFamily, replay_in_order
from stagemerge.session import new_database_name, new_run_folder
from stagemerge.sources.schemas import OUTREACH_ARCHIVE, OUTREACH_DESTINATION
from stagemerge.sources.store import ChangeStore
from stagemerge.sources.tables import read_table


def replay(store: ChangeStore, tables: TableFamily, history: DataFrame, spec, now) -> DataFrame:
    """Apply the batches of ``history`` (rows in archive shape) in order; the final destination."""
    store.load_staging(tables.staging, history, spec.batch_column)
    replay_in_order(store, spec, tables, now=now)
    return store.read(tables.destination)


def rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The outreach target rebuilt from the archive and pending staging alone."""
    spec = outreach.SPEC.with_options(name="rebuild_outreach_event",
                                      tie_breakers=outreach.HISTORY_TIE_BREAKERS)
    history = read_table(spark, folder, outreach.ARCHIVE).unionByName(
        archive_rows(outreach.staging_scan(spark, folder), spec))
    store = ChangeStore.create(spark, new_database_name(), new_run_folder(spark, "rebuild"))
    tables = TableFamily.of(outreach.TABLE)
    store.load_destination(tables.destination, spark.createDataFrame([], OUTREACH_DESTINATION))
    store.create_partitioned(tables.archive, spark.createDataFrame([], OUTREACH_ARCHIVE))
    return replay(store, tables, history, spec, outreach.RUN_CLOCK)


def archive_replay_matches_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, whether the rebuilt target holds the same rows as the one applied in order.

    Each target has a store of its own, so both are made at the same time."""
    spec = outreach.SPEC
    with ThreadPoolExecutor(2) as pool:
        applied, rebuilt = [pool.submit(inheritable_thread_target(spark)(job), spark, folder)
                            for job in (outreach.apply_batches_in_order, rebuild_from_archive)]
    return compare_keys(applied.result(), rebuilt.result(), spec.columns, spec.keys,
                        ("applied_rows", "rebuilt_rows"))
