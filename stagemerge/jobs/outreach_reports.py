"""Reports over the outreach tables: batch profiles, skew, dirt and run effects.

Each function takes ``(spark, folder)`` like those in
:mod:`stagemerge.jobs.outreach` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagemerge.functions.ops import UPDATE_OP
from stagemerge.jobs.outreach import (ARCHIVE, HISTORY_TIE_BREAKERS, KAFKA_POSITION, RUN_CLOCK,
                                      SPEC, _base, _latest, _staging, _target)
from stagemerge.operators import changes as ch
from stagemerge.operators import merge as mg
from stagemerge.operators import reports as rp
from stagemerge.operators.upkeep import row_copies, validity_periods
from stagemerge.plans.apply import apply_changes, archive_rows
from stagemerge.plans.jobs import merged_by_broadcasts
from stagemerge.sources.tables import read_table


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    return ch.eligible_changes(_staging(spark, folder), SPEC)


def merge_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows touched per merge action in one run: five rows, zeros included."""
    return mg.action_counts(mg.classify_changes(_base(spark, folder), _latest(spark, folder), SPEC))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rp.batch_summary(_staging(spark, folder), SPEC)


def op_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rp.op_code_counts(_staging(spark, folder), SPEC)


def ignored_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ch.ignored_changes(_staging(spark, folder), SPEC)


def superseded_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible changes losing to a newer change of the same id."""
    return rp.superseded(_eligible(spark, folder), _latest(spark, folder), SPEC.dedupe_keys,
                         KAFKA_POSITION)


def duplicate_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repeated_messages(_staging(spark, folder), KAFKA_POSITION)


def stale_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rp.stale_overwrites(_base(spark, folder), _latest(spark, folder), SPEC)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rp.late_changes(_eligible(spark, folder), SPEC, KAFKA_POSITION)


def null_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rp.null_key_rows(_staging(spark, folder), SPEC.keys)


def destination_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return rp.duplicate_keys(_target(spark, folder), SPEC.keys)


def unversioned_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return rp.unversioned_collisions(_target(spark, folder), _staging(spark, folder), SPEC)


def dropped_client_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rp.dropped_clients(_eligible(spark, folder), SPEC)


def _archive_after_run(spark: SparkSession, folder: str) -> DataFrame:
    archived = read_table(spark, folder, ARCHIVE)
    return archived.unionByName(archive_rows(_staging(spark, folder), SPEC))


def archive_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rp.batch_counts(_archive_after_run(spark, folder), SPEC)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose rows the flagship run changes, inserts or deletes."""
    before = _target(spark, folder)
    after = apply_changes(before, _staging(spark, folder), SPEC, RUN_CLOCK,
                          latest=_latest(spark, folder)).destination
    return rp.snapshot_diff(before, after, SPEC.keys)


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived and pending change of an id, numbered by source time."""
    rows = _archive_after_run(spark, folder)
    return rp.versioned_history(rows, SPEC).select(
        "id", "client_id", "op", "source_timestamp_ms", "batch_no", "version")


def hot_entities(spark: SparkSession, folder: str) -> DataFrame:
    return rp.hot_entities(_eligible(spark, folder))


def changes_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return rp.changes_per_client(_staging(spark, folder), SPEC)


def tied_latest_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rp.tied_latest(_eligible(spark, folder), SPEC, KAFKA_POSITION)


def apply_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rp.arrival_lag_quantiles(_staging(spark, folder), SPEC)


def approx_distinct_changed_ids(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_changed_entities(_eligible(spark, folder), SPEC)


def unmatched_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest '+U' changes for entities the destination lacks: inserted anyway."""
    return mg.unmatched_changes(_base(spark, folder), _latest(spark, folder), SPEC, [UPDATE_OP])


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    return rp.removed_keys(_base(spark, folder), _latest(spark, folder), SPEC)


def shared_ids(spark: SparkSession, folder: str) -> DataFrame:
    return rp.shared_entities(_target(spark, folder))


def blind_appended_changes(spark: SparkSession, folder: str) -> DataFrame:
    rows = rp.blind_appended(_staging(spark, folder), SPEC)
    return ch.project_columns(rows, [*SPEC.columns, SPEC.batch_column, *KAFKA_POSITION])



def entity_validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each version that archived and pending changes gave an (id, client_id), and its end."""
    return validity_periods(_archive_after_run(spark, folder), SPEC, HISTORY_TIE_BREAKERS)


def broadcast_vs_shuffle_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the flagship run's result, and its copies under each merge shape.

    Forces the broadcast shape whatever the changes' size, to compare the two; runs that
    write tables measure the changes first."""
    target, staging = _target(spark, folder), _staging(spark, folder)
    shuffled = apply_changes(target, staging, SPEC, RUN_CLOCK, "shuffle").destination
    return row_copies(merged_by_broadcasts(target, staging, SPEC, RUN_CLOCK), shuffled, target.columns,
                      ("broadcast_copies", "shuffle_copies"))
