"""Apply runs and step-by-step views for the outreach event tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
outreach tables as ``<name>.parquet``: staging ``stg_outreach_event``, the
target ``outreach_event``, the incremental target ``inc_outreach_event`` and
the archive ``archived_outreach_event``.  Runs use the table description
below and a fixed clock, so their results are reproducible.

Functions whose name starts with ``apply_`` are table jobs: they load the
tables into a fresh :class:`ChangeStore` under the session's shared folder,
run the retry-safe job and return the table it wrote.  The others are
lazy DataFrames over the same inputs, one per step of the run.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemerge.functions.names import split_names
from stagemerge.operators import changes as ch
from stagemerge.operators import merge as mg
from stagemerge.plans.apply import apply_changes, archive_rows
from stagemerge.plans.jobs import REPORT_SCHEMA, TableFamily, apply_in_order, apply_pending
from stagemerge.plans.months import apply_to_months, load_by_month, read_by_month
from stagemerge.plans.totals import apply_with_totals
from stagemerge.session import new_database_name, new_run_folder
from stagemerge.sources.schemas import OUTREACH_ARCHIVE, OUTREACH_STAGING
from stagemerge.sources.store import ChangeStore
from stagemerge.sources.tables import read_table
from stagemerge.spec import MergeSpec

TABLE = "outreach_event"
STAGING = "stg_outreach_event"
INCREMENTAL = "inc_outreach_event"
ARCHIVE = "archived_outreach_event"

# The outreach table description: listed columns (two names quoted, as in
# a hand-written description), composite match keys, default timestamps.
LISTED_TEXT = ('id, client_id, program_id, message_id, outreach_attempt_id, outreach_detail_id, '
               'channel_id, vendor, "result", reason, metadata, "timestamp", op, '
               'kafka_timestamp_ms, source_timestamp_ms')
KEYS_TEXT = "id, client_id"
# Messages carry their Kafka position; equal source times go to the later message.
TIE_BREAKERS = ("kafka_offset", "kafka_partition")
KAFKA_POSITION = ("kafka_partition", "kafka_offset")
# The archive keeps no position: later arrival, later load, then the greatest values.
HISTORY_TIE_BREAKERS = ("kafka_timestamp_ms", "dw_created_timestamp_ms", *split_names(LISTED_TEXT))

# The clock of the packaged runs, UTC wall clock.
RUN_CLOCK = datetime(2024, 4, 1, 0, 0, 0)
# A clock with sub-millisecond digits, to show the stamp's rounding.
FRACTIONAL_CLOCK = datetime(2024, 4, 1, 0, 0, 0, 123789)
# The batch an oldest-batch run consumes.
OLDEST_BATCH = 21


def outreach_spec(name: str = "apply_outreach_event_changes", keys: str = KEYS_TEXT,
                  dedupe_keys: tuple[str, ...] | None = None) -> MergeSpec:
    return MergeSpec(name=name, namespace="engagement", table=TABLE,
                     columns=split_names(LISTED_TEXT), keys=split_names(keys),
                     tie_breakers=TIE_BREAKERS, dedupe_keys=dedupe_keys)


SPEC = outreach_spec()
COMPOSITE_SPEC = outreach_spec("apply_outreach_event_per_key", dedupe_keys=("id", "client_id"))


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGING)


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return mg.append_unversioned(_target(spark, folder), _staging(spark, folder), SPEC)


def _latest(spark: SparkSession, folder: str, spec: MergeSpec = SPEC) -> DataFrame:
    """Latest changes with their listed columns and Kafka position."""
    eligible = ch.eligible_changes(_staging(spark, folder), spec)
    latest = ch.latest_per_key(eligible, spec.dedupe_keys, spec.change_order)
    return ch.project_columns(latest, [*spec.columns, *KAFKA_POSITION])


def _applied(spark: SparkSession, folder: str, spec: MergeSpec = SPEC, now=RUN_CLOCK):
    return apply_changes(_target(spark, folder), _staging(spark, folder), spec, now,
                         latest=_latest(spark, folder, spec))


# -- scans -----------------------------------------------------------------
def staging_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All pending changes, 19 declared columns, unchanged."""
    return _staging(spark, folder)


def destination_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The target's current rows, 16 declared columns, unchanged."""
    return _target(spark, folder)


# -- steps 1-3 and 5 ---------------------------------------------------
def append_unversioned(spark: SparkSession, folder: str) -> DataFrame:
    """Step 1: the target plus every staging row without a source time."""
    return _base(spark, folder)


def archive_unversioned(spark: SparkSession, folder: str) -> DataFrame:
    """Step 2: archive rows of the unversioned staging rows."""
    return archive_rows(ch.filter_unversioned(_staging(spark, folder), SPEC.source_ts), SPEC)


def purge_unversioned(spark: SparkSession, folder: str) -> DataFrame:
    """Step 3: staging without its unversioned rows."""
    return ch.purge_unversioned(_staging(spark, folder), SPEC.source_ts)


def archive_versioned(spark: SparkSession, folder: str) -> DataFrame:
    """Step 5: archive rows of every versioned staging row, applied or not."""
    return archive_rows(ch.purge_unversioned(_staging(spark, folder), SPEC.source_ts), SPEC)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Staging cut to the listed columns in their configured order."""
    return ch.project_columns(_staging(spark, folder), SPEC.columns)


def project_archive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Staging cut to the archive's columns: listed columns and created time."""
    return ch.project_archive_columns(_staging(spark, folder), SPEC)


def filter_unversioned(spark: SparkSession, folder: str) -> DataFrame:
    return ch.filter_unversioned(_staging(spark, folder), SPEC.source_ts)


def filter_change_ops(spark: SparkSession, folder: str) -> DataFrame:
    return ch.eligible_changes(_staging(spark, folder), SPEC)


# -- step 4: compaction ------------------------------------------------
def rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's eligible changes numbered from the newest."""
    eligible = ch.eligible_changes(_staging(spark, folder), SPEC)
    ranked = ch.rank_changes(eligible, SPEC.dedupe_keys, SPEC.change_order, "rn",
                             split_hot_keys=True)
    return ch.project_columns(ranked, [*SPEC.columns, *KAFKA_POSITION, "rn"])


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest eligible change per id."""
    return _latest(spark, folder)


def latest_per_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest eligible change per (id, client_id)."""
    return _latest(spark, folder, COMPOSITE_SPEC)


# -- step 4: merge -----------------------------------------------------
def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return mg.classify_changes(_base(spark, folder), _latest(spark, folder), SPEC)


def _change_view(classified: DataFrame) -> DataFrame:
    """Keys (from the base row, else the change), base time and change identity."""
    c = mg.change_column
    in_base = F.col(mg.IN_BASE).isNotNull()
    return classified.select(
        F.when(in_base, F.col("id")).otherwise(F.col(c("id"))).alias("id"),
        F.when(in_base, F.col("client_id")).otherwise(F.col(c("client_id"))).alias("client_id"),
        F.col("source_timestamp_ms").alias("base_source_timestamp_ms"),
        F.col(c("op")).alias("change_op"),
        F.col(c("source_timestamp_ms")).alias("change_source_timestamp_ms"),
        F.col(c("kafka_partition")).alias("change_kafka_partition"),
        F.col(c("kafka_offset")).alias("change_kafka_offset"),
        F.col(mg.ACTION).alias("action"),
    )


def classify_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: every base row and every lone latest change with its action."""
    return _change_view(_classified(spark, folder))


def match_on_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Base rows paired with the latest change on (id, client_id)."""
    return _change_view(mg.matched_pairs(_base(spark, folder), _latest(spark, folder), SPEC)) \
        .drop("action")


def merge_update(spark: SparkSession, folder: str) -> DataFrame:
    return mg.merge_update(_base(spark, folder), _latest(spark, folder), SPEC, RUN_CLOCK)


def merge_delete(spark: SparkSession, folder: str) -> DataFrame:
    return mg.merge_delete(_base(spark, folder), _latest(spark, folder), SPEC)


def merge_insert(spark: SparkSession, folder: str) -> DataFrame:
    return mg.merge_insert(_base(spark, folder), _latest(spark, folder), SPEC)


def merge_keep_untouched(spark: SparkSession, folder: str) -> DataFrame:
    return mg.merge_keep_untouched(_base(spark, folder), _latest(spark, folder), SPEC)


def merge_skip_orphan_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return mg.merge_skip_orphan_deletes(_base(spark, folder), _latest(spark, folder), SPEC)


def merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The merge step alone, on the target without the unversioned append."""
    return mg.merge_changes(_target(spark, folder), _latest(spark, folder), SPEC, RUN_CLOCK)


def stamp_modified(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and stamp of updated rows, the clock rounded half up to milliseconds."""
    updated = mg.merge_update(_base(spark, folder), _latest(spark, folder), SPEC,
                              FRACTIONAL_CLOCK)
    return updated.select("id", "client_id", SPEC.modified_ts)


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids two or more per-(id, client_id) changes would hit under key id alone."""
    spec = outreach_spec("outreach_event_conflicts", keys="id", dedupe_keys=("id", "client_id"))
    return mg.merge_conflicts(_base(spark, folder), _latest(spark, folder, spec), spec)


# -- table jobs --------------------------------------------------------
def open_store(spark: SparkSession, folder: str, label: str, *, incremental: bool = False,
               with_archive: bool = False, with_staging: bool = True,
               with_report: bool = False, buckets: int = 0,
               by_month: bool = False) -> tuple[ChangeStore, TableFamily]:
    """A fresh store holding the folder's outreach tables.

    Without staging the store is ready for a change stream; with a report
    table it also records each run's action counts; with ``buckets`` the
    destination is bucketed on the match keys, and with ``by_month`` it has a
    partition per month of the source time."""
    store = ChangeStore.create(spark, new_database_name(), new_run_folder(spark, label))
    tables = TableFamily.of(TABLE, incremental, report=with_report)
    if with_staging:
        store.load_staging(tables.staging, _staging(spark, folder))
    if with_report:
        store.create_partitioned(tables.report, spark.createDataFrame([], REPORT_SCHEMA))
    rows = read_table(spark, folder, INCREMENTAL if incremental else TABLE)
    if by_month:
        load_by_month(store, tables.destination, rows, SPEC.source_ts)
    else:
        store.load_destination(tables.destination, rows, bucket_keys=SPEC.keys, buckets=buckets)
    archive = (read_table(spark, folder, ARCHIVE) if with_archive
               else spark.createDataFrame([], OUTREACH_ARCHIVE))
    store.create_partitioned(tables.archive, archive)
    return store, tables


def apply_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending changes to the target as one batch; the new target."""
    store, tables = open_store(spark, folder, "apply_to_target")
    apply_pending(store, SPEC, tables, batches="all", now=RUN_CLOCK)
    return store.read(tables.destination)


def merge_touched_months(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`apply_to_target`, on a target stored by month of which only the months with a
    changed row are rewritten; the new target with each row's month."""
    store, tables = open_store(spark, folder, "merge_touched_months", by_month=True)
    apply_to_months(store, SPEC, tables, now=RUN_CLOCK)
    return read_by_month(store, tables.destination)


def client_totals_kept_current(spark: SparkSession, folder: str) -> DataFrame:
    """The target's rows per client and result after every applied batch."""
    store, tables = open_store(spark, folder, "client_totals", buckets=snapshot_buckets(spark))
    path = new_run_folder(spark, "client-totals")
    batches = apply_with_totals(store, SPEC, tables, ["client_id", "result"], path, now=RUN_CLOCK)
    totals = [spark.read.parquet(f"{path}/batch={b}").select(
        F.lit(b).alias("batch_no"), "client_id", "result", "rows") for b in batches]
    return reduce(DataFrame.unionByName, totals)


def apply_to_target_composite_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`apply_to_target`, compacting per (id, client_id)."""
    store, tables = open_store(spark, folder, "apply_per_key")
    apply_pending(store, COMPOSITE_SPEC, tables, batches="all", now=RUN_CLOCK)
    return store.read(tables.destination)


def apply_to_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending changes to the incremental target instead."""
    store, tables = open_store(spark, folder, "apply_to_incremental", incremental=True)
    apply_pending(store, SPEC, tables, batches="all", now=RUN_CLOCK)
    return store.read(tables.destination)


def apply_batch_retry_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the oldest pending batch, retry-safe; the new target."""
    store, tables = open_store(spark, folder, "apply_oldest_batch")
    apply_pending(store, SPEC, tables, batches=[OLDEST_BATCH], now=RUN_CLOCK)
    return store.read(tables.destination)


def snapshot_buckets(spark: SparkSession) -> int:
    """Bucket count for destinations that many runs rewrite: one per shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_batches_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each pending batch alone, oldest first; the final target.

    The target is bucketed on the match keys, so each of the runs merges
    bucket by bucket without shuffling it."""
    store, tables = open_store(spark, folder, "apply_in_order", buckets=snapshot_buckets(spark))
    apply_in_order(store, SPEC, tables, now=RUN_CLOCK)
    return store.read(tables.destination)


def archive_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The archive after archiving every staged row into its batch partition."""
    store, tables = open_store(spark, folder, "archive_batch", with_archive=True)
    staged = store.read(tables.staging)
    batches = store.pending_batches(tables.staging)
    store.overwrite_batches(tables.archive, archive_rows(staged, SPEC), SPEC.batch_column, batches,
                            "archive_batch")
    return store.read(tables.archive)


def drain_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after the oldest batch was archived, applied and then drained."""
    store, tables = open_store(spark, folder, "drain_staging")
    apply_pending(store, SPEC, tables, batches=[OLDEST_BATCH], now=RUN_CLOCK)
    return store.read(tables.staging).select(*OUTREACH_STAGING.fieldNames())
