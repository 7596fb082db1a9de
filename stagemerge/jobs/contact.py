"""Apply runs for the contact preference tables, a second table description.

Contact preferences are keyed by ``id`` alone, ordered by ``change_ts_ms``,
loaded at ``loaded_at`` and stamped in ``merged_at``: none of the default
timestamp names apply, which is what this description exercises.  Changes
with equal change times go to the later load, then to the greater operation code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagemerge.jobs.outreach import RUN_CLOCK
from stagemerge.operators import changes as ch
from stagemerge.plans.jobs import TableFamily, apply_pending
from stagemerge.session import new_database_name, new_run_folder
from stagemerge.sources.schemas import CONTACT_LISTED, CONTACT_STAGING
from stagemerge.sources.store import ChangeStore
from stagemerge.sources.tables import read_table
from stagemerge.spec import MergeSpec

TABLE = "contact_preference"
STAGING = "stg_contact_preference"

SPEC = MergeSpec(
    name="apply_contact_preference_changes", namespace="engagement", table=TABLE,
    columns=[n for n, _ in CONTACT_LISTED], keys=["id"],
    source_ts="change_ts_ms", created_ts="loaded_at", modified_ts="merged_at",
    tie_breakers=["loaded_at", "op"],
)

# The archive of contact changes: listed columns, load time, batch number.
CONTACT_ARCHIVE = StructType([f for f in CONTACT_STAGING.fields])


def staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGING)


def destination_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def open_store(spark: SparkSession, folder: str, label: str, *,
               with_staging: bool = True) -> tuple[ChangeStore, TableFamily]:
    """A fresh store holding the folder's contact preference tables."""
    store = ChangeStore.create(spark, new_database_name(), new_run_folder(spark, label))
    tables = TableFamily.of(TABLE)
    if with_staging:
        store.load_staging(tables.staging, staging_rows(spark, folder))
    store.load_destination(tables.destination, destination_rows(spark, folder))
    store.create_partitioned(tables.archive, spark.createDataFrame([], CONTACT_ARCHIVE))
    return store, tables


def custom_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest eligible change per contact, on the renamed change-time column."""
    return ch.latest_changes(staging_rows(spark, folder), SPEC)


def apply_custom_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending contact changes as one batch; the new destination."""
    spec = SPEC
    spec.check_schemas(staging_rows(spark, folder).schema, destination_rows(spark, folder).schema)
    store, tables = open_store(spark, folder, "apply_contact_preference")
    apply_pending(store, spec, tables, batches="all", now=RUN_CLOCK)
    return store.read(tables.destination)
