"""Runs driven by the settings table ``merge_settings``.

A settings row is the text form of a table description.  Rows are checked
and resolved with :mod:`stagemerge.operators.settings`; a run reads exactly
one resolved row (a handful of names) to build its :class:`MergeSpec`, and
rejects a missing or invalid row before reading any table data.

Known table families add what a settings row cannot say: their
tie-breaking columns and how to load them into a store.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemerge.functions.names import clean_name
from stagemerge.jobs import contact, outreach
from stagemerge.operators import settings as st
from stagemerge.plans.jobs import TableFamily, apply_pending, apply_to_store
from stagemerge.sources.store import ChangeStore
from stagemerge.sources.tables import read_table
from stagemerge.spec import BATCH_COLUMN, MergeSpec, SpecError

LOG = logging.getLogger(__name__)

SETTINGS = "merge_settings"
# The description apply_from_settings runs: outreach events matched by id alone.
BY_ID_RUN = "apply_outreach_event_by_id"

# Per known table: its staging and destination tables, tie-breakers and store loader.
FAMILIES = {
    outreach.TABLE: (outreach.STAGING, outreach.TABLE, outreach.TIE_BREAKERS, outreach.open_store),
    contact.TABLE: (contact.STAGING, contact.TABLE, tuple(contact.SPEC.tie_breakers),
                    contact.open_store),
}


def settings_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SETTINGS)


def validate_settings(spark: SparkSession, folder: str) -> DataFrame:
    return st.validate_settings(settings_rows(spark, folder))


def resolve_settings(spark: SparkSession, folder: str) -> DataFrame:
    return st.resolve_settings(settings_rows(spark, folder))


def check_spec_against_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Columns each description of a known table needs but its tables lack."""
    schemas = {}
    for table, (staging, destination, _, _) in FAMILIES.items():
        schemas[(table, "staging")] = read_table(spark, folder, staging).columns
        schemas[(table, "destination")] = read_table(spark, folder, destination).columns
    return st.missing_columns(settings_rows(spark, folder), st.schema_columns(spark, schemas))


def spec_for(spark: SparkSession, folder: str, file_name: str) -> MergeSpec:
    """The validated description named ``file_name``; raises if absent or invalid."""
    settings = settings_rows(spark, folder).where(F.col("file_name") == file_name)
    checked = st.validate_settings(settings).collect()
    if not checked:
        raise SpecError(f"Error in {file_name}: no such settings row")
    row = checked[0]
    if not row["is_valid"]:
        problems = {k: row[k] for k in ("missing_settings", "keys_not_listed", "audit_listed")
                    if row[k]}
        raise SpecError(f"Error in {file_name}: invalid settings {problems}")
    raw = settings.first().asDict()
    table = clean_name(raw["table_name"])
    tie_breakers = FAMILIES[table][2] if table in FAMILIES else ()
    return MergeSpec.from_settings(raw, tie_breakers=tie_breakers)


def apply_from_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the description named ``apply_outreach_event_by_id``; the new target."""
    spec = spec_for(spark, folder, BY_ID_RUN)
    if spec.table not in FAMILIES:
        raise SpecError(f"Error in {spec.name}: no tables known for {spec.table}")
    store, tables = FAMILIES[spec.table][3](spark, folder, spec.name)
    apply_pending(store, spec, tables, batches="all", now=outreach.RUN_CLOCK)
    return store.read(tables.destination)


def _apply_alone(store: ChangeStore, shared: TableFamily, spec: MergeSpec, number: int) -> tuple:
    """Apply all staged rows to a branch of the destination; staging stays full.

    Returns the staged, updated, deleted, inserted and resulting rows."""
    changes = store.read(shared.staging)
    spec.check_schemas(changes.schema, store.read(shared.destination).schema)
    own = replace(shared, destination=f"{shared.destination}_{number}",
                  archive=f"{shared.archive}_{number}")
    store.branch(own.destination, store.location(shared.destination), shared.destination)
    store.create_partitioned(own.archive, store.read(shared.archive).limit(0), spec.batch_column)
    report = apply_to_store(store, spec, own, changes, store.pending_batches(own.staging),
                            source=own.staging, now=outreach.RUN_CLOCK)
    return (changes.count(), *[report.actions[a] for a in ("update", "delete", "insert")],
            store.read(own.destination).count())


def apply_all_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid description; one report row for each.

    Descriptions of one table are alternatives: each applies all staged rows as one
    batch to its own branch of the destination, and staging is emptied after the last.
    A description that fails is reported as not applied, with its cause in the log,
    and the others still run."""
    resolved = st.resolve_settings(settings_rows(spark, folder)).select("file_name", "table_name")
    stores: dict[str, tuple[ChangeStore, TableFamily]] = {}
    rows = []
    for number, (name, table) in enumerate(sorted(map(tuple, resolved.collect()))):
        try:
            spec = spec_for(spark, folder, name)
            if table not in FAMILIES:
                raise SpecError(f"Error in {name}: no tables known for {table}")
            if table not in stores:
                stores[table] = FAMILIES[table][3](spark, folder, f"all_{table}")
            rows.append((name, table, True, *_apply_alone(*stores[table], spec, number)))
        except (SpecError, PySparkException) as problem:
            LOG.warning("%s was not applied: %s", name, problem)
            rows.append((name, table, False, *[None] * 5))
    for store, tables in stores.values():
        store.drop_batches(tables.staging, BATCH_COLUMN, store.pending_batches(tables.staging))
    return spark.createDataFrame(
        rows, "file_name string, table_name string, applied boolean, staged long, updated long, "
              "deleted long, inserted long, rows_after long")
