"""Apply runs against the tables of a :class:`ChangeStore`.

A run fixes its batches first, then, in this order:

1. compacts the changes into a work folder and rejects the batch if two changes
   would hit one row;
2. archives every staged row of those batches;
3. merges the compacted changes into the current snapshot, writes the result as a
   new snapshot folder and points the destination at it;
4. drops the consumed batches from staging.

A failure at any point leaves the previous tables readable.  A rerun finds the
archive and snapshot that the same run finished and doesn't write them again.  The
published snapshot names exactly the batches of its last run, so the next run
drains those that are still staged and applies all others, however late they
arrive and whatever their numbers.

The merge is broadcast only when the compacted changes are measured to be
smaller than ``max_broadcast_bytes``; otherwise it is a shuffle join.  The
compacted changes are written under the store first, which cuts lineage and
makes the measurement cheap.  Without a given bound it is 128 MiB, but a destination bucketed
on the match keys then gets its changes dealt to the buckets: that takes one pass over
the destination, a broadcast takes two.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DecimalType, MapType, StringType, StructType

from stagemerge.functions.names import col
from stagemerge.functions.stamp import utc_wall_clock
from stagemerge.operators.changes import filter_unversioned, latest_changes, project_columns
from stagemerge.operators.merge import (ACTION, ACTIONS, append_unversioned, classify_in_parts,
                                        listed_as_destination, merge_changes, merge_conflicts,
                                        merged_rows)
from stagemerge.operators.replay import replay_batches
from stagemerge.plans.apply import apply_changes, archive_rows
from stagemerge.session import new_run_folder
from stagemerge.sources.store import ChangeStore
from stagemerge.spec import MergeSpec, SpecError

DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024
# Changes of one bucket up to this size are merged by looking them up in memory.
MAX_HASHED_BYTES = 128 * 1024 * 1024
STEPS = ("archive", "snapshot", "report", "publish", "drain")
# Schema of a run-report table: rows touched per merge action, per batch.
REPORT_SCHEMA = "batch_no int, action string, rows long"


class ApplyError(RuntimeError):
    """An apply run failed; the message names the run and the cause."""


@dataclass
class RunReport:
    name: str
    batches: list[int]
    snapshot_written: bool = False
    strategy: str | None = None
    actions: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class TableFamily:
    """Catalog table names a run reads and writes.

    ``report``, when set, names a table partitioned by batch that receives
    each run's action counts, written before the snapshot is published so
    that a rerun never loses or repeats a report.  A run over several batches
    reports under its last one and zeros under the others.  Without an ``archive``
    the caller archives the rows."""
    staging: str
    destination: str
    archive: str | None
    report: str | None = None

    @classmethod
    def of(cls, table: str, incremental: bool = False, report: bool = False) -> TableFamily:
        return cls(staging=f"stg_{table}",
                   destination=f"inc_{table}" if incremental else table,
                   archive=f"archived_{table}",
                   report=f"merge_report_{table}" if report else None)


def row_width(frame: DataFrame) -> Column:
    """An upper-bound estimate of one row's in-memory size in bytes.

    Every field takes 8 bytes of a row, and text, decimals and nested values take their
    own length more, padded to 8."""
    parts = [F.lit(16 + 8 * len(frame.schema.fields))]
    for f in frame.schema.fields:
        if isinstance(f.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(col(f.name)), F.lit(0)) + 8)
        elif isinstance(f.dataType, DecimalType):
            parts.append(F.lit(16))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            parts.append(8 * F.coalesce(F.octet_length(F.to_json(F.struct(col(f.name)))), F.lit(0)))
    return sum(parts[1:], parts[0])


def choose_strategy(latest_bytes: int, max_broadcast_bytes: int) -> str:
    """Broadcast the compacted changes only below the measured size bound."""
    if max_broadcast_bytes > 0 and latest_bytes <= max_broadcast_bytes:
        return "broadcast"
    return "shuffle"


def write_measured(frame: DataFrame, path: str) -> int:
    """Write ``frame`` as Parquet and return its estimated size, measured
    during the write itself (no extra pass)."""
    observation = Observation(f"size_{uuid.uuid4().hex[:8]}")
    frame.observe(observation, F.sum(row_width(frame)).alias("bytes")) \
        .write.mode("overwrite").parquet(path)
    return int(observation.get.get("bytes") or 0)


def merged_by_broadcasts(destination: DataFrame, changes: DataFrame, spec: MergeSpec, now: datetime | None,
                         max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES // 2) -> DataFrame:
    """The destination after one run in the broadcast shape, for changes of any size.

    Changes beyond ``max_broadcast_bytes`` go out in several shares, one after the other.  Keys
    are dealt by hash, and each share is merged into the rows with its keys, which stay in place."""
    spark = destination.sparkSession
    latest_path, appended_path, merged_path = (new_run_folder(spark, f"broadcast-{part}")
                                               for part in ("changes", "appended", "merged"))
    size = write_measured(latest_changes(changes, spec), latest_path)
    latest = spark.read.parquet(latest_path)
    listed_as_destination(destination, filter_unversioned(changes, spec.source_ts), spec) \
        .write.parquet(appended_path)
    base = destination.unionByName(spark.read.schema(destination.schema).parquet(appended_path))
    shares = max(1, -(-size // max_broadcast_bytes))
    types = {f.name.lower(): f.dataType for f in destination.schema.fields}

    def of_share(rows: DataFrame, number: int) -> DataFrame:
        keys = [col(k).cast(types[k]) for k in spec.keys]
        return rows.where(F.pmod(F.xxhash64(*keys), F.lit(shares)) == number)

    for number in range(shares):
        merge_changes(of_share(base, number), of_share(latest, number), spec, now, "broadcast") \
            .write.mode("append").parquet(merged_path)
    return spark.read.schema(destination.schema).parquet(merged_path)


def _step(hook: Callable[[str], None] | None, name: str) -> None:
    if hook is not None:
        hook(name)


def apply_to_store(store: ChangeStore, spec: MergeSpec, tables: TableFamily,
                   changes: DataFrame, batches: Sequence[int], *, source: str, run: str = "",
                   now: datetime | None = None,
                   max_broadcast_bytes: int | None = None,
                   on_step: Callable[[str], None] | None = None) -> RunReport:
    """Archive ``changes`` and merge them into the destination; no drain.

    ``changes`` are the rows of ``batches`` from ``source``, a staging table or a
    stream.  A stream applies several batches under one ``run``, its micro-batch.
    Repeating an unfinished call reuses what it finished; a caller asks
    :meth:`ChangeStore.last_applied` before repeating a finished one."""
    report = RunReport(spec.name, sorted(batches))
    now = utc_wall_clock(now)
    destination = store.read(tables.destination)
    # The same batches on the same snapshot are the same piece of work.
    base = store.location(tables.destination).rstrip("/").rpartition("/")[2]
    work = hashlib.sha256(json.dumps([base, spec.name, source, run, report.batches]).encode()).hexdigest()
    notes = f"{store.folder(tables.destination)}/work/{work}"
    finished = store.read_note(f"{notes}/snapshot")
    # Archive and report parts are named after what they hold, so a rerun overwrites them
    # however it groups the batches.
    part = f"{source}-{run}" if run else source

    if finished is None:
        latest_path = store.new_path(tables.destination, f"work/{work}/latest")
        # The merge needs no other columns, so no others are shuffled and written.
        merged_columns = list(dict.fromkeys([*spec.columns, *spec.keys, spec.op_column]))
        ordering = [c for c in dict.fromkeys([*spec.dedupe_keys, *spec.change_order, spec.source_ts])
                    if c not in merged_columns]
        compacted = latest_changes(project_columns(changes, [*merged_columns, *ordering]), spec)
        latest_bytes = write_measured(project_columns(compacted, merged_columns), latest_path)
        latest = store.spark.read.parquet(latest_path)
        if not spec.dedupe_within_keys and merge_conflicts(
                append_unversioned(destination, changes, spec), latest, spec).limit(1).count():
            raise SpecError(f"more than one change would hit a row of {tables.destination}: "
                            f"changes are compacted on {', '.join(spec.dedupe_keys)} but "
                            f"matched on {', '.join(spec.keys)}")

    if tables.archive is not None and store.read_note(f"{notes}/archive") is None:
        store.overwrite_batches(tables.archive, archive_rows(changes, spec), spec.batch_column,
                                batches, part)
        store.write_note(f"{notes}/archive", True)
    _step(on_step, "archive")

    if finished is None:
        before = store.last_applied(tables.destination)
        known = before.get(source, {})
        same_run = known.get("batches", []) if run and known.get("run") == run else []
        applied = before | {source: {"run": run, "batches": sorted({*same_run, *batches})}}
        path = _write_merged(store, spec, tables, changes, latest, latest_bytes, destination,
                             applied, report, now, max_broadcast_bytes)
        finished = {"path": path, "actions": report.actions, "strategy": report.strategy}
        store.write_note(f"{notes}/snapshot", finished)
        report.snapshot_written = True
    report.actions, report.strategy = finished["actions"], finished["strategy"]
    _step(on_step, "snapshot")

    if tables.report is not None:
        counts = store.spark.createDataFrame(
            [(b, a, report.actions.get(a, 0) if b == max(batches) else 0)
             for b in report.batches for a in ACTIONS], REPORT_SCHEMA)
        store.overwrite_batches(tables.report, counts, "batch_no", batches, part)
        _step(on_step, "report")

    store.publish_snapshot(tables.destination, finished["path"])
    _step(on_step, "publish")
    return report


def _write_merged(store: ChangeStore, spec: MergeSpec, tables: TableFamily, changes: DataFrame,
                  latest: DataFrame, latest_bytes: int, destination: DataFrame,
                  applied_after: dict[str, dict], report: RunReport, now: datetime,
                  max_broadcast_bytes: int | None) -> str:
    """Write the merged destination as a new snapshot, count its actions; returns its folder."""
    layout = store.bucketing(tables.destination)
    bucketed = layout is not None and set(layout[1]) == set(spec.keys)
    if max_broadcast_bytes is None:
        max_broadcast_bytes = 0 if bucketed else DEFAULT_MAX_BROADCAST_BYTES
    report.strategy = choose_strategy(latest_bytes, max_broadcast_bytes)
    observations = []

    def observed(classified: DataFrame) -> DataFrame:
        observations.append(Observation(f"actions_{uuid.uuid4().hex[:8]}"))
        return classified.observe(observations[-1], *[F.count_if(F.col(ACTION) == a).alias(a)
                                                      for a in ACTIONS])

    types = {f.name.lower(): f.dataType for f in destination.schema.fields}
    unversioned = listed_as_destination(destination, filter_unversioned(changes, spec.source_ts), spec)
    if bucketed:
        # bucketed on the match keys: merge bucket by bucket, never shuffling the destination
        report.strategy += "+bucketed"
        if report.strategy.startswith("shuffle"):
            # Dealt to the buckets once, kept for the two joins that read them.
            latest = latest.repartition(layout[0], *[col(k) for k in spec.keys]).persist()
        unversioned = unversioned.persist()
        # One observation over all of it: the parts can come from different sessions
        # (a stream's micro-batch), and only the executing session reports metrics.
        classified = classify_in_parts(
            destination, unversioned, latest, spec,
            broadcast=report.strategy.startswith("broadcast"), buckets=layout[0],
            hashed=latest_bytes <= layout[0] * MAX_HASHED_BYTES)
        merged = merged_rows(observed(classified), destination.columns, types, spec, now)
    else:
        applied = apply_changes(destination, changes, spec, now, report.strategy, latest=latest)
        merged = merged_rows(observed(applied.classified), destination.columns, types, spec, now)
    try:
        path = store.write_snapshot(tables.destination, merged, applied_after)
    finally:
        latest.unpersist()
        unversioned.unpersist()
    report.actions = {a: sum(int(o.get[a]) for o in observations) for a in ACTIONS}
    return path


def apply_pending(store: ChangeStore, spec: MergeSpec, tables: TableFamily, *,
                  batches: str | Sequence[int] = "all", now: datetime | None = None,
                  max_broadcast_bytes: int | None = None,
                  on_step: Callable[[str], None] | None = None) -> RunReport:
    """One retry-safe run over staged batches, taken together as one batch.

    ``batches`` is ``"all"`` (every pending batch), ``"oldest"`` or explicit
    batch numbers.  The set is fixed at the start, so batches that arrive
    during the run stay staged for the next one.  If the run before failed after
    publishing, its batches are drained first; ``"oldest"`` then has done its work."""
    try:
        pending = store.pending_batches(tables.staging)
        last = store.last_applied(tables.destination).get(tables.staging, {}).get("batches", [])
        left = sorted(set(last) & set(pending))
        store.drop_batches(tables.staging, spec.batch_column, left)
        pending = [b for b in pending if b not in left]
        if left and batches == "oldest":
            chosen = []
        elif batches == "all":
            chosen = pending
        elif batches == "oldest":
            chosen = pending[:1]
        else:
            chosen = sorted(set(batches) & set(pending))
        if not chosen:
            return RunReport(spec.name, [])
        spec.check_schemas(store.read(tables.staging).schema,
                           store.read(tables.destination).schema)
        changes = store.read(tables.staging).where(col(spec.batch_column).isin(*chosen))
        report = apply_to_store(store, spec, tables, changes, chosen, source=tables.staging, now=now,
                                max_broadcast_bytes=max_broadcast_bytes, on_step=on_step)
        store.drop_batches(tables.staging, spec.batch_column, chosen)
        _step(on_step, "drain")
        return report
    except Exception as exc:
        raise ApplyError(f"Error in {spec.name}: {exc}") from exc


def apply_in_order(store: ChangeStore, spec: MergeSpec, tables: TableFamily, *,
                   now: datetime | None = None,
                   max_broadcast_bytes: int | None = None,
                   on_step: Callable[[str], None] | None = None) -> list[RunReport]:
    """Apply every pending batch alone, in ascending batch order.

    Each batch is its own retry-safe run, so the destination moves one
    snapshot per batch and a rerun resumes at the first unfinished batch."""
    now = utc_wall_clock(now)
    reports = []
    for batch in store.pending_batches(tables.staging):
        reports.append(apply_pending(store, spec, tables, batches=[batch], now=now,
                                     max_broadcast_bytes=max_broadcast_bytes, on_step=on_step))
    return reports


def replay_in_order(store: ChangeStore, spec: MergeSpec, tables: TableFamily, *,
                    now: datetime | None = None) -> list[int]:
    """Leave the tables as :func:`apply_in_order` does, but write one snapshot for all batches.

    Meant for long histories, where a snapshot per batch takes most of the time.  Every
    batch is archived, and all are drained once the snapshot is published; a rerun after a failure
    starts with the batches that are still staged.  Returns the batches applied."""
    if not spec.dedupe_within_keys:
        return [b for r in apply_in_order(store, spec, tables, now=now) for b in r.batches]
    # Drains what a failed run published but left staged.
    apply_pending(store, spec, tables, batches=[], now=now)
    batches = store.pending_batches(tables.staging)
    if batches:
        changes, destination = store.read(tables.staging), store.read(tables.destination)
        changes = changes.where(col(spec.batch_column).isin(*batches))
        spec.check_schemas(changes.schema, destination.schema)
        store.overwrite_batches(tables.archive, archive_rows(changes, spec), spec.batch_column, batches,
                                tables.staging)
        applied = store.last_applied(tables.destination) | {
            tables.staging: {"run": "", "batches": batches}}
        store.publish_snapshot(tables.destination, store.write_snapshot(
            tables.destination, replay_batches(destination, changes, spec, utc_wall_clock(now)), applied))
        store.drop_batches(tables.staging, spec.batch_column, batches)
    return batches
