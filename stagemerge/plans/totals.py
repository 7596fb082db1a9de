"""Row counts of a destination per group, kept current from what each batch changes.

A batch takes updated and deleted rows out of their old groups and adds updated, inserted and
appended rows to their new ones.  Only rows that a change matches are looked up in the destination,
by key; it is never counted again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemerge.functions.names import col
from stagemerge.functions.ops import is_upsert_op
from stagemerge.operators.changes import filter_unversioned, latest_changes
from stagemerge.operators.merge import append_unversioned, change_column, matched_pairs, merge_insert
from stagemerge.plans.jobs import TableFamily, apply_pending
from stagemerge.sources.store import ChangeStore
from stagemerge.spec import MergeSpec

ROWS = "rows"


def count_groups(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``(groups, rows)`` of a whole table, NULL being a group of its own."""
    return rows.groupBy(*[col(g) for g in groups]).agg(F.count("*").alias(ROWS))


def count_changes(destination: DataFrame, changes: DataFrame, spec: MergeSpec,
                  groups: Sequence[str]) -> DataFrame:
    """``(groups, rows)``: by how much applying ``changes`` will move each group's count.

    ``groups`` are listed columns of the description."""
    needed = list(dict.fromkeys([*spec.keys, *groups]))
    latest = latest_changes(changes, spec)
    base = append_unversioned(destination, changes, spec)
    narrow = base.select(*[col(c) for c in needed])
    pairs = matched_pairs(narrow, latest, spec)

    def moved(rows: DataFrame, columns: Sequence[str], by: int) -> DataFrame:
        return rows.select(*[F.col(c).alias(g) for c, g in zip(columns, groups)], F.lit(by).alias(ROWS))

    updated = pairs.where(is_upsert_op(F.col(change_column(spec.op_column))))
    new = [g if g in spec.keys else change_column(g) for g in groups]
    parts = [moved(filter_unversioned(changes, spec.source_ts), groups, 1), moved(pairs, groups, -1),
             moved(updated, new, 1), moved(merge_insert(narrow, latest, spec), groups, 1)]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return (together.groupBy(*[col(g) for g in groups]).agg(F.sum(ROWS).alias(ROWS))
            .where(F.col(ROWS) != 0))


def apply_with_totals(store: ChangeStore, spec: MergeSpec, tables: TableFamily,
                      groups: Sequence[str], totals_path: str, *,
                      now: datetime | None = None) -> list[int]:
    """Apply every pending batch alone, in order, and keep ``totals_path`` current.

    The totals after a batch are written to ``batch=<number>`` before the batch is applied, and
    those of the target as it was at first to ``batch=start``.  A rerun after a failure writes the
    open batch's totals again from those before it, so it neither loses nor repeats a change.
    Returns the batches applied."""
    def total(path: str) -> DataFrame:
        return store.spark.read.parquet(path)

    # Drains what a failed run published but left staged.
    apply_pending(store, spec, tables, batches=[], now=now)
    last = store.last_applied(tables.destination).get(tables.staging, {}).get("batches", [])
    before = f"{totals_path}/batch={last[-1] if last else 'start'}"
    try:
        total(before)
    except AnalysisException:
        count_groups(store.read(tables.destination), groups).write.mode("overwrite").parquet(before)
    done = []
    for batch in [b for b in store.pending_batches(tables.staging) if b not in last]:
        changes = store.read(tables.staging).where(col(spec.batch_column) == batch)
        moves = count_changes(store.read(tables.destination), changes, spec, groups)
        after = f"{totals_path}/batch={batch}"
        (total(before).unionByName(moves).groupBy(*[col(g) for g in groups])
         .agg(F.sum(ROWS).alias(ROWS)).where(F.col(ROWS) > 0).write.mode("overwrite").parquet(after))
        apply_pending(store, spec, tables, batches=[batch], now=now)
        before = after
        done.append(batch)
    return done
