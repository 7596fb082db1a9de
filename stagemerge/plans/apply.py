"""One apply run as a pure function of DataFrames.

``apply_changes`` turns a destination and a batch of staged changes into the
next destination and the archive rows, without writing anything:

1. append the unversioned rows to the destination (the *base*);
2. compact the eligible rows to the latest change per dedupe key;
3. merge those changes into the base on the match keys;
4. archive every staged row, applied, superseded or ignored alike.

Because the merge sees the appended rows, one batch may update or delete
rows it appended itself.  The table jobs in :mod:`stagemerge.plans.jobs`
write these results safely.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from stagemerge.operators.changes import latest_changes, project_archive_columns
from stagemerge.operators.merge import (append_unversioned, classify_changes,
                                        merged_rows)
from stagemerge.spec import MergeSpec


@dataclass(frozen=True)
class AppliedChanges:
    base: DataFrame
    latest: DataFrame
    classified: DataFrame
    destination: DataFrame
    archive: DataFrame


def archive_rows(staging: DataFrame, spec: MergeSpec) -> DataFrame:
    """Every staged row in the archive's shape, with its batch number if staged with one."""
    extra = [spec.batch_column] if spec.batch_column in {c.lower() for c in staging.columns} else []
    return project_archive_columns(staging, spec, extra)


def apply_changes(destination: DataFrame, staging: DataFrame, spec: MergeSpec,
                  now: datetime | None = None, strategy: str = "shuffle",
                  latest: DataFrame | None = None) -> AppliedChanges:
    """Steps 1-6 of an apply run as DataFrames; ``latest`` may be given pre-computed."""
    base = append_unversioned(destination, staging, spec)
    if latest is None:
        latest = latest_changes(staging, spec)
    classified = classify_changes(base, latest, spec, strategy)
    types = {f.name.lower(): f.dataType for f in base.schema.fields}
    merged = merged_rows(classified, base.columns, types, spec, now)
    return AppliedChanges(base=base, latest=latest, classified=classified,
                          destination=merged, archive=archive_rows(staging, spec))
