"""What many batches leave of a destination when each is applied alone, in batch order.

Keys don't influence each other, so the batches need not be merged one by one.  Of a key's
latest changes per batch only three matter: the last delete, which removes all rows there are by
then; the first upsert after it, which inserts a row if none has been appended since; and the last
upsert, whose values all rows have that were there by then.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagemerge.functions.names import col, lookup
from stagemerge.functions.ops import is_upsert_op
from stagemerge.functions.stamp import stamp_literal
from stagemerge.operators.changes import eligible_changes, filter_unversioned, latest_per_key
from stagemerge.operators.merge import listed_as_destination
from stagemerge.spec import HELPER_PREFIX, MergeSpec

BATCH = HELPER_PREFIX + "batch"
UPSERT = HELPER_PREFIX + "upsert"
UPSERTS = HELPER_PREFIX + "upserts"
DELETED = HELPER_PREFIX + "deleted"
FIRST = HELPER_PREFIX + "first"
LAST = HELPER_PREFIX + "last"
VALUES = HELPER_PREFIX + "values"
KEY = HELPER_PREFIX + "key_"


def replay_batches(destination: DataFrame, changes: DataFrame, spec: MergeSpec,
                   now: datetime | None = None) -> DataFrame:
    """The destination after every batch in ``changes``, each applied alone, in ascending order.

    Changes must be compacted on columns that are among the match keys."""
    columns, spelled = destination.columns, lookup(destination.columns)
    keys = [spelled[k] for k in spec.keys]
    keyed = reduce(Column.__and__, [col(k).isNotNull() for k in keys])
    batch = col(spec.batch_column)

    latest = latest_per_key(eligible_changes(changes, spec), [spec.batch_column, *spec.dedupe_keys],
                            spec.change_order)
    latest = listed_as_destination(destination, latest, spec, batch.alias(BATCH),
                                   is_upsert_op(col(spec.op_column)).alias(UPSERT))
    base = destination.withColumn(BATCH, F.lit(None).cast(changes.select(batch).schema[0].dataType)) \
        .unionByName(listed_as_destination(destination, filter_unversioned(changes, spec.source_ts),
                                           spec, batch.alias(BATCH)))
    outcome = _outcome_per_key(latest.where(keyed), keys, columns)
    same_key = reduce(Column.__and__, [col(k) == F.col(KEY + k) for k in keys])
    # Rows from before all batches have no batch number.
    alive = F.col(DELETED).isNull() | F.coalesce(F.col(BATCH) > F.col(DELETED), F.lit(False))
    stamp = stamp_literal(now)

    updated = F.col(LAST).isNotNull() & F.coalesce(F.col(BATCH) <= F.col(LAST), F.lit(True))
    listed = set(spec.columns) - set(spec.keys)

    def value(name: str) -> Column:
        if name.lower() == spec.modified_ts:
            return F.when(updated, stamp.cast(destination.schema[name].dataType)).otherwise(col(name))
        if name.lower() in listed:
            return F.when(updated, F.col(VALUES)[name]).otherwise(col(name))
        return col(name)

    kept = base.where(keyed).join(outcome, same_key, "left").where(alive) \
        .select(*[value(c).alias(c) for c in columns])

    there = F.coalesce(F.col(BATCH) <= F.col(FIRST), F.lit(True))
    inserted = outcome.where(F.col(FIRST).isNotNull()).join(
        base.where(keyed).select(*[col(k) for k in keys], BATCH), same_key & alive & there, "left_anti")
    modified = F.when(F.col(LAST) > F.col(FIRST), stamp)
    inserted = inserted.select(*[
        (modified.cast(destination.schema[c].dataType) if c.lower() == spec.modified_ts
         else F.col(KEY + c) if c in keys else F.col(VALUES)[c]).alias(c) for c in columns])

    # A NULL key matches nothing: such rows stay, and such upserts insert a row each time.
    unmatched = base.where(~keyed).select(*[col(c) for c in columns]).unionByName(
        latest.where(~keyed & F.col(UPSERT)).select(*[
            F.lit(None).cast(destination.schema[c].dataType).alias(c) if c.lower() == spec.modified_ts
            else col(c) for c in columns]))
    return kept.unionByName(inserted).unionByName(unmatched)


def _outcome_per_key(latest: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key the batch of its last delete, those of its first and last upsert since, and the values
    of the last one."""
    upsert = F.when(F.col(UPSERT), F.col(BATCH))
    per_key = latest.groupBy(*[col(k).alias(KEY + k) for k in keys]).agg(
        F.max(F.when(~F.col(UPSERT), F.col(BATCH))).alias(DELETED), F.collect_list(upsert).alias(UPSERTS),
        F.max_by(F.struct(*[col(c) for c in columns]), upsert).alias(VALUES))
    since = F.filter(UPSERTS, lambda b: F.col(DELETED).isNull() | (b > F.col(DELETED)))
    return per_key.select(*[F.col(KEY + k) for k in keys], DELETED, VALUES,
                          F.array_min(since).alias(FIRST), F.array_max(since).alias(LAST))
