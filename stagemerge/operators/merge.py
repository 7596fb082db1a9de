"""Merging the latest changes into a destination.

The merge is expressed as one *classified join*: every base row is paired
with the latest change on all match keys (NULL keys never pair), and every
pair or lone row gets exactly one action:

=========== ============== =========
base row    latest change  action
=========== ============== =========
yes         '+I' or '+U'   update
yes         '-D'           delete
yes         none           keep
no          '+I' or '+U'   insert
no          '-D'           noop
=========== ============== =========

The next destination, the per-branch views and the run report are all
projections of that one join, so the merge rules exist in one place.

Two physical shapes produce the same classified rows:

* ``"shuffle"`` - one full outer sort-merge join.  Rows with a NULL key can
  never match, so they carry a per-row salt in the join key: they spread over
  all reducers instead of piling into the one that owns NULL.
* ``"broadcast"`` - for a latest-change set of checked, bounded size: the
  base is left-joined to the broadcast changes without being shuffled; the
  keys that matched (at most one per change) are found with a broadcast semi
  join, and changes whose key did not match become inserts or no-ops.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagemerge.functions.names import col, lookup
from stagemerge.functions.ops import is_upsert_op
from stagemerge.functions.stamp import stamp_literal
from stagemerge.operators.changes import filter_unversioned
from stagemerge.spec import HELPER_PREFIX, MergeSpec

IN_BASE = HELPER_PREFIX + "in_base"
IN_CHANGE = HELPER_PREFIX + "in_change"
ACTION = HELPER_PREFIX + "action"
SALT = HELPER_PREFIX + "salt"
CHANGE_SALT = HELPER_PREFIX + "change_salt"
CHANGE_PREFIX = HELPER_PREFIX + "chg_"
MATCHED_PREFIX = HELPER_PREFIX + "hit_"
APPENDED = HELPER_PREFIX + "appended"

ACTIONS = ("update", "delete", "keep", "insert", "noop")
STRATEGIES = ("shuffle", "broadcast")


def change_column(name: str) -> str:
    """Name of a change column inside a classified join."""
    return CHANGE_PREFIX + name.lower()


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


# -- step 1 --------------------------------------------------------------
def listed_as_destination(destination: DataFrame, rows: DataFrame, spec: MergeSpec,
                          *further: Column) -> DataFrame:
    """``rows`` cut to the listed columns, cast to the destination's types and
    laid out like the destination, then ``further`` columns; unlisted columns (the stamp among
    them) are NULL."""
    listed = set(spec.columns)
    return rows.select(*[col(f.name).cast(f.dataType).alias(f.name) if f.name.lower() in listed
                         else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in destination.schema.fields], *further)


def union_listed(destination: DataFrame, rows: DataFrame, spec: MergeSpec) -> DataFrame:
    """Append ``rows``, shaped by :func:`listed_as_destination`, below the
    destination.  Nothing is checked or deduplicated."""
    return destination.unionByName(listed_as_destination(destination, rows, spec))


def append_unversioned(destination: DataFrame, staging: DataFrame, spec: MergeSpec) -> DataFrame:
    """Step 1: the destination plus every unversioned staging row, any code."""
    return union_listed(destination, filter_unversioned(staging, spec.source_ts), spec)


# -- the classified join -------------------------------------------------
def _prefixed_changes(latest: DataFrame) -> DataFrame:
    return latest.select(*[col(c).alias(change_column(c)) for c in latest.columns],
                         F.lit(True).alias(IN_CHANGE))


def _key_pairs(base: DataFrame, spec: MergeSpec) -> list[tuple[str, str]]:
    spelled = lookup(base.columns)
    return [(spelled[k], change_column(k)) for k in spec.keys]


def _action(upsert: Column) -> Column:
    in_base = F.col(IN_BASE).isNotNull()
    matched = in_base & F.col(IN_CHANGE).isNotNull()
    return (F.when(matched & upsert, "update")
            .when(matched, "delete")
            .when(in_base, "keep")
            .when(upsert, "insert")
            .otherwise("noop"))


def _hashable(frame: DataFrame) -> list[Column]:
    """Columns a row hash can take: maps (also nested) cannot be hashed."""
    return [col(f.name) for f in frame.schema.fields if "map<" not in f.dataType.simpleString()]


def _row_salt(frame: DataFrame, key_columns: Sequence[str]) -> Column:
    """0 for rows whose keys are all present, a row hash for the others.

    A deterministic hash (not ``rand``) keeps a recomputed task identical to
    the lost one."""
    present = _all([col(k).isNotNull() for k in key_columns])
    hashable = _hashable(frame)
    salt = F.xxhash64(*hashable) if hashable else F.lit(1).cast("long")
    return F.when(present, F.lit(0).cast("long")).otherwise(salt)


def classify_changes(base: DataFrame, latest: DataFrame, spec: MergeSpec,
                     strategy: str = "shuffle") -> DataFrame:
    """Base columns, prefixed change columns and an action per row.

    ``latest`` must hold at most one change per match key, which is the case
    whenever the dedupe keys are among the match keys; see
    :func:`merge_conflicts` for the other case.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown merge strategy {strategy!r}")
    pairs = _key_pairs(base, spec)
    changes = _prefixed_changes(latest)
    upsert = is_upsert_op(F.col(change_column(spec.op_column)))
    marked = base.withColumn(IN_BASE, F.lit(True))

    if strategy == "shuffle":
        salted = marked.withColumn(SALT, _row_salt(base, [b for b, _ in pairs]))
        salted_changes = changes.withColumn(CHANGE_SALT, _row_salt(changes, [c for _, c in pairs]))
        condition = _all([col(b) == col(c) for b, c in pairs] + [F.col(SALT) == F.col(CHANGE_SALT)])
        joined = salted.join(salted_changes, condition, "full_outer").drop(SALT, CHANGE_SALT)
        return joined.withColumn(ACTION, _action(upsert))

    # broadcast: the base is never shuffled
    small = F.broadcast(changes)
    condition = _all([col(b) == col(c) for b, c in pairs])
    base_side = marked.join(small, condition, "left_outer")
    hits = (base.select(*[col(b).alias(MATCHED_PREFIX + c) for b, c in pairs])
            .join(F.broadcast(changes.select(*[c for _, c in pairs])),
                  _all([col(MATCHED_PREFIX + c) == col(c) for _, c in pairs]), "left_semi")
            .distinct())
    lone = changes.join(F.broadcast(hits),
                        _all([col(c) == col(MATCHED_PREFIX + c) for _, c in pairs]), "left_anti")
    classified = base_side.unionByName(lone, allowMissingColumns=True)
    return classified.withColumn(ACTION, _action(upsert))


# -- projections of the classified join ---------------------------------
def merged_rows(classified: DataFrame, base_schema_columns: Sequence[str], types: dict,
                spec: MergeSpec, now: datetime | None) -> DataFrame:
    """The destination after the merge: kept, updated and inserted rows."""
    keys, listed = set(spec.keys), set(spec.columns)
    action = F.col(ACTION)
    stamp = stamp_literal(now)
    out = []
    for name in base_schema_columns:
        lc = name.lower()
        dtype = types[lc]
        if lc == spec.modified_ts:
            expr = (F.when(action == "update", stamp.cast(dtype))
                    .when(action == "insert", F.lit(None).cast(dtype))
                    .otherwise(col(name)))
        elif lc in keys:
            expr = F.when(action == "insert", col(change_column(lc)).cast(dtype)).otherwise(col(name))
        elif lc in listed:
            expr = (F.when(action.isin("update", "insert"), col(change_column(lc)).cast(dtype))
                    .otherwise(col(name)))
        else:
            expr = F.when(action == "insert", F.lit(None).cast(dtype)).otherwise(col(name))
        out.append(expr.alias(name))
    return classified.where(action.isin("update", "keep", "insert")).select(*out)


def _types(frame: DataFrame) -> dict:
    return {f.name.lower(): f.dataType for f in frame.schema.fields}


def merge_changes(base: DataFrame, latest: DataFrame, spec: MergeSpec,
                  now: datetime | None = None, strategy: str = "shuffle") -> DataFrame:
    """All five outcomes at once: the next destination."""
    classified = classify_changes(base, latest, spec, strategy)
    return merged_rows(classified, base.columns, _types(base), spec, now)


# -- single branches -----------------------------------------------------
def _on_keys(base: DataFrame, spec: MergeSpec) -> Column:
    return _all([col(b) == col(c) for b, c in _key_pairs(base, spec)])


def _upserts(latest: DataFrame, spec: MergeSpec, wanted: bool = True) -> DataFrame:
    upsert = is_upsert_op(col(spec.op_column))
    return latest.where(upsert if wanted else ~upsert)


def _without_base_row(latest: DataFrame, base: DataFrame, spec: MergeSpec) -> DataFrame:
    """Latest changes whose keys no base row has; a NULL key has none."""
    pairs = [(b, c.removeprefix(CHANGE_PREFIX)) for b, c in _key_pairs(base, spec)]
    keys = base.select(*[col(b).alias(MATCHED_PREFIX + k) for b, k in pairs])
    return latest.join(keys, _all([col(k) == col(MATCHED_PREFIX + k) for _, k in pairs]), "left_anti")


def merge_update(base: DataFrame, latest: DataFrame, spec: MergeSpec,
                 now: datetime | None = None) -> DataFrame:
    """Updated rows only: base rows matched by an upsert, new values, fresh stamp."""
    updated = matched_pairs(base, _upserts(latest, spec), spec)
    return merged_rows(updated, base.columns, _types(base), spec, now)


def merge_insert(base: DataFrame, latest: DataFrame, spec: MergeSpec) -> DataFrame:
    """Inserted rows only: upserts matching no base row, stamp NULL."""
    return listed_as_destination(base, _without_base_row(_upserts(latest, spec), base, spec), spec)


def merge_delete(base: DataFrame, latest: DataFrame, spec: MergeSpec) -> DataFrame:
    """The delete branch alone: base rows not removed by a '-D', unchanged."""
    return merge_keep_untouched(base, _upserts(latest, spec, False), spec)


def merge_keep_untouched(base: DataFrame, latest: DataFrame, spec: MergeSpec) -> DataFrame:
    """Base rows no latest change touches."""
    return base.join(_prefixed_changes(latest), _on_keys(base, spec), "left_anti")


def merge_skip_orphan_deletes(base: DataFrame, latest: DataFrame, spec: MergeSpec) -> DataFrame:
    """Latest '-D' changes that match nothing and so do nothing."""
    return _without_base_row(_upserts(latest, spec, False), base, spec)


def unmatched_changes(base: DataFrame, latest: DataFrame, spec: MergeSpec,
                      ops: Sequence[str]) -> DataFrame:
    """Latest changes with one of ``ops`` that match no base row."""
    return _without_base_row(latest.where(col(spec.op_column).isin(*ops)), base, spec)


def matched_pairs(base: DataFrame, latest: DataFrame, spec: MergeSpec) -> DataFrame:
    """Pairs of a base row and the latest change with equal, non-NULL keys, and their action."""
    paired = (base.withColumn(IN_BASE, F.lit(True))
              .join(_prefixed_changes(latest), _on_keys(base, spec), "inner"))
    return paired.withColumn(ACTION, _action(is_upsert_op(F.col(change_column(spec.op_column)))))


def action_counts(classified: DataFrame) -> DataFrame:
    """Rows per action, all five actions present, zeros included."""
    spark = classified.sparkSession
    actions = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    counts = classified.groupBy(F.col(ACTION).alias("action")).agg(F.count(F.lit(1)).alias("rows"))
    return (actions.join(F.broadcast(counts), "action", "left")
            .select("action", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def merge_conflicts(base: DataFrame, latest: DataFrame, spec: MergeSpec) -> DataFrame:
    """Base keys that two or more latest changes would hit.

    Only possible when changes are compacted on other columns than the match
    keys; the merge must reject such a batch.  Counting is a partial
    aggregation, so hot keys are combined map-side.
    """
    spelled = lookup(base.columns)
    lspelled = lookup(latest.columns)
    per_key = (latest.where(_all([col(lspelled[k]).isNotNull() for k in spec.keys]))
               .groupBy(*[col(lspelled[k]).alias(spelled[k]) for k in spec.keys])
               .agg(F.count(F.lit(1)).alias("changes"))
               .where(F.col("changes") > 1))
    return per_key.join(base.select(*[spelled[k] for k in spec.keys]),
                        [spelled[k] for k in spec.keys], "left_semi")


def classify_in_parts(destination: DataFrame, unversioned: DataFrame, latest: DataFrame,
                      spec: MergeSpec, *, broadcast: bool, buckets: int, hashed: bool = False) -> DataFrame:
    """The classified join of a destination bucketed on the match keys.

    The destination is joined on its own, so Spark reads it bucket by bucket and
    shuffles (or broadcasts) only the changes.  This batch's unversioned rows are joined
    apart.  Every row, also one that only a change holds, ends up with the rows of its bucket,
    so inserts are spread over all buckets.  In the shuffle shape ``latest`` comes hash-partitioned
    on the keys into the destination's bucket count, and both joins use it as it is.  With
    ``hashed``, for changes whose share of a bucket fits in memory, the destination isn't sorted
    either: each of its rows is looked up among the changes of its bucket."""
    pairs = _key_pairs(destination, spec)
    changes = _prefixed_changes(latest)
    upsert = is_upsert_op(F.col(change_column(spec.op_column)))
    condition = _all([col(b) == col(c) for b, c in pairs])
    on_hits = _all([col(MATCHED_PREFIX + c) == col(c) for _, c in pairs])
    in_base = F.lit(True)

    def keys_of(rows: DataFrame) -> DataFrame:
        return rows.select(*[col(b).alias(MATCHED_PREFIX + c) for b, c in pairs])

    if broadcast:
        small = F.broadcast(changes)
        dest_side = destination.withColumn(IN_BASE, in_base).join(small, condition, "left_outer")
        unversioned_side = unversioned.withColumn(IN_BASE, in_base).join(small, condition, "left_outer")
        lone = changes
        for rows in (destination, unversioned):
            hits = keys_of(rows).join(F.broadcast(changes.select(*[c for _, c in pairs])), on_hits,
                                      "left_semi").distinct()
            lone = lone.join(F.broadcast(hits), on_hits, "left_anti")
        # A lone change has its keys in the change's columns only.
        types = _types(destination)
        keys = [F.coalesce(col(b), col(c).cast(types[b.lower()])) for b, c in pairs]
        batch_side = unversioned_side.unionByName(lone, allowMissingColumns=True).repartition(buckets, *keys)
    else:
        unversioned = unversioned.repartition(buckets, *[col(b) for b, _ in pairs])
        appended = keys_of(unversioned).distinct().withColumn(APPENDED, F.lit(True))
        marked = changes.join(appended, on_hits, "left_outer").select(*changes.columns, APPENDED)
        marked = marked.hint("shuffle_hash") if hashed else marked
        # A change that hits an unversioned row but none of the destination is no insert.
        dest_side = (destination.withColumn(IN_BASE, in_base).join(marked, condition, "full_outer")
                     .where(F.col(IN_BASE).isNotNull() | F.col(APPENDED).isNull()).drop(APPENDED))
        batch_side = unversioned.withColumn(IN_BASE, in_base).join(changes, condition, "left_outer")
    return dest_side.unionByName(batch_side).withColumn(ACTION, _action(upsert))
