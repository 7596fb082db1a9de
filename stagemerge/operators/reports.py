"""Reports on staged changes, destinations and runs.

These answer the questions an operator of an apply job asks before and
after a run: how big and how dirty is each batch, which changes will never
be applied, where is the skew, which keys are duplicated, what did a run
change.  All of them are aggregations or joins planned by Spark; where a
group can be hot (one entity changed millions of times, NULL keys), the work
is first reduced by a partial aggregation or a join key that includes more
than the hot column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagemerge.functions.names import col, lookup
from stagemerge.functions.ops import is_change_op, is_upsert_op
from stagemerge.operators import merge as mg
from stagemerge.operators.changes import latest_per_key, number_within_groups
from stagemerge.operators.upkeep import compare_keys
from stagemerge.spec import HELPER_PREFIX, MergeSpec

WINNER = HELPER_PREFIX + "win_"


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


# -- staging profiles ------------------------------------------------------
def batch_summary(staging: DataFrame, spec: MergeSpec, entity: str = "id") -> DataFrame:
    """Per batch: staged, unversioned, eligible and ignored rows, distinct entities."""
    ts, op = col(spec.source_ts), col(spec.op_column)
    eligible = ts.isNotNull() & is_change_op(op)
    return staging.groupBy(col(spec.batch_column).alias(spec.batch_column)).agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(ts.isNull()).alias("unversioned"),
        F.count_if(eligible).alias("eligible"),
        F.count_if(ts.isNotNull() & ~is_change_op(op)).alias("ignored"),
        F.countDistinct(F.when(eligible, col(entity))).alias("distinct_ids"),
    )


def op_code_counts(staging: DataFrame, spec: MergeSpec) -> DataFrame:
    """Rows per raw operation code, exactly as staged, and whether it is applied."""
    op = col(spec.op_column)
    return (staging.groupBy(op.alias("op")).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("recognised", is_change_op(F.col("op"))))


def blind_appended(staging: DataFrame, spec: MergeSpec) -> DataFrame:
    """Unversioned rows that are not upserts but are still appended as live rows."""
    return staging.where(col(spec.source_ts).isNull() & ~is_upsert_op(col(spec.op_column)))


def null_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL match key: they never match, so their upserts insert anew."""
    return rows.where(_any([col(k).isNull() for k in keys]))


def repeated_messages(staging: DataFrame, position: Sequence[str],
                      entity: str = "id") -> DataFrame:
    """Messages (by position) delivered more than once, with their copy count."""
    return (staging.groupBy(*[col(c).alias(c) for c in position])
            .agg(F.any_value(col(entity)).alias(entity), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def changes_per_client(staging: DataFrame, spec: MergeSpec,
                       client: str = "client_id") -> DataFrame:
    """Staged and eligible rows per client and each client's share of staging."""
    total = staging.select(F.count(F.lit(1))).scalar()
    eligible = col(spec.source_ts).isNotNull() & is_change_op(col(spec.op_column))
    return (staging.groupBy(col(client).alias(client))
            .agg(F.count(F.lit(1)).alias("staged"), F.count_if(eligible).alias("eligible"))
            .withColumn("share", F.col("staged") / total))


def hot_entities(eligible: DataFrame, entity: str = "id", top: int = 20) -> DataFrame:
    """The ``top`` entities with most eligible changes (the report is the top-k)."""
    counts = (eligible.where(col(entity).isNotNull())
              .groupBy(col(entity).alias(entity)).agg(F.count(F.lit(1)).alias("changes")))
    ordered = counts.orderBy(F.col("changes").desc(), F.col(entity).asc()).limit(top)
    window = Window.orderBy(F.col("changes").desc(), F.col(entity).asc())
    return ordered.select(F.row_number().over(window).alias("rank"), entity, "changes")


def arrival_lag_quantiles(staging: DataFrame, spec: MergeSpec,
                          arrival: str = "kafka_timestamp_ms",
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of arrival time minus source time, per batch."""
    lag = (col(arrival) - col(spec.source_ts)).alias("lag")
    q = F.percentile_approx(F.col("lag"), [0.5, 0.9, 0.99], accuracy)
    return (staging.where(col(spec.source_ts).isNotNull())
            .select(col(spec.batch_column).alias(spec.batch_column), lag)
            .groupBy(spec.batch_column).agg(q.alias("q"))
            .select(spec.batch_column, *[F.col("q")[i].cast("long").alias(n)
                                         for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_changed_entities(eligible: DataFrame, spec: MergeSpec, entity: str = "id",
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct entities changed per batch."""
    return (eligible.groupBy(col(spec.batch_column).alias(spec.batch_column))
            .agg(F.approx_count_distinct(col(entity), rsd).cast("double").alias("estimated_ids")))


# -- compaction diagnostics ---------------------------------------------
def superseded(eligible: DataFrame, latest: DataFrame, group_keys: Sequence[str],
               identity: Sequence[str]) -> DataFrame:
    """Eligible rows that are not (copies of) their group's latest change.

    Groups compare NULL keys as equal, as the compaction does."""
    winners = latest.select(*[col(k).alias(WINNER + k) for k in group_keys],
                            *[col(c).alias(WINNER + c) for c in identity])
    joined = eligible.join(winners, _all([col(k).eqNullSafe(col(WINNER + k))
                                          for k in group_keys]), "inner")
    same = _all([col(c).eqNullSafe(col(WINNER + c)) for c in identity])
    return joined.where(~same).select(*[col(c) for c in eligible.columns])


def dropped_clients(eligible: DataFrame, spec: MergeSpec, entity: str = "id",
                    client: str = "client_id",
                    report: Sequence[str] = ("source_timestamp_ms", "kafka_partition",
                                             "kafka_offset")) -> DataFrame:
    """Per entity, the newest change of every client other than the winner's.

    These changes are lost when compaction ranks by entity alone while the
    merge matches on entity and client."""
    named = eligible.where(col(entity).isNotNull())
    winners = latest_per_key(named, [entity], spec.change_order) \
        .select(col(entity).alias(WINNER + entity), col(client).alias("winner_client_id"))
    per_client = latest_per_key(named, [entity, client], spec.change_order)
    joined = per_client.join(winners, col(entity) == col(WINNER + entity), "inner")
    return (joined.where(~col(client).eqNullSafe(F.col("winner_client_id")))
            .select(col(entity).alias(entity), col(client).alias(client),
                    *[col(c) for c in report], "winner_client_id"))


def tied_latest(eligible: DataFrame, spec: MergeSpec, identity: Sequence[str],
                entity: str = "id") -> DataFrame:
    """Entities whose newest source time is shared by several distinct messages."""
    ts = spec.source_ts
    named = eligible.where(col(entity).isNotNull())
    newest = named.groupBy(col(entity).alias(WINNER + entity)) \
        .agg(F.max(col(ts)).alias(WINNER + ts))
    at_newest = named.join(newest, (col(entity) == col(WINNER + entity))
                           & (col(ts) == col(WINNER + ts)), "inner")
    listed = F.struct(*[col(c) for c in spec.columns])
    return (at_newest.groupBy(col(entity).alias(entity), col(ts).alias(ts))
            .agg(F.countDistinct(*[col(c) for c in identity]).alias("messages"),
                 (F.countDistinct(listed) > 1).alias("differing"))
            .where(F.col("messages") > 1))


def late_changes(eligible: DataFrame, spec: MergeSpec, identity: Sequence[str],
                 entity: str = "id") -> DataFrame:
    """Distinct messages loaded in a later batch than a newer change of the same entity.

    The newest source time of each earlier batch is aggregated per
    (entity, batch) first, so the running maximum is over a handful of rows
    per entity however hot it is."""
    ts, batch = spec.source_ts, spec.batch_column
    named = eligible.where(col(entity).isNotNull())
    per_batch = named.groupBy(col(entity).alias(entity), col(batch).alias(batch)) \
        .agg(F.max(col(ts)).alias("batch_newest"))
    earlier = Window.partitionBy(entity).orderBy(batch) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select(F.col(entity).alias(WINNER + entity),
                             F.col(batch).alias(WINNER + batch),
                             F.max("batch_newest").over(earlier)
                             .alias("newer_source_timestamp_ms"))
    messages = named.dropDuplicates(list(identity))
    joined = messages.join(prior, (col(entity) == col(WINNER + entity))
                           & (col(batch) == col(WINNER + batch)), "inner")
    return (joined.where(col(ts) < F.col("newer_source_timestamp_ms"))
            .select(*[col(c) for c in identity], col(entity), col(batch), col(ts),
                    "newer_source_timestamp_ms"))


# -- destination profiles ------------------------------------------------
def duplicate_keys(destination: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, and whether those rows are exact copies.

    Rows are compared by 128 bits of hashes, so that a key sends its counts and hashes through
    the shuffle and no whole rows."""
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    row = [value for c in destination.columns for value in (col(c).isNull(), col(c))]
    hashes = [F.xxhash64(F.lit(seed), *row) for seed in (1, 2)]
    return (destination.where(_all([col(k).isNotNull() for k in keys]))
            .groupBy(*[col(k).alias(k) for k in keys])
            .agg(F.count(F.lit(1)).alias("rows"),
                 _all([F.min(h) == F.max(h) for h in hashes]).alias("exact_copies"))
            .where(F.col("rows") > 1))


def shared_entities(destination: DataFrame, entity: str = "id",
                    client: str = "client_id") -> DataFrame:
    """Entities held under two or more distinct clients."""
    return (destination.where(col(entity).isNotNull())
            .groupBy(col(entity).alias(entity))
            .agg(F.countDistinct(col(client)).alias("clients"))
            .where(F.col("clients") > 1))


def unversioned_collisions(destination: DataFrame, staging: DataFrame,
                           spec: MergeSpec) -> DataFrame:
    """Keys that unversioned rows would append a second time."""
    keys = list(spec.keys)

    def per_key(rows: DataFrame, name: str) -> DataFrame:
        return (rows.where(_all([col(k).isNotNull() for k in keys]))
                .groupBy(*[col(k).alias(k) for k in keys]).agg(F.count(F.lit(1)).alias(name)))

    unversioned = staging.where(col(spec.source_ts).isNull())
    return per_key(destination, "destination_rows").join(
        per_key(unversioned, "unversioned_rows"), keys, "inner")


# -- run reports -----------------------------------------------------------
def stale_overwrites(base: DataFrame, latest: DataFrame, spec: MergeSpec) -> DataFrame:
    """Latest changes older than a destination row they overwrite or delete."""
    ts = spec.source_ts
    chg = mg.change_column
    pairs = mg.matched_pairs(base, latest, spec)
    spelled = lookup(base.columns)
    older = pairs.where(col(spelled[ts]).isNotNull() & (col(spelled[ts]) > col(chg(ts))))
    change_keys = [chg(c) for c in (*spec.keys, spec.op_column, ts)]
    return (older.groupBy(*[col(c) for c in change_keys])
            .agg(F.max(col(spelled[ts])).alias("destination_" + ts))
            .select(*[col(chg(k)).alias(k) for k in spec.keys],
                    col(chg(spec.op_column)).alias(spec.op_column),
                    col(chg(ts)).alias("change_" + ts), "destination_" + ts))


def removed_keys(base: DataFrame, latest: DataFrame, spec: MergeSpec) -> DataFrame:
    """Keys whose rows a run deletes, with how many rows go."""
    spelled = lookup(base.columns)
    deleted = mg.classify_changes(base, latest, spec).where(F.col(mg.ACTION) == "delete")
    return deleted.groupBy(*[col(spelled[k]).alias(k) for k in spec.keys]) \
        .agg(F.count(F.lit(1)).alias("rows_removed"))


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (NULL equal to NULL) whose bag of rows differs between two snapshots.

    Copies are counted per whole row first, so each snapshot is computed once."""
    compared = compare_keys(before, after, before.columns, keys, ("before_rows", "after_rows"))
    return compared.where("NOT matches").drop("matches").withColumn(
        "change", F.when(F.col("before_rows") == 0, "inserted")
        .when(F.col("after_rows") == 0, "deleted").otherwise("changed"))


def versioned_history(rows: DataFrame, spec: MergeSpec, entity: str = "id") -> DataFrame:
    """Each change numbered by its entity's distinct source times (1 = oldest).

    The numbering runs over distinct (entity, source time) pairs, not over
    rows, split across tasks even for a hot entity, and is joined back on
    both columns."""
    ts = spec.source_ts
    named = rows.where(col(entity).isNotNull())
    times = named.where(col(ts).isNotNull()).select(col(entity).alias(WINNER + entity),
                                                    col(ts).alias(WINNER + ts)).distinct()
    versions = number_within_groups(times, [WINNER + entity], [F.col(WINNER + ts).asc()],
                                    "version").withColumn("version", F.col("version").cast("long"))
    return named.join(versions, (col(entity) == col(WINNER + entity))
                      & (col(ts) == col(WINNER + ts)), "left") \
        .drop(WINNER + entity, WINNER + ts)


def batch_counts(archive: DataFrame, spec: MergeSpec, entity: str = "id") -> DataFrame:
    """Rows, unversioned rows and distinct entities per archived batch."""
    return archive.groupBy(col(spec.batch_column).alias(spec.batch_column)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(col(spec.source_ts).isNull()).alias("unversioned"),
        F.countDistinct(col(entity)).alias("distinct_ids"),
    )
