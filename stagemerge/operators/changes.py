"""Splitting, projecting and compacting staged change rows.

Staging holds a bag of change rows.  Rows without a source time are
*unversioned*: they are appended blindly.  Rows with one are *versioned*;
of those, rows with a recognised operation code are *eligible*, and the
newest eligible change per dedupe key is the *latest* change that the merge
applies.  The operation filter runs before ranking, so an unrecognised code
can never hide an older valid change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagemerge.functions.names import col, lookup
from stagemerge.functions.ops import is_change_op
from stagemerge.spec import HELPER_PREFIX, MergeSpec

RANK = HELPER_PREFIX + "rank"


def filter_unversioned(staging: DataFrame, source_ts: str) -> DataFrame:
    """Rows whose source time is NULL, any operation code."""
    return staging.where(col(source_ts).isNull())


def purge_unversioned(staging: DataFrame, source_ts: str) -> DataFrame:
    """Staging without its unversioned rows: what the merge step still sees."""
    return staging.where(col(source_ts).isNotNull())


def filter_change_ops(versioned: DataFrame, op_column: str = "op") -> DataFrame:
    """Versioned rows with one of the three recognised codes, compared exactly."""
    return versioned.where(is_change_op(col(op_column)))


def eligible_changes(staging: DataFrame, spec: MergeSpec) -> DataFrame:
    return filter_change_ops(purge_unversioned(staging, spec.source_ts), spec.op_column)


def ignored_changes(staging: DataFrame, spec: MergeSpec) -> DataFrame:
    """Versioned rows whose code the merge ignores; archived, never applied."""
    versioned = purge_unversioned(staging, spec.source_ts)
    return versioned.where(~is_change_op(col(spec.op_column)))


def project_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns in their listed order, named as the table spells them."""
    spelled = lookup(rows.columns)
    return rows.select(*[col(spelled.get(c, c)) for c in columns])


def project_archive_columns(rows: DataFrame, spec: MergeSpec,
                            extra: Sequence[str] = ()) -> DataFrame:
    """The archive's shape: listed columns, the created timestamp, then ``extra``."""
    return project_columns(rows, [*spec.columns, spec.created_ts, *extra])


def newest_first(order: Sequence[str]) -> list[Column]:
    return [col(c).desc_nulls_last() for c in order]


def rank_changes(eligible: DataFrame, partition_keys: Sequence[str], order: Sequence[str],
                 rank_column: str = "rn", split_hot_keys: bool = False) -> DataFrame:
    """Number each key's changes from 1, newest first; NULL keys form one group.

    With ``split_hot_keys`` the numbering is spread over many tasks even
    when one key holds a large share of all rows (see
    :func:`number_within_groups`); otherwise it is one window."""
    if split_hot_keys:
        return number_within_groups(eligible, partition_keys, newest_first(order), rank_column)
    window = Window.partitionBy(*[col(k) for k in partition_keys]).orderBy(*newest_first(order))
    return eligible.withColumn(rank_column, F.row_number().over(window))


def latest_per_key(eligible: DataFrame, partition_keys: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """The newest change per key.

    ``row_number() ... = 1`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so a key changed millions of times sends at most one
    row per map task across the network.
    """
    ranked = rank_changes(eligible, partition_keys, order, RANK)
    return ranked.where(F.col(RANK) == 1).drop(RANK)


def latest_changes(staging: DataFrame, spec: MergeSpec) -> DataFrame:
    """Eligible staging rows compacted per the spec's dedupe keys."""
    return latest_per_key(eligible_changes(staging, spec), spec.dedupe_keys, spec.change_order)


PART = HELPER_PREFIX + "part"
LOCAL = HELPER_PREFIX + "local"
OFFSET = HELPER_PREFIX + "offset"


def number_within_groups(frame: DataFrame, group_keys: Sequence[str], order: Sequence[Column],
                         name: str, parts: int | None = None) -> DataFrame:
    """``row_number()`` within each group (NULL keys one group), even for huge groups.

    A plain window sends every row of a group to one task.  Here the rows
    are range-partitioned on (group, order), so one hot group is cut across
    many tasks; the split is checkpointed, which fixes each row's range
    partition.  Rows are numbered inside each (range partition, group)
    piece, and every piece adds the row count of the same group's earlier
    pieces, taken from a small per-(group, piece) count table."""
    spark = frame.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [col(k) for k in group_keys]
    ranged = (frame.repartitionByRange(parts, *[k.asc_nulls_first() for k in keys], *order)
              .withColumn(PART, F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn(
        LOCAL, F.row_number().over(Window.partitionBy(F.col(PART), *keys).orderBy(*order)))
    counts = ranged.groupBy(*[k.alias(HELPER_PREFIX + "g" + str(i)) for i, k in enumerate(keys)],
                            F.col(PART).alias(HELPER_PREFIX + "gp")).count()
    group_cols = [HELPER_PREFIX + "g" + str(i) for i in range(len(keys))]
    earlier = (Window.partitionBy(*group_cols).orderBy(HELPER_PREFIX + "gp")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, HELPER_PREFIX + "gp",
                            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(OFFSET))
    condition = [col(k).eqNullSafe(F.col(g)) for k, g in zip(group_keys, group_cols)]
    condition.append(F.col(PART) == F.col(HELPER_PREFIX + "gp"))
    joined = local.join(offsets, condition, "inner")
    return joined.select(*[col(c) for c in frame.columns],
                         (F.col(LOCAL) + F.col(OFFSET)).cast("int").alias(name))
