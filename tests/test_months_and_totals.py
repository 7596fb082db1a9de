"""Runs that rewrite only touched months, and totals kept current batch by batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stagemerge.jobs import outreach, outreach_sql
from stagemerge.plans.jobs import ApplyError, apply_in_order
from stagemerge.plans.months import apply_to_months, month_of, read_by_month
from stagemerge.plans.totals import apply_with_totals
from stagemerge.session import new_run_folder
from tests.conftest import assert_same_bag, data_dir, duck_views

GROUPS = ["client_id", "result"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_months_hold_the_merged_target(spark, folder):
    path = data_dir(folder)
    merged = outreach.merge_touched_months(spark, path)
    own = F.nullif(month_of(merged, "source_timestamp_ms"), F.lit("undated"))
    assert merged.where(~F.col("month").eqNullSafe(own)).isEmpty()
    assert_same_bag(merged.drop("month"), duck_views(path), outreach_sql.DESTINATION_AFTER_APPLY_SQL)


def _files_by_month(store, table):
    found = store.read(table).select("month", F.input_file_name().alias("file")).distinct().collect()
    return {(r.month, r.file) for r in found}


@pytest.mark.parametrize("failing_step", [None, "archive", "write", "open", "publish", "drain"])
def test_only_touched_months_get_new_files(spark, failing_step):
    path = data_dir("sf0.001")
    store, tables = outreach.open_store(spark, path, "months", by_month=True)
    # Changes of one entity from November, so most months have nothing to do.
    target = outreach.destination_scan(spark, path).where(
        "id IS NOT NULL AND client_id IS NOT NULL AND source_timestamp_ms < 1701388800000")
    entity = target.orderBy("id").first()
    for batch in store.pending_batches(tables.staging):
        store.drop_batches(tables.staging, "batch_no", [batch])
    change = outreach.staging_scan(spark, path).limit(1).select(
        *[F.lit(v).cast(t).alias(c) if c in given else F.col(c) for given in [{
            "id": entity.id, "client_id": entity.client_id, "op": "-D", "batch_no": 99,
            "source_timestamp_ms": 1710000000000}]
          for c, t in outreach.staging_scan(spark, path).dtypes for v in [given.get(c)]])
    store.load_staging(tables.staging, change)
    before = _files_by_month(store, tables.destination)
    count = store.read(tables.destination).count()

    def fail(step):
        if step == failing_step:
            raise RuntimeError(f"lost executor after {step}")

    if failing_step:
        with pytest.raises(ApplyError):
            apply_to_months(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK, on_step=fail)
    apply_to_months(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK)
    after = _files_by_month(store, tables.destination)
    assert {month for month, _ in before ^ after} == {"2023-11"}
    gone = target.where((F.col("id") == entity.id) & (F.col("client_id") == entity.client_id)).count()
    assert read_by_month(store, tables.destination).count() == count - gone
    assert store.read(tables.archive).count() == 1
    assert store.pending_batches(tables.staging) == []


def _recounted(store, table):
    return {(r.client_id, r.result): r["count"] for r in store.read(table).groupBy(*GROUPS).count().collect()}


def test_totals_equal_a_recount_after_every_batch(spark):
    path = data_dir("sf0.001")
    totals = {}
    for row in outreach.client_totals_kept_current(spark, path).collect():
        totals.setdefault(row.batch_no, {})[row.client_id, row.result] = row.rows
    counts = {}
    store, tables = outreach.open_store(spark, path, "recount")

    def count(step):
        if step == "drain":
            counts[len(counts)] = _recounted(store, tables.destination)

    apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK, on_step=count)
    assert [totals[b] for b in sorted(totals)] == list(counts.values())


def test_totals_go_on_from_an_earlier_run(spark):
    path = data_dir("sf0.001")
    store, tables = outreach.open_store(spark, path, "totals_again")
    late = store.read(tables.staging).where("batch_no = 28").checkpoint()
    store.drop_batches(tables.staging, "batch_no", range(23, 29))
    folder = new_run_folder(spark, "totals")
    assert apply_with_totals(store, outreach.SPEC, tables, GROUPS, folder) == [21, 22]
    store.load_staging(tables.staging, late)
    assert apply_with_totals(store, outreach.SPEC, tables, GROUPS, folder) == [28]
    found = {(r.client_id, r.result): r.rows for r in spark.read.parquet(f"{folder}/batch=28").collect()}
    assert found == _recounted(store, tables.destination)
