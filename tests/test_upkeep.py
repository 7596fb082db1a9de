"""Upkeep jobs against reference SQL, or against runs that never saw the withdrawn batch."""

from __future__ import annotations

from collections import Counter

import pytest

from stagemerge.jobs import outreach, outreach_reports, rebuild, settings, upkeep, upkeep_sql
from stagemerge.plans.jobs import apply_in_order, merged_by_broadcasts
from stagemerge.session import new_run_folder
from tests.conftest import assert_same_bag, data_dir, duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("function,reference", [
    (upkeep.promote_incremental, upkeep_sql.PROMOTED_TARGET_SQL),
    (upkeep.repair_repeated_keys, upkeep_sql.REPAIRED_TARGET_SQL),
    (outreach_reports.entity_validity_periods, upkeep_sql.DATED_VERSIONS_SQL),
], ids=["promote_incremental", "repair_repeated_keys", "entity_validity_periods"])
def test_matches_reference_sql(spark, folder, function, reference):
    path = data_dir(folder)
    assert assert_same_bag(function(spark, path), duck_views(path), reference) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawn_batch_leaves_no_trace(spark, folder):
    path = data_dir(folder)
    store, tables = outreach.open_store(spark, path, "never_staged")
    store.drop_batches(tables.staging, "batch_no", [upkeep.FAULTY_BATCH])
    apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK)
    want = Counter(map(tuple, store.read(tables.destination).collect()))
    assert Counter(map(tuple, upkeep.withdraw_batch(spark, path).collect())) == want


def test_a_branch_keeps_the_layout(spark):
    store, tables = outreach.open_store(spark, data_dir("odd"), "branch", with_staging=False, buckets=3)
    store.branch("other", store.location(tables.destination), tables.destination)
    assert store.bucketing("other") == store.bucketing(tables.destination) == (3, ["id", "client_id"])
    assert store.read("other").count() == store.read(tables.destination).count()


def test_history_names_each_run_and_its_rows(spark):
    path = data_dir("sf0.001")
    rows = upkeep.snapshot_history(spark, path).orderBy("snapshot_no").collect()
    assert [r.snapshot_no for r in rows] == list(range(9))
    assert [r.last_batch_no for r in rows] == [None, *range(21, 29)]
    assert rows[0].rows == outreach.destination_scan(spark, path).count()
    assert rows[-1].rows == outreach.apply_batches_in_order(spark, path).count()


def test_both_merge_shapes_give_every_row_equally_often(spark):
    path = data_dir("odd")
    rows = outreach_reports.broadcast_vs_shuffle_merge(spark, path).collect()
    assert rows and all(r.broadcast_copies == r.shuffle_copies > 0 for r in rows)
    want = Counter(map(tuple, outreach.apply_to_target(spark, path).collect()))
    assert want == {tuple(r)[:-2]: r.broadcast_copies for r in rows}


def test_changes_broadcast_in_shares_give_the_same_target(spark):
    path = data_dir("odd")
    target, staging = outreach.destination_scan(spark, path), outreach.staging_scan(spark, path)
    written = new_run_folder(spark, "shares")
    merged_by_broadcasts(target, staging, outreach.SPEC, outreach.RUN_CLOCK,
                         max_broadcast_bytes=400_000).write.parquet(written)
    want = outreach.apply_to_target(spark, path)
    assert Counter(map(tuple, spark.read.parquet(written).collect())) == Counter(map(tuple, want.collect()))


def test_replay_report_agrees_with_both_tables(spark):
    path = data_dir("sf0.001")
    report = rebuild.archive_replay_matches_target(spark, path).collect()

    def per_key(rows):
        bags = {}
        for r in rows.collect():
            bags.setdefault((r.id, r.client_id), Counter())[tuple(r)[:-1]] += 1
        return bags

    applied = per_key(outreach.apply_batches_in_order(spark, path))
    rebuilt = per_key(rebuild.rebuild_from_archive(spark, path))
    assert {(r.id, r.client_id) for r in report} == applied.keys() | rebuilt.keys()
    for r in report:
        a, b = (x.get((r.id, r.client_id), Counter()) for x in (applied, rebuilt))
        assert (r.applied_rows, r.rebuilt_rows, r.matches) == (a.total(), b.total(), a == b)


def test_every_valid_description_runs_alone(spark):
    path = data_dir("sf0.01")
    rows = {r.file_name: r for r in settings.apply_all_settings(spark, path).collect()}
    valid = {r.file_name for r in settings.resolve_settings(spark, path).collect()}
    assert rows.keys() == valid
    assert any(r.applied for r in rows.values())
    for r in rows.values():
        assert all((v is not None) == r.applied for v in tuple(r)[3:])
    assert (rows["apply_outreach_event_changes"].rows_after
            == outreach.apply_to_target(spark, path).count())
    assert (rows[settings.BY_ID_RUN].rows_after
            == settings.apply_from_settings(spark, path).count())
