"""Outreach reports against their reference SQL, and the approximate ones against exact counts."""

from __future__ import annotations

import pytest

from stagemerge.jobs import outreach_reports as reports
from stagemerge.jobs import outreach_reports_sql as sql
from tests.conftest import assert_same_bag, data_dir, duck_views

CASES = [
    (reports.merge_action_counts, sql.ACTION_COUNTS_SQL),
    (reports.batch_summary, sql.BATCH_PROFILE_SQL),
    (reports.op_code_counts, sql.OP_CODE_COUNTS_SQL),
    (reports.ignored_changes, sql.IGNORED_ROWS_SQL),
    (reports.superseded_changes, sql.SUPERSEDED_ROWS_SQL),
    (reports.duplicate_staged_rows, sql.REPEATED_MESSAGES_SQL),
    (reports.stale_changes, sql.STALE_OVERWRITES_SQL),
    (reports.late_changes, sql.LATE_MESSAGES_SQL),
    (reports.null_key_changes, sql.NULL_KEY_ROWS_SQL),
    (reports.destination_duplicate_keys, sql.DUPLICATE_DESTINATION_KEYS_SQL),
    (reports.unversioned_key_collisions, sql.UNVERSIONED_COLLISIONS_SQL),
    (reports.dropped_client_changes, sql.DROPPED_CLIENT_CHANGES_SQL),
    (reports.archive_batch_counts, sql.ARCHIVE_BATCH_COUNTS_SQL),
    (reports.snapshot_diff, sql.CHANGED_KEYS_SQL),
    (reports.change_history, sql.CHANGE_HISTORY_SQL),
    (reports.hot_entities, sql.HOT_ENTITIES_SQL),
    (reports.changes_per_client, sql.CLIENT_VOLUME_SQL),
    (reports.tied_latest_changes, sql.TIED_NEWEST_SQL),
    (reports.unmatched_upserts, sql.UNMATCHED_UPDATES_SQL),
    (reports.deleted_keys, sql.REMOVED_KEYS_SQL),
    (reports.shared_ids, sql.SHARED_IDS_SQL),
    (reports.blind_appended_changes, sql.BLIND_APPENDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("function,reference", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, folder, function, reference):
    path = data_dir(folder)
    assert_same_bag(function(spark, path), duck_views(path), reference) >= 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    got = {r["batch_no"]: r for r in reports.apply_lag_quantiles(spark, path).collect()}
    con = duck_views(path)
    lags = con.execute("""
        SELECT batch_no, kafka_timestamp_ms - source_timestamp_ms AS lag
        FROM stg_outreach_event WHERE source_timestamp_ms IS NOT NULL""").fetchall()
    by_batch: dict[int, list[int]] = {}
    for batch, lag in lags:
        by_batch.setdefault(batch, []).append(lag)
    assert set(got) == set(by_batch)
    for batch, values in by_batch.items():
        values.sort()
        n = len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = got[batch][name]
            assert value in values
            low = sum(v < value for v in values) / n
            high = sum(v <= value for v in values) / n
            assert low - 0.01 <= q <= high + 0.01, (batch, name, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_id_estimate_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r["batch_no"]: r["estimated_ids"]
           for r in reports.approx_distinct_changed_ids(spark, path).collect()}
    exact = dict(duck_views(path).execute("""
        SELECT batch_no, count(DISTINCT id) FROM stg_outreach_event
        WHERE source_timestamp_ms IS NOT NULL AND op IN ('+I', '+U', '-D')
        GROUP BY batch_no""").fetchall())
    assert set(got) == set(exact)
    for batch, count in exact.items():
        assert abs(got[batch] - count) <= 0.05 * count
