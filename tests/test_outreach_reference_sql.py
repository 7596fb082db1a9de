"""Each outreach function against its reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from stagemerge.jobs import outreach
from stagemerge.jobs import outreach_sql as sql
from tests.conftest import assert_same_bag, data_dir, duck_views

CASES = [
    (outreach.staging_scan, sql.STAGING_ROWS_SQL),
    (outreach.destination_scan, sql.TARGET_ROWS_SQL),
    (outreach.append_unversioned, sql.BASE_ROWS_SQL),
    (outreach.archive_unversioned, sql.UNVERSIONED_ARCHIVE_ROWS_SQL),
    (outreach.purge_unversioned, sql.VERSIONED_STAGING_ROWS_SQL),
    (outreach.archive_versioned, sql.VERSIONED_ARCHIVE_ROWS_SQL),
    (outreach.project_columns, sql.LISTED_COLUMNS_SQL),
    (outreach.project_archive_columns, sql.ARCHIVE_SHAPE_SQL),
    (outreach.filter_unversioned, sql.UNVERSIONED_STAGING_ROWS_SQL),
    (outreach.filter_change_ops, sql.ELIGIBLE_ROWS_SQL),
    (outreach.rank_changes, sql.RANKED_CHANGES_SQL),
    (outreach.latest_per_key, sql.LATEST_PER_ID_SQL),
    (outreach.latest_per_composite_key, sql.LATEST_PER_ID_AND_CLIENT_SQL),
    (outreach.classify_actions, sql.CLASSIFIED_ROWS_SQL),
    (outreach.match_on_keys, sql.MATCHED_PAIRS_SQL),
    (outreach.merge_update, sql.UPDATED_ROWS_SQL),
    (outreach.merge_delete, sql.ROWS_SURVIVING_DELETES_SQL),
    (outreach.merge_insert, sql.INSERTED_ROWS_SQL),
    (outreach.merge_keep_untouched, sql.UNTOUCHED_ROWS_SQL),
    (outreach.merge_skip_orphan_deletes, sql.ORPHAN_DELETES_SQL),
    (outreach.merge_changes, sql.DESTINATION_AFTER_MERGE_ONLY_SQL),
    (outreach.stamp_modified, sql.UPDATE_STAMPS_SQL),
    (outreach.merge_conflicts, sql.CONFLICTING_KEYS_SQL),
    (outreach.apply_to_target, sql.DESTINATION_AFTER_APPLY_SQL),
    (outreach.apply_to_target_composite_dedupe, sql.DESTINATION_AFTER_PER_KEY_APPLY_SQL),
    (outreach.apply_to_incremental, sql.INCREMENTAL_AFTER_APPLY_SQL),
    (outreach.apply_batch_retry_safe, sql.DESTINATION_AFTER_OLDEST_BATCH_SQL),
    (outreach.archive_batch, sql.ARCHIVE_AFTER_RUN_SQL),
    (outreach.drain_staging, sql.STAGING_AFTER_DRAIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("function,reference", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, folder, function, reference):
    path = data_dir(folder)
    assert_same_bag(function(spark, path), duck_views(path), reference) >= 0
