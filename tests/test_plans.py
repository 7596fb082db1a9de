"""Physical plans: the shapes the engine relies on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from stagemerge.jobs import outreach, outreach_reports
from stagemerge.plans.apply import apply_changes
from stagemerge.session import new_run_folder
from tests.conftest import data_dir


def plan(frame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain("formatted")
    return out.getvalue()


def test_compaction_limits_each_key_before_the_shuffle(spark):
    text = plan(outreach.latest_per_key(spark, data_dir("sf0.01")))
    head = text.split("\n\n")[0]
    limits = head.count("WindowGroupLimit")
    assert limits == 2, head
    assert head.index("Exchange") < head.rindex("WindowGroupLimit")
    assert "PushedFilters: [IsNotNull(source_timestamp_ms)]" in text


def _apply(spark, strategy):
    """The merge over compacted changes read back from files, as a run does it."""
    folder = data_dir("sf0.01")
    path = new_run_folder(spark, "plan_test") + "/latest"
    outreach.latest_per_key(spark, folder).write.parquet(path)
    return apply_changes(outreach.destination_scan(spark, folder),
                         outreach.staging_scan(spark, folder), outreach.SPEC,
                         outreach.RUN_CLOCK, strategy, latest=spark.read.parquet(path)).destination


def test_broadcast_merge_never_shuffles_the_destination(spark):
    text = plan(_apply(spark, "broadcast")).split("\n\n")[0]
    assert "SortMergeJoin" not in text
    assert "BroadcastHashJoin LeftOuter" in text
    # the only exchanges are the broadcasts and the small matched-key aggregation
    assert text.count("Exchange (") - text.count("BroadcastExchange") <= 1


def test_shuffle_merge_is_one_full_outer_join(spark):
    text = plan(_apply(spark, "shuffle")).split("\n\n")[0]
    assert text.count("SortMergeJoin FullOuter") == 1


NAMES = ["latest_per_key", "rank_changes", "classify_actions", "merge_changes",
         "merge_conflicts", "superseded_changes", "late_changes", "tied_latest_changes",
         "snapshot_diff", "change_history", "hot_entities", "changes_per_client",
         "dropped_client_changes", "stale_changes", "deleted_keys", "batch_summary"]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_rows_and_no_pairs(spark, name):
    function = getattr(outreach, name, None) or getattr(outreach_reports, name)
    text = plan(function(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, (name, banned)
