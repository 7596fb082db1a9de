"""A worked example of every apply rule, on rows built here by hand.

The rows are made up for the test.  Each ``id`` shows one rule; the expected
destination was worked out from the rules, not from running the code.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stagemerge.plans.apply import apply_changes
from stagemerge.spec import MergeSpec

NOW = datetime(2024, 2, 1)
DESTINATION_SCHEMA = ("id long, client_id long, val string, op string, "
                      "source_timestamp_ms long, dw_last_modified_timestamp_ms timestamp_ntz")
STAGING_SCHEMA = ("id long, client_id long, val string, op string, source_timestamp_ms long, "
                  "seq long, dw_created_timestamp_ms timestamp_ntz, batch_no int")

# id -> (before: [(client_id, val, source_ts)], staged: [(client_id, val, op, source_ts)],
#        after: [(client_id, val, stamped)])
CASES = {
    1: ([(1, "old", 100)], [(1, "b", "+U", 300), (1, "a", "+U", 200)], [(1, "b", True)]),
    2: ([(1, "old", 100)], [(1, "a", "-D", 200)], []),
    3: ([(1, "old", 100)], [(1, "a", "+U", 200), (1, "b", "-U", 300)], [(1, "a", True)]),
    4: ([(1, "old", 100)], [(1, "a", "-D", 200), (1, None, "+I", 300)], [(1, None, True)]),
    5: ([(1, "old", 500)], [(1, "a", "+U", 200)], [(1, "a", True)]),
    6: ([(1, "old", 100), (2, "old", 100)], [(1, "a", "+U", 200), (2, "b", "+U", 300)],
        [(1, "old", False), (2, "b", True)]),
    7: ([(1, "old", 100)], [(1, "a", "-D", None)], [(1, "old", False), (1, "a", False)]),
    8: ([(1, "old", 100)], [], [(1, "old", False)]),
    9: ([], [(1, "a", "+I", None), (1, "b", "+U", 200)], [(1, "b", True)]),
    10: ([], [(1, "a", "+U", 200)], [(1, "a", False)]),
    11: ([], [(1, "a", "+I", 200), (1, "b", "-D", 300)], []),
    12: ([(None, "old", 100)], [(None, "a", "+U", 200)], [(None, "old", False), (None, "a", False)]),
    13: ([], [(1, "a", "+I", 200), (1, "b", "+U", 200)], [(1, "b", False)]),
    14: ([(1, "x", 100), (1, "y", 100)], [(1, "a", "+U", 200)], [(1, "a", True), (1, "a", True)]),
    15: ([], [(1, "a", None, 200), (1, "b", "+u", 300)], []),
    None: ([], [(1, "a", "+I", 200), (1, "b", "+I", 300)], [(1, "b", False)]),
}


def _frames(spark):
    before, staged, seq = [], [], 0
    for id_, (rows, changes, _) in CASES.items():
        before += [(id_, c, v, "+I", ts, None) for c, v, ts in rows]
        for c, v, op, ts in changes:
            seq += 1
            staged.append((id_, c, v, op, ts, seq, datetime(2024, 1, 31), 1))
    return (spark.createDataFrame(before, DESTINATION_SCHEMA),
            spark.createDataFrame(staged, STAGING_SCHEMA))


def _spec(dedupe=("id",)):
    return MergeSpec(name="golden", columns=["id", "client_id", "val", "op", "source_timestamp_ms"],
                     keys=["id", "client_id"], tie_breakers=["seq"], dedupe_keys=dedupe)


def _after(frame):
    stamped = F.col("dw_last_modified_timestamp_ms").isNotNull()
    return Counter(tuple(r) for r in frame.select("id", "client_id", "val",
                                                  stamped.alias("s")).collect())


def _expected(overrides=None):
    want = Counter()
    for id_, (_, _, after) in {**CASES, **(overrides or {})}.items():
        want.update((id_, c, v, s) for c, v, s in after)
    return want


@pytest.mark.parametrize("strategy", ["shuffle", "broadcast"])
def test_every_rule_per_id(spark, strategy):
    destination, staging = _frames(spark)
    result = apply_changes(destination, staging, _spec(), NOW, strategy)
    assert _after(result.destination) == _expected()
    assert sum(_expected().values()) == 17
    assert result.archive.count() == staging.count() == 24


def test_compacting_per_full_key_changes_only_the_shared_id(spark):
    destination, staging = _frames(spark)
    result = apply_changes(destination, staging, _spec(("id", "client_id")), NOW)
    override = {6: ([], [], [(1, "a", True), (2, "b", True)])}
    assert _after(result.destination) == _expected(override)


def test_stamp_is_the_clock_rounded_to_milliseconds(spark):
    destination, staging = _frames(spark)
    stamps = (apply_changes(destination, staging, _spec(), NOW).destination
              .where("dw_last_modified_timestamp_ms IS NOT NULL")
              .select("dw_last_modified_timestamp_ms").distinct().collect())
    assert [r[0] for r in stamps] == [NOW]
