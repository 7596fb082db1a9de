"""Random small batches against a brute-force model of the apply rules.

The rows are generated (made up) by hypothesis: few ids and clients so keys
collide, NULL keys, odd operation codes, NULL and equal source times.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stagemerge.operators.merge import action_counts
from stagemerge.plans.apply import apply_changes
from stagemerge.spec import MergeSpec

NOW = datetime(2024, 2, 1)
SPEC = MergeSpec(name="model", columns=["id", "client_id", "val", "op", "source_timestamp_ms"],
                 keys=["id", "client_id"], tie_breakers=["seq"])
DEST = ("id long, client_id long, val string, op string, source_timestamp_ms long, "
        "dw_last_modified_timestamp_ms timestamp_ntz")
STAGE = ("id long, client_id long, val string, op string, source_timestamp_ms long, seq long, "
         "dw_created_timestamp_ms timestamp_ntz, batch_no int")

ids = st.one_of(st.none(), st.integers(1, 4))
clients = st.one_of(st.none(), st.integers(1, 2))
ops = st.sampled_from(["+I", "+U", "-D", "-U", "+u", " +U", None])
times = st.one_of(st.none(), st.integers(1, 5))
vals = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
dest_rows = st.lists(st.tuples(ids, clients, vals, times), max_size=8)
stage_rows = st.lists(st.tuples(ids, clients, vals, ops, times), max_size=12)


def model(destination, staging):
    """The rules, row by row, in plain Python."""
    base = [(i, c, v, "+I", t, False) for i, c, v, t in destination]
    base += [(i, c, v, o, None, False) for i, c, v, o, t, _ in staging if t is None]
    latest = {}
    for i, c, v, o, t, seq in staging:
        if t is None or o not in ("+I", "+U", "-D"):
            continue
        if i not in latest or (t, seq) > (latest[i][4], latest[i][5]):
            latest[i] = (i, c, v, o, t, seq)
    out, matched = [], set()
    for row in base:
        i, c = row[0], row[1]
        change = latest.get(i)
        hit = change is not None and i is not None and c is not None and change[1] == c
        if not hit:
            out.append(row)
            continue
        matched.add(i)
        if change[3] in ("+I", "+U"):
            out.append((i, c, change[2], change[3], change[4], True))
    for i, change in latest.items():
        if i not in matched and change[3] in ("+I", "+U"):
            out.append((change[0], change[1], change[2], change[3], change[4], False))
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dest_rows, stage_rows, st.sampled_from(["shuffle", "broadcast"]), st.integers(1, 3))
def test_apply_matches_the_model(spark, destination, staged, strategy, partitions):
    staging = [(i, c, v, o, t, n) for n, (i, c, v, o, t) in enumerate(staged)]
    dest_df = spark.createDataFrame([(i, c, v, "+I", t, None) for i, c, v, t in destination],
                                    DEST).repartition(partitions)
    stage_df = spark.createDataFrame([(*r, datetime(2024, 1, 1), 1) for r in staging],
                                     STAGE).repartition(partitions)
    result = apply_changes(dest_df, stage_df, SPEC, NOW, strategy)
    got = Counter((r[0], r[1], r[2], r[3], r[4], r[5] is not None)
                  for r in result.destination.collect())
    assert got == model(destination, staging)
    assert result.archive.count() == len(staging)
    counts = {r["action"]: r["rows"] for r in action_counts(result.classified).collect()}
    base_rows = len(destination) + sum(1 for r in staging if r[4] is None)
    assert sum(got.values()) == base_rows + counts["insert"] - counts["delete"]
