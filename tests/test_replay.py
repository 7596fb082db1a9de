"""Many batches in one pass against the same batches applied one by one in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from threading import Barrier

from stagemerge.jobs import outreach, rebuild
from stagemerge.operators.replay import replay_batches
from stagemerge.plans.jobs import replay_in_order
from stagemerge.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_properties import DEST, NOW, SPEC, STAGE


def one_by_one(rows, staged):
    """Rows are (id, client, value, op, time, stamped); a staged one has its batch and place at the end."""
    for batch in sorted({r[5] for r in staged}):
        latest = {}
        for i, c, v, op, t, b, seq in staged:
            if b != batch:
                continue
            if t is None:
                rows = [*rows, (i, c, v, op, t, False)]
            elif op in ("+I", "+U", "-D") and (i not in latest or (t, seq) > latest[i][4:]):
                latest[i] = (i, c, v, op, t, seq)
        for i, c, v, op, t, _ in latest.values():
            hits = [r for r in rows if i is not None and c is not None and r[:2] == (i, c)]
            rows = [r for r in rows if r not in hits]
            if op != "-D":
                rows += [(i, c, v, op, t, bool(hits))] * max(1, len(hits))
    return Counter(rows)


def test_one_pass_equals_batches_applied_one_by_one(spark):
    """Few made-up ids, clients and times, so that most rows meet others."""
    rng = random.Random(5)
    pick = rng.choice
    rows = [(pick([None, *range(60)]), pick([None, 1, 2]), pick("abc"), "+I", 1, False) for _ in range(80)]
    staged = [(pick([None, *range(60)]), pick([None, 1, 1, 2]), pick(["a", "b", None]),
               pick(["+I", "+U", "-D", "-D", "-U", None]), pick([None, 1, 2, 3]), pick([3, 4, 5, 7, 9]), n)
              for n in range(900)]
    destination = spark.createDataFrame([(*r[:5], None) for r in rows], DEST)
    changes = spark.createDataFrame([(i, c, v, op, t, n, NOW, b) for i, c, v, op, t, b, n in staged], STAGE)
    got = Counter((*r[:5], r[5] is not None)
                  for r in map(tuple, replay_batches(destination, changes, SPEC, NOW).collect()))
    assert got == one_by_one(rows, staged)


def test_replay_writes_one_snapshot_and_archives_every_row(spark):
    store, tables = outreach.open_store(spark, data_dir("odd"), "replay_all")
    staged = store.read(tables.staging).count()
    batches = store.pending_batches(tables.staging)
    assert len(batches) > 1 and replay_in_order(store, outreach.SPEC, tables, now=datetime(2024, 4, 1)) == batches
    assert len(store.history(tables.destination)) == 2
    assert store.read(tables.archive).count() == staged
    assert store.pending_batches(tables.staging) == []
    assert replay_in_order(store, outreach.SPEC, tables) == []


def test_comparison_makes_both_targets_at_the_same_time(spark, monkeypatch):
    """Each stand-in waits until the other has started."""
    both = Barrier(2, timeout=30)

    def target(session, folder):
        both.wait()
        return read_table(session, folder, outreach.TABLE)

    monkeypatch.setattr(outreach, "apply_batches_in_order", target)
    monkeypatch.setattr(rebuild, "rebuild_from_archive", target)
    report = rebuild.archive_replay_matches_target(spark, data_dir("sf0.001"))
    assert report.count() > 0 and report.where("NOT matches").count() == 0
