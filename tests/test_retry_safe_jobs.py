"""Table jobs: a failure at any step, then a rerun, gives the clean result."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from stagemerge.jobs import outreach
from stagemerge.operators.merge import ACTION, classify_in_parts
from stagemerge.plans.apply import apply_changes
from stagemerge.plans.jobs import ApplyError, apply_in_order, apply_pending
from stagemerge.session import new_run_folder
from stagemerge.sources.schemas import OUTREACH_STAGING
from stagemerge.spec import MergeSpec
from stagemerge.streaming import stream
from stagemerge.streaming.stream import apply_micro_batch, change_stream, run_available, run_available_once
from tests.conftest import data_dir


def _state(store, tables):
    return {name: store.read(table).select(*sorted(store.read(table).columns))
            for name, table in (("destination", tables.destination),
                                ("archive", tables.archive), ("staging", tables.staging))}


def _same(left, right):
    for name in left:
        assert left[name].exceptAll(right[name]).count() == 0, name
        assert right[name].exceptAll(left[name]).count() == 0, name


def _files(store, tables):
    """The files of all archive parts and of all snapshots written so far."""
    return [{(p, p.stat().st_mtime_ns) for p in
             pathlib.Path(store.folder(table).removeprefix("file:")).glob(pattern)}
            for table, pattern in ((tables.archive, "batch_no=*/**/*.parquet"),
                                   (tables.destination, "snapshots/*/*.parquet"))]


@pytest.fixture(scope="module")
def clean(spark):
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "clean")
    apply_pending(store, outreach.SPEC, tables, batches=[21], now=outreach.RUN_CLOCK)
    return _state(store, tables)


@pytest.mark.parametrize("failing_step", ["archive", "snapshot", "publish", "drain"])
def test_rerun_after_failure_matches_clean_run(spark, clean, failing_step):
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), f"fail_{failing_step}")

    def fail(step):
        if step == failing_step:
            raise RuntimeError(f"lost executor after {step}")

    with pytest.raises(ApplyError, match=r"Error in apply_outreach_event_changes: lost executor"):
        apply_pending(store, outreach.SPEC, tables, batches=[21], now=outreach.RUN_CLOCK,
                      on_step=fail)
    before = _files(store, tables)
    apply_pending(store, outreach.SPEC, tables, batches=[21], now=outreach.RUN_CLOCK)
    after = _files(store, tables)
    assert before[0] <= after[0] and before[1] <= after[1]
    assert before[0] == after[0]
    assert (before[1] == after[1]) == (failing_step in ("snapshot", "publish", "drain"))
    _same(_state(store, tables), clean)
    staged = outreach.staging_scan(spark, data_dir("sf0.001")).where("batch_no = 21")
    assert store.read(tables.archive).count() == staged.count()
    report = apply_pending(store, outreach.SPEC, tables, batches=[21], now=outreach.RUN_CLOCK)
    assert report.batches == []
    _same(_state(store, tables), clean)


@pytest.mark.parametrize("failing_step", ["archive", "snapshot", "report", "publish", "drain"])
def test_failed_run_then_single_batches_archive_each_row_once(spark, failing_step):
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), f"regroup_{failing_step}",
                                        with_report=True)
    earlier = store.read(tables.archive).count()
    staged = store.read(tables.staging).where("batch_no IN (21, 22)").groupBy("batch_no").count()
    staged = {r.batch_no: r["count"] for r in staged.collect()}

    def fail(step):
        if step == failing_step:
            raise RuntimeError(f"lost executor after {step}")

    with pytest.raises(ApplyError):
        apply_pending(store, outreach.SPEC, tables, batches=[21, 22], now=outreach.RUN_CLOCK,
                      on_step=fail)
    apply_pending(store, outreach.SPEC, tables, batches=[21], now=outreach.RUN_CLOCK)
    apply_pending(store, outreach.SPEC, tables, batches=[22], now=outreach.RUN_CLOCK)
    archived = store.read(tables.archive)
    found = archived.where("batch_no IN (21, 22)").groupBy("batch_no").count().collect()
    assert {r.batch_no: r["count"] for r in found} == staged
    assert archived.count() == earlier + sum(staged.values())
    assert not {21, 22} & set(store.pending_batches(tables.staging))


def test_batches_arriving_during_a_run_stay_staged(spark):
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "late_arrival")
    late = outreach.staging_scan(spark, data_dir("sf0.001")).where("batch_no = 28") \
        .withColumn("batch_no", F.lit(99))

    def arrive(step):
        if step == "archive":
            store.load_staging(tables.staging, late)

    report = apply_pending(store, outreach.SPEC, tables, batches="all", now=outreach.RUN_CLOCK,
                           on_step=arrive)
    assert 99 not in report.batches
    assert store.pending_batches(tables.staging) == [99]
    assert store.read(tables.staging).count() == late.count()


@pytest.mark.parametrize("strategy_bytes", [0, 1 << 30])
def test_both_merge_shapes_write_the_same_target(spark, strategy_bytes):
    folder = data_dir("odd")
    store, tables = outreach.open_store(spark, folder, f"shape_{strategy_bytes}")
    report = apply_pending(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK,
                           max_broadcast_bytes=strategy_bytes)
    assert report.strategy == ("shuffle" if strategy_bytes == 0 else "broadcast")
    want = outreach.apply_to_target(spark, folder)
    got = store.read(tables.destination)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_in_order_run_resumes_after_a_failure(spark):
    folder = data_dir("sf0.001")
    clean_store, clean_tables = outreach.open_store(spark, folder, "in_order_clean")
    apply_in_order(clean_store, outreach.SPEC, clean_tables, now=outreach.RUN_CLOCK)
    store, tables = outreach.open_store(spark, folder, "in_order_fail")
    calls = []

    def fail_third_snapshot(step):
        calls.append(step)
        if calls.count("snapshot") == 3 and step == "snapshot":
            raise RuntimeError("lost executor")

    with pytest.raises(ApplyError):
        apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK,
                       on_step=fail_third_snapshot)
    assert store.pending_batches(tables.staging)[0] == 23
    apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK)
    _same(_state(store, tables), _state(clean_store, clean_tables))


def test_conflicting_changes_are_rejected_before_writing(spark):
    # Matching on client alone while compacting per id: many ids hit one row.
    spec = MergeSpec(name="conflict", columns=["id", "client_id", "op", "source_timestamp_ms"],
                     keys=["client_id"], dedupe_keys=["id"])
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "conflict")
    before = store.location(tables.destination)
    with pytest.raises(ApplyError, match="more than one change"):
        apply_pending(store, spec, tables, now=outreach.RUN_CLOCK)
    assert store.location(tables.destination) == before
    assert store.read(tables.archive).count() == 0
    assert store.pending_batches(tables.staging) == list(range(21, 29))


@pytest.fixture(scope="module")
def plain_in_order(spark):
    store, tables = outreach.open_store(spark, data_dir("odd"), "plain")
    reports = apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK)
    return store.read(tables.destination), [r.actions for r in reports]


@pytest.mark.parametrize("strategy_bytes", [0, 1 << 30])
def test_bucketed_destination_gives_the_same_target(spark, plain_in_order, strategy_bytes):
    want, want_actions = plain_in_order
    store, tables = outreach.open_store(spark, data_dir("odd"), f"bucketed_{strategy_bytes}",
                                        buckets=4)
    reports = apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK,
                             max_broadcast_bytes=strategy_bytes)
    shape = "shuffle" if strategy_bytes == 0 else "broadcast"
    assert all(r.strategy == shape + "+bucketed" for r in reports)
    assert store.bucketing(tables.destination) == (4, ["id", "client_id"])
    got = store.read(tables.destination)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert [r.actions for r in reports] == want_actions


def test_stream_into_bucketed_destination_matches_in_order_runs(spark, plain_in_order):
    # Micro-batches come from the stream's own session while the destination is
    # read through the store's; the run must still finish and count its actions.
    want, want_actions = plain_in_order
    store, tables = outreach.open_store(spark, data_dir("odd"), "bucketed_stream",
                                        with_staging=False, buckets=4)
    staging = outreach.staging_scan(spark, data_dir("odd"))
    landing = f"{store.root}/landing"
    for batch in sorted(r[0] for r in staging.select("batch_no").distinct().collect()):
        staging.where(F.col("batch_no") == batch).coalesce(1).write.mode("append").parquet(landing)
    reports = []
    run_available(change_stream(spark, landing, OUTREACH_STAGING), store, outreach.SPEC, tables,
                  f"{store.root}/checkpoint", now=outreach.RUN_CLOCK, on_run=reports.append)
    assert all(r.strategy.endswith("+bucketed") for r in reports)
    assert [r.actions for r in reports] == want_actions
    got = store.read(tables.destination)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_changes_are_dealt_to_the_buckets_unless_a_bound_is_given(spark, plain_in_order):
    want, want_actions = plain_in_order
    store, tables = outreach.open_store(spark, data_dir("odd"), "dealt", buckets=4)
    reports = apply_in_order(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK)
    assert {r.strategy for r in reports} == {"shuffle+bucketed"}
    assert [r.actions for r in reports] == want_actions
    _same_rows(store.read(tables.destination), want)


def test_hashed_merge_looks_up_the_rows_of_a_bucketed_destination(spark, capsys):
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "hashed", with_staging=False, buckets=4)
    destination = store.read(tables.destination)
    latest = destination.limit(50).repartition(4, "id", "client_id").persist()
    plans = {}
    for hashed in (False, True):
        classified = classify_in_parts(destination, destination.limit(0), latest, outreach.SPEC,
                                       broadcast=False, buckets=4, hashed=hashed)
        classified.explain()
        plans[hashed] = capsys.readouterr().out
        actions = classified.groupBy(ACTION).count().collect()
        assert {r[ACTION] for r in actions} <= {"update", "delete", "keep"}
        assert sum(r["count"] for r in actions) == destination.count()
    latest.unpersist()
    assert "ShuffledHashJoin" in plans[True] and "FullOuter" in plans[True]
    assert "ShuffledHashJoin" not in plans[False]


def _stage(store, tables, staging, batches):
    store.load_staging(tables.staging, staging.where(F.col("batch_no").isin(*batches)))


def _step_by_step(spark, staging, parts):
    """The destination after applying each part of staging alone, by the pure rules."""
    destination = outreach.destination_scan(spark, data_dir("sf0.001"))
    for number, part in enumerate(parts):
        result = apply_changes(destination, staging.where(part), outreach.SPEC, outreach.RUN_CLOCK)
        path = new_run_folder(spark, f"expected-{number}")
        result.destination.write.parquet(path)
        destination = spark.read.parquet(path)
    return destination


def _same_rows(got, want):
    want = want.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_batch_with_a_lower_number_is_merged(spark):
    staging = outreach.staging_scan(spark, data_dir("sf0.001"))
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "late_batch")
    for batch in (22, 21):
        report = apply_pending(store, outreach.SPEC, tables, batches=[batch], now=outreach.RUN_CLOCK)
        assert report.snapshot_written
    _same_rows(store.read(tables.destination), _step_by_step(spark, staging, ["batch_no = 22", "batch_no = 21"]))


def test_rerun_applies_only_what_arrived_since(spark):
    staging = outreach.staging_scan(spark, data_dir("sf0.001"))
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "new_arrivals", with_staging=False)
    _stage(store, tables, staging, range(22, 28))

    def fail(step):
        if step == "publish":
            raise RuntimeError("lost executor")

    with pytest.raises(ApplyError, match="apply_outreach_event_changes: lost executor"):
        apply_pending(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK, on_step=fail)
    _stage(store, tables, staging, [21, 28])
    assert apply_pending(store, outreach.SPEC, tables, now=outreach.RUN_CLOCK).batches == [21, 28]
    early = "batch_no BETWEEN 22 AND 27"
    _same_rows(store.read(tables.destination), _step_by_step(spark, staging, [early, f"NOT {early}"]))
    assert store.read(tables.archive).count() == staging.count()
    assert store.pending_batches(tables.staging) == []


def test_stream_applies_every_file_of_a_batch(spark):
    staging = outreach.staging_scan(spark, data_dir("sf0.001")).where("batch_no < 23")
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "split_batches", with_staging=False)
    parts = [f"batch_no = {b} AND kafka_offset % 2 = {odd}" for odd in (0, 1) for b in (21, 22)]
    for part in parts:
        staging.where(part).coalesce(1).write.mode("append").parquet(f"{store.root}/landing")
        run_available(change_stream(spark, f"{store.root}/landing", OUTREACH_STAGING), store,
                      outreach.SPEC, tables, f"{store.root}/checkpoint", now=outreach.RUN_CLOCK)
    _same_rows(store.read(tables.destination), _step_by_step(spark, staging, parts))
    assert store.read(tables.archive).count() == staging.count()


def test_redelivered_messages_count_once(spark):
    """The second file holds a new batch and, made up for the test, all of the first file again."""
    message = ["kafka_partition", "kafka_offset"]
    staging = outreach.staging_scan(spark, data_dir("sf0.001")).where("batch_no < 23").dropDuplicates(message)
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "redelivered", with_staging=False)
    for arrived in ("batch_no = 21", "batch_no IN (21, 22)"):
        staging.where(arrived).coalesce(1).write.mode("append").parquet(f"{store.root}/landing")
        run_available_once(change_stream(spark, f"{store.root}/landing", OUTREACH_STAGING), store,
                           outreach.SPEC, tables, f"{store.root}/checkpoint", message, now=outreach.RUN_CLOCK)
    _same_rows(store.read(tables.destination), _step_by_step(spark, staging, ["batch_no = 21", "batch_no = 22"]))
    archived = {r["batch_no"]: r["count"] for r in store.read(tables.archive).groupBy("batch_no").count().collect()}
    staged = {r["batch_no"]: r["count"] for r in staging.groupBy("batch_no").count().collect()}
    assert archived == {21: 2 * staged[21], 22: staged[22]}


def test_replayed_micro_batch_applies_only_its_open_batches(spark):
    staging = outreach.staging_scan(spark, data_dir("sf0.001")).where("batch_no < 23")
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "replay", with_staging=False)
    run = {"stream": "s", "epoch": 4, "now": outreach.RUN_CLOCK}
    first = staging.where("batch_no = 21")
    assert len(apply_micro_batch(store, outreach.SPEC, tables, first, **run)) == 1
    replayed = apply_micro_batch(store, outreach.SPEC, tables, staging, **run)
    assert [r.batches for r in replayed] == [[22]]
    assert apply_micro_batch(store, outreach.SPEC, tables, staging, **run) == []
    assert store.read(tables.archive).count() == staging.count()


def test_only_a_micro_batch_of_several_load_batches_is_kept_in_memory(spark, monkeypatch, capsys):
    staging = outreach.staging_scan(spark, data_dir("sf0.001"))
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), "kept", with_staging=False)
    monkeypatch.setattr(stream, "apply_to_store", lambda store, spec, tables, changes, *_, **__: changes.explain())
    for arrived, kept in (("batch_no = 21", False), ("batch_no < 23", True)):
        apply_micro_batch(store, outreach.SPEC, tables, staging.where(arrived), stream="s", epoch=0)
        assert ("InMemoryTableScan" in capsys.readouterr().out) == kept


@pytest.mark.parametrize("shape", ["broadcast", "shuffle"])
def test_inserts_into_a_bucketed_destination_are_spread_over_its_buckets(spark, shape):
    store, tables = outreach.open_store(spark, data_dir("sf0.001"), f"spread_{shape}", with_staging=False,
                                        buckets=4)
    destination = store.read(tables.destination)
    latest = (spark.range(1, 201).select((-F.col("id")).alias("id"), F.col("id").alias("client_id"),
                                         F.lit("+I").alias("op")).repartition(4, "id", "client_id"))
    classified = classify_in_parts(destination, destination.limit(0), latest, outreach.SPEC,
                                   broadcast=shape == "broadcast", buckets=4)
    inserts = classified.where(F.col(ACTION) == "insert").groupBy(F.spark_partition_id()).count().collect()
    assert len(inserts) == 4 and sum(r["count"] for r in inserts) == 200
