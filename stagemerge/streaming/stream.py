"""Applying a change stream, one load batch at a time.

A staging table that is drained after every run is, in effect, a stream.
Here the changes arrive as files (one or more per load batch) and are read
with Structured Streaming.  Each micro-batch is applied with the same
retry-safe run as a batch job (:func:`stagemerge.plans.jobs.apply_to_store`):
archive partition, merged snapshot, optional action report, then the
destination is pointed at the new snapshot.

Why this is exactly-once:

* the stream's checkpoint records which files were consumed, so a restart
  never reads a finished micro-batch again;
* a micro-batch replayed after a crash has the same number, and the
  destination's snapshot names the stream, the micro-batch and the load batches
  of it that are in, so only the others are applied.

A load batch may come in any number of files and at any time, also after later
batches: each micro-batch archives its own part and merges it.

There is deliberately no watermark: late changes are applied like any other.
:func:`apply_stream` needs no state store either (the destination *is* the state), and a
micro-batch holding several load batches applies them one by one in batch order, so the
result does not depend on how files were grouped into triggers.
:func:`run_available_once` also remembers which messages have arrived.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stagemerge.functions.names import col
from stagemerge.plans.apply import archive_rows
from stagemerge.plans.jobs import RunReport, TableFamily, apply_to_store
from stagemerge.sources.store import ChangeStore
from stagemerge.spec import MergeSpec


def change_stream(spark: SparkSession, source: str, schema: StructType,
                  files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet change files under ``source`` as a stream, oldest file first.

    With None, one micro-batch takes every file that has arrived.  That suits loads that a
    loader writes as many files in parallel: run the stream after each load."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def apply_micro_batch(store: ChangeStore, spec: MergeSpec, tables: TableFamily,
                      changes: DataFrame, *, stream: str, epoch: int,
                      now: datetime | None = None,
                      max_broadcast_bytes: int | None = None) -> list[RunReport]:
    """Apply each load batch in ``changes`` alone, in ascending batch order, but for those
    that the micro-batch ``epoch`` of ``stream`` has already applied.

    Only a micro-batch of several load batches is kept in memory: a run reads its rows a few
    times, which for change files costs less than to keep a copy of them."""
    batch = spec.batch_column
    numbers = sorted(r[0] for r in changes.select(col(batch)).distinct().collect())
    if len(numbers) > 1:
        changes = changes.persist()
    try:
        last = store.last_applied(tables.destination).get(stream, {})
        done = last.get("batches", []) if last.get("run") == str(epoch) else []
        return [apply_to_store(store, spec, tables, changes.where(col(batch) == n), [n],
                               source=stream, run=str(epoch), now=now,
                               max_broadcast_bytes=max_broadcast_bytes)
                for n in numbers if n not in done]
    finally:
        changes.unpersist()


def apply_stream(changes: DataFrame, store: ChangeStore, spec: MergeSpec, tables: TableFamily,
                 checkpoint: str, *, now: datetime | None = None,
                 max_broadcast_bytes: int | None = None,
                 available_now: bool = True,
                 on_run: Callable[[RunReport], None] | None = None) -> StreamingQuery:
    """Start applying a change stream to the store's destination.

    With ``available_now`` the query processes what has arrived and stops,
    which suits scheduled runs; otherwise it keeps running."""
    def process(frame: DataFrame, epoch_id: int) -> None:
        stream = _stream_id(store.spark, checkpoint)
        for report in apply_micro_batch(store, spec, tables, frame, stream=stream, epoch=epoch_id,
                                        now=now, max_broadcast_bytes=max_broadcast_bytes):
            if on_run is not None:
                on_run(report)

    writer = (changes.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .queryName(f"apply_{spec.name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_available(changes: DataFrame, store: ChangeStore, spec: MergeSpec, tables: TableFamily,
                  checkpoint: str, **options) -> None:
    """Apply everything that has arrived, then return."""
    _finish(apply_stream(changes, store, spec, tables, checkpoint, available_now=True, **options))


def run_available_once(changes: DataFrame, store: ChangeStore, spec: MergeSpec, tables: TableFamily,
                       checkpoint: str, message_id: Sequence[str], *, now: datetime | None = None,
                       max_broadcast_bytes: int | None = None) -> None:
    """Apply everything that has arrived, each message once, then return.

    A source that delivers at least once sends some messages again, perhaps long after.
    Here the first copy of a message counts, and later ones are archived but
    neither appended nor merged.  ``message_id`` names the columns that tell messages apart.

    Two queries read the stream, each with its own progress under ``checkpoint``: one archives
    every row, the other drops the copies and merges the rest, a micro-batch at a time.  The ids seen
    so far are kept in the state store.  They never expire, since a watermark would also
    drop first copies that come late; for long streams set the session's state store to RocksDB."""
    spark, batch = store.spark, spec.batch_column

    def archive(frame: DataFrame, epoch: int) -> None:
        numbers = [r[0] for r in frame.select(col(batch)).distinct().collect()]
        store.overwrite_batches(tables.archive, archive_rows(frame, spec), batch, numbers,
                                f"{_stream_id(spark, f'{checkpoint}/archive')}-{epoch}")

    def merge(frame: DataFrame, epoch: int) -> None:
        stream = _stream_id(spark, f"{checkpoint}/merge")
        if store.last_applied(tables.destination).get(stream, {}).get("run") == str(epoch):
            return
        frame = frame.persist()
        try:
            numbers = sorted(r[0] for r in frame.select(col(batch)).distinct().collect())
            if numbers:
                apply_to_store(store, spec, replace(tables, archive=None), frame, numbers, source=stream,
                               run=str(epoch), now=now, max_broadcast_bytes=max_broadcast_bytes)
        finally:
            frame.unpersist()

    for name, rows, step in (("archive", changes, archive),
                             ("merge", changes.dropDuplicates(list(message_id)), merge)):
        _finish(rows.writeStream.foreachBatch(step).option("checkpointLocation", f"{checkpoint}/{name}")
                .queryName(f"{name}_{spec.name}").trigger(availableNow=True).start())


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The checkpoint names the stream, so a new checkpoint starts a new one."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
