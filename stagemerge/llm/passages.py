"""Repeated passages, by sorting the suffixes that a difference cover samples.

Two equal strings of *n* bytes share a sampled suffix: a difference cover of
modulus *v* holds, for every pair of places, a shift below *v* that takes both of
them to sampled places, and *n - v + 1* bytes of the strings are left there.

**Names.**  A string's name is made from the names of three shorter ones, down to
single bytes, so equal strings have equal names.  Names are 64-bit hashes, not
ranks: sorting them puts equal prefixes next to each other, which is all that a
comparison of neighbours needs, and no rank has to travel back to its place.

**Rounds.**  Each round sorts the names of sampled suffixes and compares
neighbours.  Text that no repeated one touches can't hold a repeated string and is
cut away; the next round samples what is left more densely.  The last one takes
every remaining suffix and tells first from later occurrences.

**Scale.**  Texts are dealt into blocks in the order of their ids.  A block sends
each name once, so a passage in a third of all documents costs one name per block.
Names are dealt into buckets of bounded size, and each answer is one bit per name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stagemerge.llm.storage import materialize

#: Modulus and places of each round's difference cover.
COVERS = {21: (0, 1, 4, 14, 16), 7: (0, 1, 3), 1: (0,)}
MIXERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
NAMES_PER_BUCKET = 4_000_000
BLOCK = ("block long, text binary, keys array<string>, owner array<int>, start array<int>, "
         "size array<int>")
SPANS = "array<struct<start:int,end:int>>"


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_bytes: int = 50, block_bytes: int = 4_000_000) -> DataFrame:
    """``id``, ``n_bytes``, the removed ``spans`` (byte offsets) and the ``kept`` bytes of each row.

    A byte goes if it lies in a string of ``min_bytes`` bytes that also starts in a
    document with a smaller id.  Null texts count as empty.  Rows without an id come
    after all others.  Rows with equal id and text share one result; different texts
    under one id are ordered by their hash.

    Among *n* strings compared, about *n*² / 2⁶⁵ are taken for repeats by chance.
    """
    texts = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("key", F.sha2("text", 256))
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id")
    firsts = materialize(texts.groupBy("key").agg(F.min(place).alias("first")), "first-copies")

    once = (texts.where(F.length("text") >= min_bytes).join(firsts, "key")
            .where(place == F.col("first")).select("first", "key", "text")
            .repartitionByRange("first", "key").sortWithinPartitions("first", "key"))
    blocks = materialize(once.select("key", "text").mapInArrow(_blocks(block_bytes), BLOCK), "blocks")
    moduli = [m for m in COVERS if 2 * m <= min_bytes or m == 1]
    for modulus in moduli:
        answers = materialize(_compare(blocks, modulus, min_bytes), "repeated-names")
        answers = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))
        answered = blocks.join(answers, "block")
        if modulus > 1:
            blocks = materialize(answered.mapInArrow(_narrow(modulus, min_bytes), BLOCK), "blocks")
    spans = answered.mapInArrow(_later(min_bytes), f"key string, spans {SPANS}")
    # Written before it meets the texts, so that a text with very many copies can be split.
    results = materialize(firsts.join(spans, "key", "left"), "spans")

    whole = F.array(F.struct(F.lit(0).alias("start"), F.length("text").alias("end")))
    nothing = F.array().cast(SPANS)
    removed = F.when(F.length("text") < min_bytes, nothing).when(
        place == F.col("first"), F.coalesce("spans", nothing)).otherwise(whole)
    return (texts.join(results, "key")
            .select("id", F.length("text").cast("long").alias("n_bytes"), removed.alias("spans"), "text")
            .select("id", "n_bytes", "spans", _without("text", "spans").alias("kept")))


def _blocks(block_bytes: int):
    """Join texts into blocks, numbered in the order of the rows.  Repeated rows count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, keys, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
        last = None
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key == last:
                    continue
                last = key
                keys.append(key)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held >= block_bytes:
                    yield _block(number, b"".join(texts), keys, range(len(keys)), [0] * len(keys),
                                 list(map(len, texts)))
                    number, keys, texts, held = number + 1, [], [], 0
        if keys:
            yield _block(number, b"".join(texts), keys, range(len(keys)), [0] * len(keys),
                         list(map(len, texts)))

    return run


def _block(number: int, text: bytes, keys: list[str], *pieces) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), pa.array([text], pa.binary()),
         pa.array([keys], pa.list_(pa.string())),
         *(pa.array([np.asarray(p, np.int32)], pa.list_(pa.int32())) for p in pieces)],
        ["block", "text", "keys", "owner", "start", "size"])


def names(text: np.ndarray, length: int) -> np.ndarray:
    """The name of every string of ``length`` bytes, by its first place."""
    made, width = text.astype(np.uint64) + MIXERS[0], 1
    while width < length:
        last = min(2 * width, length - width)
        middle, size = min(width, last), len(made) - last
        if size <= 0:
            return np.empty(0, np.uint64)
        mixed = made[:size] * MIXERS[0]
        mixed += made[middle:middle + size] * MIXERS[1]
        mixed ^= mixed >> np.uint64(29)
        mixed += made[last:last + size]
        mixed *= MIXERS[2]
        mixed ^= mixed >> np.uint64(32)
        made, width = mixed, width + last
    return made


class Sample:
    """The sampled suffixes of a block's pieces and their different names in order."""

    def __init__(self, text: np.ndarray, size: np.ndarray, modulus: int, min_bytes: int):
        length = min_bytes - modulus + 1
        made = names(text, length)
        left = np.repeat(np.cumsum(size), size) - np.arange(len(text))
        spots = np.sort(np.concatenate([np.arange(c, len(made), modulus) for c in COVERS[modulus]]))
        self.spots = spots[left[spots] >= length]
        self.names, self.place, self.count = np.unique(made[self.spots], return_inverse=True,
                                                       return_counts=True)

    def cuts(self, buckets: int) -> np.ndarray:
        """Where each bucket's names begin; a bucket is a range of names."""
        borders = [(b << 64) // buckets for b in range(1, buckets)]
        return np.concatenate([[0], np.searchsorted(self.names, np.array(borders, np.uint64)),
                               [len(self.names)]])

    def marked(self, answers: list[dict]) -> np.ndarray:
        """The answers for the different names, from one bit string per bucket."""
        bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8)[1:])[:-a["bits"][0] or None]
                for a in sorted(answers, key=lambda a: a["bucket"])]
        return np.concatenate(bits).astype(bool)


def _compare(blocks: DataFrame, modulus: int, min_bytes: int) -> DataFrame:
    """For each block and bucket, a bit per name: whether another block holds it too, or in
    the last round whether an earlier one does.  The first byte counts the unused bits.

    Before the last round, half of a name is enough: a chance match only keeps some text."""
    total = blocks.agg(F.sum(F.length("text"))).first()[0] or 0
    sampled = total * len(COVERS[modulus]) // modulus
    buckets = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                  sampled // NAMES_PER_BUCKET + 1)
    kind = np.uint64 if modulus == 1 else np.uint32

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, text, size in zip(*(batch.column(i) for i in range(3))):
                sample = Sample(np.frombuffer(text.as_buffer(), np.uint8), size.values.to_numpy(),
                                modulus, min_bytes)
                cuts, short = sample.cuts(buckets), sample.names.astype(kind)
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([block.as_py()] * len(full), pa.int64()),
                     pa.array([short[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())],
                    ["bucket", "block", "names"])

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.frombuffer(n.as_buffer(), kind) for n in table.column("names")]
        every = np.concatenate(parts)
        order = np.argsort(every, kind="stable")
        same = every[order[1:]] == every[order[:-1]]
        hit = np.zeros(len(every), bool)
        hit[order[1:][same]] = True
        if modulus > 1:
            hit[order[:-1][same]] = True
        ends = np.cumsum([len(p) for p in parts])
        bits = [bytes([-len(h) % 8]) + np.packbits(h).tobytes() for h in np.split(hit, ends[:-1])]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                         "bits": pa.array(bits, pa.binary())})

    return (blocks.select("block", "text", "size").mapInArrow(send, "bucket int, block long, names binary")
            .groupBy("bucket").applyInArrow(answer, "block long, bucket int, bits binary"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {n: batch.column(n)[row] for n in batch.schema.names}
            yield (block["block"].as_py(), np.frombuffer(block["text"].as_buffer(), np.uint8),
                   block["keys"].as_py(), *(block[n].values.to_numpy() for n in ("owner", "start", "size")),
                   block["answers"].as_py())


def _covered(starts: np.ndarray, length: int, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of bytes that strings of ``length`` at the marked ``starts`` cover, as piece number,
    start in the block and end."""
    seen = np.cumsum(starts, dtype=np.int64)
    seen[length:] -= seen[:-length].copy()
    inside = np.concatenate([[False], seen > 0, [False]])
    border = np.zeros(len(starts) + 1, bool)
    border[np.concatenate([[0], np.cumsum(size)])] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return np.searchsorted(np.cumsum(size), first, side="right"), first, end


def _narrow(modulus: int, min_bytes: int):
    """Keep the stretches of each block that may hold a repeated string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, text, keys, owner, start, size, answers in _pieces(batches):
            sample = Sample(text, size, modulus, min_bytes)
            again = sample.marked(answers) | (sample.count > 1)
            hits = np.zeros(len(text) + modulus, np.int64)
            hits[sample.spots[again[sample.place]] + 1] = 1
            hits = np.cumsum(hits)
            left = np.repeat(np.cumsum(size), size) - np.arange(len(text))
            starts = (hits[modulus:] > hits[:len(text)]) & (left >= min_bytes)
            piece, first, end = _covered(starts, min_bytes, size)
            if len(piece):
                offset = start[piece] + first - (np.cumsum(size) - size)[piece]
                kept = b"".join(text[a:b].tobytes() for a, b in zip(first, end))
                used, owner = np.unique(owner[piece], return_inverse=True)
                yield _block(number, kept, [keys[u] for u in used], owner, offset, end - first)

    return run


def _later(min_bytes: int):
    """Spans of each text that repeat a string of an earlier one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text, keys, owner, start, size, answers in _pieces(batches):
            sample = Sample(text, size, 1, min_bytes)
            doc = np.repeat(owner, size)[sample.spots]
            first = np.full(len(sample.names), len(keys))
            np.minimum.at(first, sample.place, doc)
            starts = np.zeros(len(text), bool)
            starts[sample.spots] = sample.marked(answers)[sample.place] | (first[sample.place] < doc)
            piece, begin, end = _covered(starts, min_bytes, size)
            shift = start[piece] - (np.cumsum(size) - size)[piece]
            spans: dict[str, list[dict]] = {}
            for o, a, b in zip(owner[piece].tolist(), (begin + shift).tolist(), (end + shift).tolist()):
                spans.setdefault(keys[o], []).append({"start": a, "end": b})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(list(spans), pa.string()),
                                              pa.array(list(spans.values()), kind)], ["key", "spans"])

    return run


@F.arrow_udf(BinaryType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, cuts in zip(texts, spans):
        text, at, parts = text.as_py(), 0, []
        for cut in cuts.as_py():
            parts.append(text[at:cut["start"]])
            at = cut["end"]
        kept.append(b"".join([*parts, text[at:]]))
    return pa.array(kept, pa.binary())
