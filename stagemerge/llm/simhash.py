"""Near-duplicate documents by SimHash, searched with a pigeonring filter.

A document's fingerprint has 64 bits: bit *i* is set if it is set in more than
half the hashes of the document's word shingles.  Two documents are linked when
their fingerprints differ in at most ``max_bits`` bits.

**Candidate search.**  Cut the 64 bits into ``max_bits + 1`` segments on a ring.
If two fingerprints differ in at most ``max_bits`` bits in all, some segment
starts a chain that keeps to its proportional budget at every length: no
difference in the first segment, at most one over two, at most two over three,
and so on.  The start of such a chain is a join key: the first segment is equal,
and of the second, which may hold one difference, one half is equal.  Rows that
share a key are tested chain by chain, and only those that pass every budget get
the full distance check.

**Skew.**  Equal fingerprints are one row before the search starts.  Keys with
more than ``block_rows`` different fingerprints are dealt into blocks, and each
pair of blocks is its own group, so no task holds a whole hot key.  A group
returns a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemerge.llm.components import connected_components
from stagemerge.llm.storage import materialize

HASH_SEED = 42
BITS = 64


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3,
                    block_rows: int = 4096) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fingerprint`` (64 bits as a signed
    long) and ``component``, the smallest id reachable over links.

    Texts that are null or hold no words get fingerprint 0 and are linked like
    any other.  Rows with a null id take part; their component is the smallest
    known id of their group, or null if it has none.  Repeated rows come back
    as often as they came in.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    if max_bits:
        groups = materialize(groups, "fingerprint-groups")
        links = near_fingerprints(groups.select("fingerprint"), max_bits, block_rows)
        members = connected_components(links).withColumnRenamed("node", "fingerprint")
        members = members.join(groups, "fingerprint")
        lowest = members.groupBy("root").agg(F.min("first_id").alias("linked_id"))
        linked = members.join(lowest, "root").select("fingerprint", "linked_id")
        groups = (groups.join(linked, "fingerprint", "left")
                  .select("fingerprint", F.coalesce("linked_id", "first_id").alias("first_id")))
    return (prints.join(groups, "fingerprint")
            .select("id", "fingerprint", F.col("first_id").alias("component")))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of each row's whole text."""
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {id_type.simpleString()}, fingerprint long"))


def simhash(text: str | None, shingle_words: int) -> int:
    """Words end at ASCII white space, and only A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def near_fingerprints(prints: DataFrame, max_bits: int, block_rows: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits."""
    bounds = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]

    def key(segment: int, half: int):
        start, width = bounds[segment], bounds[segment + 1] - bounds[segment]
        following = (segment + 1) % (max_bits + 1)
        after = bounds[following + 1] - bounds[following]
        cut = after // 2
        turned = _turn(F.col("fingerprint"), start)
        kept, skipped = (cut, 0) if half == 0 else (after - cut, cut)
        second = ((1 << kept) - 1) << (BITS - width - skipped - kept)
        mask = (((1 << width) - 1) << (BITS - width)) | second
        mask -= (1 << BITS) if mask >> (BITS - 1) else 0
        return F.struct(F.lit(start).cast("byte").alias("start"),
                        F.xxhash64(F.lit(2 * segment + half),
                                   turned.bitwiseAND(F.lit(mask))).alias("key"))

    keys = F.array(*[key(s, h) for s in range(max_bits + 1) for h in (0, 1)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    large = (keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > block_rows)
             .select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    blocked = (keyed.join(large, "key", "left")
               .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    group = F.when(F.col("blocks") == 1, F.col("key")).otherwise(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    return (blocked.select(group.alias("group"), "start", "fingerprint")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(_group_links(max_bits, bounds), "a long, b long"))


def _turn(bits, start: int):
    """Rotate left, so that the segment at ``start`` comes first."""
    if not start:
        return bits
    return F.shiftleft(bits, start).bitwiseOR(F.shiftrightunsigned(bits, BITS - start))


def _group_links(max_bits: int, bounds: list[int]):
    """Link the rows of each group; groups arrive one after another and may span batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)]
        for batch in batches:
            arrays = [batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.uint64),
                      batch.column(2).to_numpy().view(np.uint64)]
            group, start, prints = (np.concatenate(x) for x in zip(rest, arrays))
            before_last = np.flatnonzero(group != group[-1:])
            whole = int(before_last[-1]) + 1 if len(before_last) else 0
            yield from linked(group[:whole], start[:whole], prints[:whole])
            rest = [group[whole:], start[whole:], prints[whole:]]
        yield from linked(*rest)

    def linked(group, start, prints):
        root = np.arange(len(group))
        left, right, held, step = [], [], 0, 1
        near = np.arange(max(0, len(group) - 1))
        near = near[group[near] == group[near + 1]]
        while len(near):
            hit = near[within_budgets(prints[near] ^ prints[near + step], start[near])]
            left.append(hit)
            right.append(hit + step)
            held += len(hit)
            if held > 1_000_000:
                root = merge_roots(root, np.concatenate(left), np.concatenate(right))
                left, right, held = [], [], 0
            step += 1
            near = near[near + step < len(group)]
            near = near[group[near] == group[near + step]]
        if held:
            root = merge_roots(root, np.concatenate(left), np.concatenate(right))
        tied = np.flatnonzero(root != np.arange(len(root)))
        if len(tied):
            yield pa.RecordBatch.from_arrays([pa.array(prints[tied].view(np.int64)),
                                              pa.array(prints[root[tied]].view(np.int64))],
                                             ["a", "b"])

    def within_budgets(differing, start):
        """Chains of 1, 2, ... segments from ``start`` may hold 0, 1, ... differences."""
        turned = (differing << start) | np.where(start > 0, differing >> ((BITS - start) % BITS), 0)
        good = np.ones(len(turned), dtype=bool)
        width = bounds[1]
        for budget in range(max_bits):
            reach = np.uint64(BITS - width * (budget + 1))
            good[good] = np.bitwise_count(turned[good] >> reach) <= budget
        good[good] = np.bitwise_count(turned[good]) <= max_bits
        return good

    return run


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a[i]`` and ``b[i]``; each tree's root is its smallest member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, root[root]):
            root = root[root]
