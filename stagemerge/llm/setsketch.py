"""Near-duplicate documents by the likeness of their word shingles, searched with SetSketch.

**Sketch.**  Every shingle draws one exponential value per register, and a register keeps the
smallest, on an exponentially spaced scale: ``1 - log_BASE(minimum)``, cut to 0..65535.  The
sketch of two texts together is the larger value of each register, and registers of two texts
agree about as often as they have shingles in common.

**Search.**  Registers are banded: sets that agree in all registers of some band are compared.
With the defaults a pair at a likeness of 0.8 is missed with a chance of 3 in a million; more
alike pairs are missed less often still.

**Estimate.**  How many registers are larger, smaller and equal, together with both set sizes,
gives the likelihood of every likeness.  A pair goes on unless a likeness below the limit is
``e ** SURE`` times likelier than all others.  What goes on forms classes.

**Verify.**  Within a class the whole shingle sets are compared, and only pairs at or over the
limit are linked.

**Skew.**  Documents with equal sets are one entry before the search.  Bands and classes that
are too large for a task are dealt into blocks, and every two blocks meet in a group of their own.
Groups return a spanning forest of their links, and never compare sets that are already joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemerge.llm.components import connected_components
from stagemerge.llm.storage import materialize
from stagemerge.llm.words import WordCodes, code_bitmap, in_bitmap, joined_codes

BASE, RATE, SURE = 1.02, 20.0, 12.0
_SLICE = 1024


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 2, min_percent: int = 80, bands: int = 24,
                    band_registers: int = 4, block_rows: int = 4096,
                    block_shingles: int = 4_000_000) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component``, the smallest id
    reachable over links.

    Words end at ASCII white space, and only A-Z are lower-cased.  A text with fewer words than a
    shingle is one shingle.  Texts that are null or hold no words have no shingles and are linked
    with nothing; their component is their own id.  Rows with a null id take part; their component
    is the smallest known id of their group, or null if it has none.  Repeated rows come back as
    often as they came in.  Texts of any length are compared whole.
    """
    sketched = materialize(
        shingle_sets(docs, id_col, text_col, shingle_words, bands * band_registers), "shingle-sets")
    sets = sketched.where("shingles IS NOT NULL")
    classes = connected_components(_likely_links(sets, min_percent / 100, bands, block_rows))
    links = _verified_links(sets, materialize(classes, "classes"), min_percent, block_shingles)
    members = connected_components(links).withColumnRenamed("node", "set_key")
    firsts = (sketched.where("set_key IS NOT NULL").groupBy("set_key")
              .agg(F.min("id").alias("first_id")))
    members = materialize(members.join(firsts, "set_key"), "members")
    lowest = members.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = members.join(lowest, "root").select("set_key", "linked_id")
    firsts = firsts.join(linked, "set_key", "left").select(
        "set_key", F.coalesce("linked_id", "first_id").alias("first_id"))
    return (sketched.select("id", "n_shingles", "set_key").join(firsts, "set_key", "left")
            .select("id", "n_shingles",
                    F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("first_id"))
                    .alias("component")))


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int,
                 registers: int) -> DataFrame:
    """``(id, n_shingles, set_key, registers, shingles)`` of each row's whole text.

    Equal sets share a ``set_key``, which is null for an empty set.  A task writes the registers
    and shingles of a set once, and null for copies that follow."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, written = WordCodes(), set()
        odd = np.random.RandomState(13).randint(0, 2 ** 31, (registers, 1)).astype(np.uint32) * 2 + 1
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                rows = []
                for text in part.column(1):
                    found = shingles(text.as_py(), shingle_words, codes)
                    if not len(found):
                        rows.append((0, None, None, None))
                        continue
                    key = int(joined_codes(found, np.arange(len(found), dtype=np.uint64))
                              .sum(dtype=np.uint64).view(np.int64))
                    if key in written:
                        rows.append((len(found), key, None, None))
                        continue
                    if len(written) > 1_000_000:
                        written.clear()
                    written.add(key)
                    rows.append((len(found), key, sketch(found, odd).tobytes(), found.tobytes()))
                sizes, keys, sketches, sets = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(sketches, pa.binary()), pa.array(sets, pa.binary())],
                    ["id", "n_shingles", "set_key", "registers", "shingles"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {id_type}, n_shingles long, set_key long, registers binary, "
                             "shingles binary"))


def shingles(text: str | None, width: int, codes: WordCodes) -> np.ndarray:
    """The text's different shingles as sorted 64-bit codes."""
    words = codes.of((text or "").encode("utf-8", "replace").lower().split())
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    found = np.full(count, width, np.uint64)
    for i in range(width):
        found = joined_codes(found, words[i:i + count])
    return np.unique(found)


def sketch(codes: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """Registers of a set, on the scale described above."""
    short = (codes >> np.uint64(32)).astype(np.uint32)
    least = np.min([(odd * short[i:i + _SLICE]).min(axis=1)
                    for i in range(0, len(short), _SLICE)], axis=0)
    drawn = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(drawn) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _likely_links(sets: DataFrame, limit: float, bands: int, block_rows: int) -> DataFrame:
    """Links ``(a, b)`` between sets that share a band and may reach ``limit``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            registers = registers.reshape(batch.num_rows, bands, -1)
            band = np.broadcast_to(np.arange(bands, dtype=np.uint64), registers.shape[:2])
            for i in range(registers.shape[2]):
                band = joined_codes(band, registers[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), bands)),
                 pa.array(band.reshape(-1).view(np.int64))], ["set_key", "band"])

    banded = sets.select("set_key", "registers").mapInArrow(run, "set_key long, band long")
    banded = materialize(banded, "bands")
    shared = (banded.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"),
                                         F.count("*").alias("size")).where("low < high"))
    rows = _dealt(banded.join(shared.select("band", "size"), "band").distinct(), "band",
                  F.ceil(F.col("size") / block_rows))
    one_each = sets.groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"),
                                           F.first("registers").alias("registers"))
    return (rows.join(one_each, "set_key").select("group", "set_key", "n_shingles", "registers")
            .repartition("group").sortWithinPartitions("group", "set_key")
            .mapInArrow(_group_links(lambda sizes, held: _maybe_alike(sizes, held, limit)),
                        "a long, b long"))


def _verified_links(sets: DataFrame, classes: DataFrame, min_percent: int,
                    block_shingles: int) -> DataFrame:
    """Links ``(a, b)`` between the sets of a class whose likeness reaches the limit."""
    one_each = sets.select("set_key", "n_shingles").distinct()
    sizes = (classes.join(one_each, classes.node == one_each.set_key)
             .groupBy("root").agg(F.sum("n_shingles").alias("size")))
    known = code_bitmap(classes, "node")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(batch.column(0).to_numpy().view(np.uint64), known)))

    payload = sets.select("set_key", "n_shingles", "shingles")
    rows = payload.mapInArrow(members, payload.schema).join(
        classes.join(sizes, "root").withColumnRenamed("node", "set_key"), "set_key")
    return (_dealt(rows, "root", F.ceil(F.col("size") / block_shingles))
            .select("group", "set_key", "n_shingles", "shingles")
            .repartition("group").sortWithinPartitions("group", "set_key")
            .mapInArrow(_group_links(lambda sizes, held: _alike(sizes, held, min_percent)),
                        "a long, b long"))


def _dealt(rows: DataFrame, key: str, blocks) -> DataFrame:
    """``rows`` with a ``group``: the key, or for keys of several blocks every two blocks."""
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    group = F.when(F.col("blocks") == 1, F.col(key)).otherwise(
        F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
    return (rows.withColumn("blocks", blocks.cast("int")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("group", group))


def _group_links(comparison: Callable):
    """Link the rows of each group; groups arrive one after another and may span batches.

    ``comparison(sizes, held)`` returns a function that tells which of some rows are near a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, current = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            left, right = [], []
            for start, end in zip(cuts[:-1], cuts[1:]):
                if group[start] != current:
                    linked(waiting, left, right)
                    waiting, current = [], group[start]
                waiting.append(batch.slice(start, end - start))
            yield from links(left, right)
        left, right = [], []
        linked(waiting, left, right)
        yield from links(left, right)

    def links(left, right):
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)),
                                              pa.array(np.concatenate(right))], ["a", "b"])

    def linked(parts, left, right):
        if sum(p.num_rows for p in parts) < 2:
            return
        keys = np.concatenate([p.column(1).to_numpy() for p in parts])
        once = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        if len(once) < 2:
            return
        sizes = np.concatenate([p.column(2).to_numpy() for p in parts])[once]
        held = [v for p in parts for v in p.column(3)]
        near = comparison(sizes, [held[i].as_buffer() for i in once])
        keys, rest = keys[once], np.arange(len(once))
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                row = reached.pop()
                hit = near(row, rest)
                found = rest[hit]
                if len(found):
                    left.append(np.full(len(found), keys[row]))
                    right.append(keys[found])
                    reached.extend(found)
                    rest = rest[~hit]

    return run


def _maybe_alike(sizes: np.ndarray, held: list, limit: float):
    registers = np.stack([np.frombuffer(h, np.uint16) for h in held])
    likeness = np.concatenate((np.linspace(0, limit, 12, endpoint=False), np.linspace(limit, 1, 6)))

    def chance(x):
        return -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)

    def near(row, rest):
        good = np.minimum(sizes[rest], sizes[row]) >= limit * np.maximum(sizes[rest], sizes[row])
        some = rest[good]
        larger = (registers[row] > registers[some]).sum(axis=1)
        smaller = (registers[row] < registers[some]).sum(axis=1)
        share = (sizes[row] / (sizes[row] + sizes[some]))[:, None]
        up, down = chance(share - (1 - share) * likeness), chance(1 - share - share * likeness)
        equal = registers.shape[1] - larger - smaller
        score = (larger[:, None] * np.log(up) + smaller[:, None] * np.log(down)
                 + equal[:, None] * np.log(np.maximum(1 - up - down, 1e-9)))
        good[good] = score[:, 12:].max(axis=1) >= score[:, :12].max(axis=1) - SURE
        return good

    return near


def _alike(sizes: np.ndarray, held: list, min_percent: int):
    """Exact likeness of whole sets: mark the shingles of one, and count marks in the others."""
    _, places = np.unique(np.concatenate([np.frombuffer(h, np.uint64) for h in held]),
                          return_inverse=True)
    places = places.astype(np.int32)
    ends = np.cumsum(sizes)
    marks = np.zeros(int(places.max()) + 1, bool)
    packed = {"rows": np.arange(len(sizes)), "places": places}

    def near(row, rest):
        if 2 * len(rest) < len(packed["rows"]):
            packed["rows"] = rest
            packed["places"] = np.concatenate([places[ends[i] - sizes[i]:ends[i]] for i in rest])
        own = places[ends[row] - sizes[row]:ends[row]]
        marks[own] = True
        rows = packed["rows"]
        starts = np.cumsum(sizes[rows]) - sizes[rows]
        common = np.add.reduceat(marks[packed["places"]], starts, dtype=np.int64)
        marks[own] = False
        common = common[np.searchsorted(rows, rest)]
        return 100 * common >= min_percent * (sizes[row] + sizes[rest] - common)

    return near
