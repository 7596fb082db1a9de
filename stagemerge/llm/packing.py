"""Training sequences packed under several limits at once.

Each sequence has room for so many tokens, so many segments and so many
loss-bearing tokens.  What is left of an example after its full-length windows
is an item with a demand in each of the three.  The next item for a sequence is
the one whose demand points most in the direction of the room left, by dot
product, which keeps one limit from filling up while the others lie idle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

CACHED_RUNS = 400_000
POOL_ROWS = 2000
POOL_BYTES = 8_000_000


@dataclass
class Piece:
    """A stretch ``[start, end)`` of a tokenised example; tokens before ``loss_from`` bear no loss."""

    example: object
    tokens: np.ndarray
    loss_from: int
    start: int
    end: int

    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.loss_from))

    def fitting(self, room: np.ndarray) -> int:
        """How many of its first tokens fit."""
        free = max(0, self.loss_from - self.start)
        return int(min(self.end - self.start, room[0], free + room[2])) if room[1] else 0

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        middle = self.start + length
        return replace(self, end=middle), replace(self, start=middle)


def pack(examples: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         prompt_col: str | None = None, end_id: int = 1, length: int = 2048,
         max_segments: int = 512, max_loss_tokens: int | None = None) -> DataFrame:
    """Tokenise and pack every row of ``examples``; one row per piece.

    An example is its prompt, which bears no loss, then its text and ``end_id``,
    which do.  Null texts and prompts count as empty, so such a row is one token.
    Repeated rows and null ids are packed like any other row.

    Returns ``id``, ``start`` (the example's tokens before this piece),
    ``token_bytes`` (little-endian unsigned 32-bit ids), ``loss_tokens``,
    ``example_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Examples may be cut anywhere, and are cut only to fill a sequence.  The last
    tokens of each task form sequences whose lengths are powers of two, which
    training batched by length takes without padding.  Tasks pack their own
    rows, so nothing is shuffled and no task grows with the table.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    limits = np.array([length, max_segments, max_loss_tokens or length])
    chosen = examples.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                             (F.col(prompt_col) if prompt_col else F.lit("")).alias("prompt"))
    id_arrow = to_arrow_type(chosen.schema["id"].dataType)
    id_type = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(
        packing_task(vocabulary, limits, end_id, id_arrow),
        f"id {id_type}, start long, token_bytes binary, loss_tokens long, example_tokens long, "
        "sequence_id long, offset long")


def packing_task(vocabulary: str, limits: np.ndarray, end_id: int, id_arrow: pa.DataType):
    """The work of one task.  It builds its own encoder, so nothing outlives the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(Tokenizer.from_str(vocabulary))
        number = TaskContext.get().partitionId() << 36
        packer, end = Packer(limits), np.array([end_id], "<u4")
        for part in (p for batch in batches for p in pools(batch)):
            made = []
            for example, prompt, text in zip(part.column(0).to_pylist(), encode(part.column(2)),
                                             encode(part.column(1))):
                tokens = np.concatenate((prompt, text, end))
                made.append(Piece(example, tokens, len(prompt), 0, len(tokens)))
            sequences = packer.add(made)
            yield _rows(sequences, number, id_arrow)
            number += len(sequences)
        yield _rows(packer.finish(), number, id_arrow)

    return run


class TextEncoder:
    """Token ids of texts, encoding each different run of characters once.

    Holds for tokenizers that drop white space and case, never merge across white space and give
    their model runs of letters as they are.  A word of ASCII and Latin-1 letters is put together
    from the runs of letters, single digits and runs of signs that such a tokenizer splits it into; any
    other word is one run.  The runs of a whole pool are found at once, and their ids are kept from pool to pool."""

    GAP, LETTER, DIGIT, SIGN, OTHER = range(5)
    CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.runs: dict[str, bytes] = {}
        self.marks = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.letter_marks = any(mark.isalpha() for mark in self.marks)
        self.kinds = np.full(256, self.OTHER, np.uint8)
        self.kinds[[ord(" "), ord("\n")]] = self.GAP
        self.kinds[ord("!"):ord("~") + 1] = [
            self.LETTER if c.isalpha() else self.DIGIT if c.isdigit() else self.SIGN
            for c in map(chr, range(ord("!"), ord("~") + 1))]

        # In UTF-8 the letters from À to ÿ are 0xC3 and a byte that case changes as in ASCII, but for ß.
        self.lower = np.arange(256, dtype=np.uint8)
        for start, end in ((ord("A"), ord("Z")), (0x80, 0x9E)):
            self.lower[start:end + 1] += 0x20

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        # A gap after each text keeps runs within it.
        lines = [(text or "").encode() + b"\n" for text in texts.to_pylist()]
        starts, runs = self._split(b"".join(lines))
        coded = runs.dictionary_encode()
        ids = pa.array(self._ids(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1] // 4
        flat = np.frombuffer(ids.buffers()[2] or b"", "<u4", ends[-1])
        cuts = ends[np.searchsorted(starts, np.cumsum([0, *map(len, lines)]))].tolist()
        return [flat[start:end] for start, end in zip(cuts, cuts[1:])]

    def _split(self, data: bytes) -> tuple[np.ndarray, pa.Array]:
        """Where the runs in ``data`` start; and the runs, with a null for each gap."""
        letters = np.frombuffer(data, np.uint8)
        kind = self.kinds[letters]
        leads = np.flatnonzero(letters == 0xC3)
        leads = leads[~np.isin(letters[leads + 1], (0x97, 0xB7))]  # × and ÷ are signs
        kind[leads] = kind[leads + 1] = self.LETTER
        for mark in self.marks:
            if mark in data:
                for found in re.finditer(re.escape(mark), data):
                    kind[found.start():found.end()] = self.OTHER
        other = kind == self.OTHER
        if other.any():
            word = np.cumsum(kind == self.GAP, dtype=np.int32)
            whole = np.zeros(len(data) + 1, bool)
            whole[word[other]] = True
            kind[whole[word] & (kind != self.GAP)] = self.OTHER
        lower = np.where(kind == self.LETTER, self.lower[letters], letters)
        first = kind == self.DIGIT
        first[:1] = True
        first[1:] |= kind[1:] != kind[:-1]
        for found in self.CONTRACTION.finditer(lower.tobytes()):
            if first[found.start()] and kind[found.start()] == self.SIGN:
                first[found.start() + 1], first[found.end()] = False, True
        starts = np.flatnonzero(first)
        runs = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(lower),
            pa.py_buffer(np.packbits(kind[starts] != self.GAP, bitorder="little")))
        return starts, runs

    def _ids(self, runs: list[str]) -> list[bytes]:
        if len(self.runs) > CACHED_RUNS:
            self.runs.clear()
        tokenize, others = self.tokenizer.model.tokenize, []
        for run in runs:
            if run not in self.runs:
                if run.isascii() and run.isalpha() and not self.letter_marks:
                    ids = [token.id for token in tokenize(run)]
                    self.runs[run] = pack_numbers(f"<{len(ids)}I", *ids)
                else:
                    others.append(run)
        self.runs.update(zip(others, self._encode(others)))
        return [self.runs[run] for run in runs]

    def _encode(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        made = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(made.ids, "<u4").tobytes()
        sizes = np.bincount(np.array(made.word_ids, int), minlength=len(words))
        ends = (np.cumsum(sizes) * 4).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


def pools(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a bounded number of rows and, unless one row exceeds it, of bytes."""
    sizes = [sum(filter(None, s)) for s in zip(*(pc.binary_length(c).to_pylist()
                                                 for c in batch.columns[1:]))]
    first = held = 0
    for row, size in enumerate(sizes):
        if row > first and (row - first == POOL_ROWS or held + size > POOL_BYTES):
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    yield batch.slice(first)


class Packer:
    def __init__(self, limits: np.ndarray):
        self.limits = limits
        self.open: list[Piece] = []

    def add(self, pieces: list[Piece]) -> list[list[Piece]]:
        """Full sequences from ``pieces`` and what was open; the last one stays open."""
        done, items = [], []
        for piece in pieces:
            while piece.end - piece.start >= self.limits[0]:
                window, piece = piece.split(piece.fitting(self.limits))
                done.append([window])
            if piece.end > piece.start:
                items.append(piece)
        items, self.open = self.open + items, []
        demands = np.array([i.demand() for i in items], dtype=float).reshape(-1, 3)
        shares = demands / self.limits
        waiting = np.ones(len(items), dtype=bool)
        room = self.limits.copy()
        while waiting.any():
            fits = waiting.copy()
            for demand, free in zip(demands.T, room):
                fits &= demand <= free
            fitting = fits.any()
            if fitting:
                match = shares @ (room / self.limits)
                chosen = int(np.argmax(np.where(fits, match, -1)))
                waiting[chosen] = False
                self.open.append(items[chosen])
                room = room - items[chosen].demand()
            else:
                chosen = int(np.argmax(np.where(waiting, demands[:, 0], -1)))
                size = items[chosen].fitting(room)
                if size:
                    piece, items[chosen] = items[chosen].split(size)
                    demands[chosen] = items[chosen].demand()
                    shares[chosen] = demands[chosen] / self.limits
                    self.open.append(piece)
            if not room[0] or not fitting:
                done.append(self.open)
                self.open, room = [], self.limits.copy()
        return done

    def finish(self) -> list[list[Piece]]:
        """What is open, cut into sequences whose lengths are powers of two."""
        done, left = [], sum(p.end - p.start for p in self.open)
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            sequence = []
            while size:
                piece = self.open.pop(0)
                if piece.end - piece.start > size:
                    piece, rest = piece.split(size)
                    self.open.insert(0, rest)
                size -= piece.end - piece.start
                sequence.append(piece)
            done.append(sequence)
        return done


def _rows(sequences: list[list[Piece]], number: int, id_type: pa.DataType) -> pa.RecordBatch:
    flat = [(p, number + n) for n, s in enumerate(sequences) for p in s]
    offsets = [o for s in sequences
               for o in np.cumsum([0] + [p.end - p.start for p in s])[:-1].tolist()]
    longs = [[p.demand()[2] for p, _ in flat], [len(p.tokens) for p, _ in flat],
             [n for _, n in flat], offsets]
    return pa.RecordBatch.from_arrays(
        [pa.array([p.example for p, _ in flat], id_type),
         pa.array([p.start for p, _ in flat], pa.int64()),
         pa.array([p.tokens[p.start:p.end].tobytes() for p, _ in flat], pa.binary()),
         *(pa.array(x, pa.int64()) for x in longs)],
        ["id", "start", "token_bytes", "loss_tokens", "example_tokens", "sequence_id", "offset"])
