"""Byte-level byte-pair encoding in numpy matrices, and decoding.

A text is cut into pieces by a split pattern, and each piece is encoded alone. The pieces of a batch
that are new become rows of padded matrices, one matrix for each range of lengths. In each round every
row merges its leftmost pair of least rank and closes the gap, so that matrices lose a column a round;
rows without a pair to merge leave. Pairs are looked up in a hash table of all ways to make a token of
two others. Rounds over a piece of n bytes take n² steps, so pieces over ``LONGEST`` bytes merge the same
pairs in the same order by a heap.
"""

from __future__ import annotations

import base64
import heapq
import re
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import accumulate, batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tillroll.llm.arrow import with_column
from tillroll.llm.bpe import read_vocabulary
from tillroll.llm.token_tree import PRE_TOKENS, segments

LONGEST = 512
CELLS = 1 << 18  # of one matrix
KNOWN_PIECES = 150_000  # remembered between batches
_NONE = np.int32(np.iinfo(np.int32).max)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ids by the tokens' bytes; ids are also the ranks in which pairs merge."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PairTable:
    """A hash table from two neighbouring tokens to the token that they make."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = 1 + max(ranks.values())
        pairs = [(ranks[token[:at]], ranks[token[at:]], rank) for token, rank in ranks.items()
                 for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks]
        left, right, made = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, (2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.made = np.full(1 << self.bits, _NONE, np.int32)
        key = left * self.tokens + right
        slot = self._slot(key)
        while len(key):
            # Of the pairs that want a free slot one gets it; the others try the next slot.
            free = np.flatnonzero(self.keys[slot] == -1)
            taken, first = np.unique(slot[free], return_index=True)
            self.keys[taken], self.made[taken] = key[free[first]], made[free[first]]
            rest = np.ones(len(key), bool)
            rest[free[first]] = False
            key, made, slot = key[rest], made[rest], (slot[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or the largest number. Padding is -1."""
        key = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.tokens + right)
        slot = self._slot(key)
        held = self.keys[slot]
        out = np.where(held == key, self.made[slot], _NONE)
        shape, out = out.shape, out.ravel()
        open_ = np.flatnonzero(((held != key) & (held != -1) & (key >= 0)).ravel())
        key, slot = key.ravel(), slot.ravel()
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            held = self.keys[slot[open_]]
            hit = held == key[open_]
            out[open_[hit]] = self.made[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return out.reshape(shape)


def _ranges(kind: str) -> str:
    """The characters below U+10000 whose category starts with ``kind``, as ranges of a pattern. Patterns with
    later ones are slow."""
    inside = np.array([unicodedata.category(chr(i)).startswith(kind) for i in range(0x10000)])
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in edges.reshape(-1, 2).tolist())


class Splitter:
    """Cuts texts into pieces as tiktoken does with ``PRE_TOKENS``.

    The pattern's classes come from Python's version of Unicode. Characters that tiktoken puts in another
    class are replaced by a sign of that class before the pattern is applied."""

    STAND_INS = "a1!\n"

    def __init__(self):
        letters, digits = _ranges("L"), _ranges("N")
        spaces = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
        kinds = [f"[{letters}]", f"[{digits}]", f"[^{spaces}{letters}{digits}]", f"[{spaces}]"]
        self.own = [re.compile(k) for k in kinds]
        self.pattern = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?{}+| ?{}+| ?{}+|{}+(?![^{}])|{}+".format(*kinds, spaces, kinds[3]))
        starts = [bytes([a, b]) for a in b"a1!" for b in range(0x80, 0x100)]
        ranks = {bytes([i]): i for i in range(256)} | {s: 256 + i for i, s in enumerate(starts)}
        self.probe = tiktoken.Encoding("classes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.seen: set[str] = set(map(chr, range(128)))
        self.other: dict[str, str] = {}

    def _look(self, signs: Iterable[str]) -> None:
        for c in signs:
            # A letter, a digit or another sign merges with its like before it.
            kind = next((k for k, a in enumerate("a1!") if self.probe.encode_ordinary(a + c)[0] > 255), 3)
            if not self.own[kind].match(c):
                self.other[c] = self.STAND_INS[kind]
            self.seen.add(c)

    def split(self, text: str) -> list[str]:
        if text.isascii():
            return self.pattern.findall(text)
        signs = set(text)
        if not signs <= self.seen:
            self._look(signs - self.seen)
        if signs.isdisjoint(self.other):
            return self.pattern.findall(text)
        found = self.pattern.finditer(text.translate(str.maketrans(self.other)))
        return [text[m.start():m.end()] for m in found]


class MatrixEncoder:
    """Encodes texts with the ranks of one vocabulary."""

    def __init__(self, content: bytes):
        self.ranks = read_ranks(content)
        self.pairs = PairTable(self.ranks)
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.cut = Splitter().split
        self.known: dict[str, bytes] = {}

    def _merge_rows(self, rows: list[bytes]) -> list[bytes]:
        """Token ids of each row of at most ``LONGEST`` bytes."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        inside = np.arange(lengths.max()) < lengths[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside] = self.bytes[np.frombuffer(b"".join(rows), np.uint8)]
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        number, out = np.arange(len(rows)), [b""] * len(rows)
        while True:
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            least = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), _NONE)
            live = least != _NONE
            done = ids[~live]
            ends = np.cumsum((done >= 0).sum(1) * 4).tolist()
            whole = done[done >= 0].tobytes()
            for i, a, b in zip(number[~live].tolist(), [0, *ends], ends):
                out[i] = whole[a:b]
            if not live.any():
                return out
            ids, ranks, number, at, least = ids[live], ranks[live], number[live], at[live], least[live]
            every = np.arange(len(ids))
            ids[every, at] = least
            # Close the gaps: everything right of the merged pair moves one column to the left.
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            for beside in (at - 1, at):
                able = np.flatnonzero((beside >= 0) & (beside < ranks.shape[1]))
                place = beside[able]
                ranks[able, place] = self.pairs.find(ids[able, place], ids[able, place + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """As ``_merge_rows`` for one piece of any length."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.find(ids[:-1], ids[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != _NONE)]
        heapq.heapify(heap)
        ids, made = ids.tolist(), dict((i, r) for r, i in heap)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        join = lambda a, b: int(self.pairs.find(np.array([ids[a]]), np.array([ids[b]]))[0])
        while heap:
            rank, i = heapq.heappop(heap)
            if made.get(i) != rank:
                continue  # merged otherwise meanwhile
            gone = after[i]
            ids[i], ids[gone] = rank, -1
            made.pop(gone, None)
            made.pop(i)
            after[i] = after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    made.pop(a, None)
                    if (rank := join(a, b)) != _NONE:
                        made[a] = rank
                        heapq.heappush(heap, (rank, a))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            whole = piece.encode()
            if whole in self.ranks:
                self.known[piece] = np.int32(self.ranks[whole]).tobytes()
            elif len(whole) > LONGEST:
                self.known[piece] = self._merge_long(whole)
            else:
                buckets.setdefault((len(whole) - 1).bit_length(), []).append((piece, whole))
        for bits, rows in buckets.items():
            for part in batched(rows, max(1, CELLS >> bits)):
                self.known.update(zip([p for p, _ in part], self._merge_rows([w for _, w in part])))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        out = [bytearray() for _ in texts]
        # Texts are handled in segments that no piece crosses, so that a very long one takes little memory.
        for block in batched(((i, s) for i, t in enumerate(texts) if t for s in segments(t)), 1500):
            pieces = [self.cut(s) for _, s in block]
            if len(self.known) > KNOWN_PIECES:
                self.known.clear()
            self._learn(set(chain.from_iterable(pieces)) - self.known.keys())
            for (i, _), own in zip(block, pieces):
                out[i] += b"".join(map(self.known.__getitem__, own))
        return out


_encoders: dict[int, MatrixEncoder] = {}


def _encoder(key: int, content: bytes) -> MatrixEncoder:
    """Built once for each worker process."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = MatrixEncoder(content)
    return _encoders[key]


def encode(docs: DataFrame, ranks: bytes | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids of the whole text, without special tokens. NULL and empty texts have
    none; equal texts have equal ids. ``ranks`` is the content of a file of ranks."""
    content = ranks or read_vocabulary("byte_bpe_multi_50k.tiktoken")
    shared, key = docs.sparkSession.sparkContext.broadcast(content), hash(content)
    place = docs.columns.index(text)

    def make(batch: pa.RecordBatch) -> pa.Array:
        encoded = _encoder(key, shared.value).encode(batch.column(place).to_pylist())
        offsets = np.fromiter(accumulate(map(len, encoded), initial=0), np.int64, len(encoded) + 1) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.Array.from_buffers(
            pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(encoded))]))

    return with_column(docs, ids, ArrayType(IntegerType()), make)


def decode(docs: DataFrame, ranks: bytes | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; NULL for NULL. An id outside the vocabulary
    fails the job."""
    tokens = read_ranks(ranks or read_vocabulary("byte_bpe_multi_50k.tiktoken"))
    labels = [b""] * (1 + max(tokens.values()))
    for token, i in tokens.items():
        labels[i] = token
    shared = docs.sparkSession.sparkContext.broadcast(labels)
    place = docs.columns.index(ids)

    def make(batch: pa.RecordBatch) -> pa.Array:
        column = batch.column(place)
        offsets = pc.subtract(column.offsets, column.offsets[0])
        spelled = pa.ListArray.from_arrays(offsets, pa.array(shared.value, pa.binary()).take(column.flatten()))
        joined = pc.binary_join(spelled, pa.scalar(b"", pa.binary()))
        return pc.if_else(column.is_valid(), joined, pa.scalar(None, pa.binary()))

    return with_column(docs, decoded, BinaryType(), make)


def pack(docs: DataFrame, ids: str = "ids", packed: str = "packed") -> DataFrame:
    """Add ``packed``, the ids as little-endian unsigned 32-bit integers, as training shards hold them."""
    place = docs.columns.index(ids)

    def make(batch: pa.RecordBatch) -> pa.Array:
        column = batch.column(place)
        offsets = (column.offsets.to_numpy() - column.offsets[0].as_py()) * 4
        whole = column.flatten().to_numpy().astype("<u4").tobytes()
        return pa.array([whole[a:b] if valid else None for a, b, valid in
                         zip(offsets.tolist(), offsets[1:].tolist(), column.is_valid().to_pylist())], pa.binary())

    return with_column(docs, packed, BinaryType(), make)
