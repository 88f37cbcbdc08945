"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments where white space follows a word: no pre-token crosses such a place, and what
is left of it has no influence on the right, so the segments' token counts add up to the
text's. The counts are leaves of a tree of sums. An edit encodes only the segments that it
touches, with a neighbour where the edit removed the white space or the word that made the cut safe,
and corrects the sums above them.

Between jobs a tree is a column of its leaves: characters and tokens of every segment.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tillroll.llm.arrow import with_column
from tillroll.llm.bpe import read_vocabulary

SEGMENT = 1000
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The white space that this pattern and Python agree on.
_CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \n\t])")

TREE = ArrayType(StructType([StructField("characters", IntegerType()), StructField("tokens", IntegerType())]))
EDITS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                              StructField("replacement", StringType())]))
_ARROW_TREE = pa.list_(pa.struct([("characters", pa.int32()), ("tokens", pa.int32())]))

_encoders: dict[int, Callable[[str], int]] = {}


def counter(key: int, ranks: bytes) -> Callable[[str], int]:
    """Counts the tokens of a text by a file of byte-pair ranks; read once for each worker process."""
    if key not in _encoders:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=table, special_tokens={})
        _encoders[key] = lambda text: len(encoding.encode_ordinary(text))
    return _encoders[key]


def segments(text: str) -> list[str]:
    """``text`` in pieces of about ``SEGMENT`` characters that end where a cut is safe."""
    out, start = [], 0
    while len(text) - start > SEGMENT and (cut := _CUT.search(text, start + SEGMENT)):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """Sums of characters and tokens over the segments of one text."""

    def __init__(self, leaves: Sequence[tuple[str, int]], count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        self.texts = [text for text, _ in leaves]
        self.base = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.base)
        self.sums[self.base:self.base + len(leaves)] = [(len(text), tokens) for text, tokens in leaves]
        for node in range(self.base - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node:2 * node + 2]
        self.sums[node] = a + c, b + d

    def _set(self, leaf: int, text: str) -> None:
        self.texts[leaf] = text
        tokens = self.count(text) if text else 0
        self.encoded += len(text)
        node = self.base + leaf
        self.sums[node] = len(text), tokens
        while node := node // 2:
            self._add_up(node)

    def _find(self, offset: int) -> tuple[int, int]:
        """The segment that holds ``offset``, and where in it."""
        node = 1
        while node < self.base:
            left = self.sums[2 * node][0]
            node = 2 * node
            if offset >= left and self.sums[node + 1][0]:
                offset -= left
                node += 1
        return node - self.base, offset

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end`` (exclusive)."""
        first, at = self._find(start)
        last, to = self._find(max(start, end))
        text = self.texts[first][:at] + replacement + self.texts[last][to:]
        low, high = first, last
        while low and not re.match("[ \n\t]", text):  # the segment before must end where this one starts
            low -= 1
            text = self.texts[low] + text
        while high + 1 < len(self.texts) and not (text and re.search(r"[^\s\x1c-\x1f\x85]\Z", text)
                                                  and re.match("[ \n\t]", self.texts[high + 1])):
            high += 1
            text += self.texts[high]
        for leaf in range(low + 1, high + 1):
            self._set(leaf, "")
        self._set(low, text)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaves(self) -> list[dict]:
        return [dict(characters=a, tokens=b) for a, b in self.sums[self.base:self.base + len(self.texts)] if a]


def _shared(docs: DataFrame, ranks: bytes | None):
    content = ranks or read_vocabulary("byte_bpe_50k.tiktoken")
    return docs.sparkSession.sparkContext.broadcast(content), hash(content)


def with_tree(docs: DataFrame, text: str = "text", tree: str = "tree", ranks: bytes | None = None) -> DataFrame:
    """Add ``tree``, the counts of the segments of ``text``; empty for NULL and empty text."""
    content, key = _shared(docs, ranks)
    place = docs.columns.index(text)

    def make(batch: pa.RecordBatch) -> pa.Array:
        count = counter(key, content.value)
        return pa.array([[dict(characters=len(s), tokens=count(s)) for s in segments(t)] if t else []
                         for t in batch.column(place).to_pylist()], _ARROW_TREE)

    return with_column(docs, tree, TREE, make)


def apply_edits(docs: DataFrame, text: str = "text", tree: str = "tree", edits: str = "edits",
                ranks: bytes | None = None) -> DataFrame:
    """``docs`` with ``text`` and ``tree`` after ``edits``, and ``encoded``, the characters encoded for it.

    Edits name offsets of the old text, must not overlap, and are cut to its length; NULL edits and
    edits with a NULL field are passed over. NULL text counts as empty and stays NULL if nothing is added."""
    content, key = _shared(docs, ranks)
    places = [docs.columns.index(c) for c in (text, tree, edits)]
    result = StructType([StructField("text", StringType()), StructField("tree", TREE), StructField("encoded", LongType())])

    def edited(old: str | None, leaves: list[dict] | None, changes: list[dict] | None) -> dict:
        whole, at, pieces = old or "", 0, []
        for leaf in leaves or []:
            pieces.append((whole[at:at + leaf["characters"]], leaf["tokens"]))
            at += leaf["characters"]
        state = TokenTree(pieces or [("", 0)], counter(key, content.value))
        usable = [c for c in changes or [] if c and None not in c.values()]
        for change in sorted(usable, key=lambda c: (c["start"], c["end"]), reverse=True):
            start = min(max(0, change["start"]), len(whole))
            state.edit(start, min(max(start, change["end"]), len(whole)), change["replacement"])
        new = "".join(state.texts)
        return dict(text=new if new or old is not None else None, tree=state.leaves(), encoded=state.encoded)

    def make(batch: pa.RecordBatch) -> pa.Array:
        rows = zip(*[batch.column(p).to_pylist() for p in places])
        return pa.array([edited(*row) for row in rows], pa.struct([
            ("text", pa.string()), ("tree", _ARROW_TREE), ("encoded", pa.int64())]))

    changed = with_column(docs, "_edited", result, make)
    return changed.withColumns({text: changed["_edited.text"], tree: changed["_edited.tree"],
                                "encoded": changed["_edited.encoded"]}).drop("_edited")
