"""Language identification by cross-parsing entropy.

For every language a suffix automaton accepts all substrings of a sample of its text. A document
is cut into phrases, each the longest substring that the automaton still accepts. The fewer
phrases, the closer the language; a phrase costs the logarithm of the sample's length, as it
names a place there, which makes samples of different lengths comparable.

Texts are read as UTF-8 bytes with capitals A-Z folded and everything but letters as one
space class, in blocks side by side; a phrase ends with its block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillroll.llm.arrow import with_column

BLOCK = 256
LANES = 8192
UNKNOWN = "und"
DEAD, ROOT = 0, 1
PAD, GAP = 0, 1


def fold(data: np.ndarray) -> np.ndarray:
    """Bytes with capitals A-Z as small letters and other ASCII characters as ``GAP``."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = GAP
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table[data]


class SuffixAutomaton:
    """A table of transitions over all substrings of ``sample`` (folded bytes)."""

    def __init__(self, sample: np.ndarray):
        moves, link, length, last = [{}, {}], [0, 0], [0, 0], ROOT
        for c in sample.tolist():
            new = len(moves)
            moves.append({})
            link.append(ROOT)
            length.append(length[last] + 1)
            p = last
            while p and c not in moves[p]:
                moves[p][c] = new
                p = link[p]
            if p:
                q = moves[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(moves)
                    moves.append(dict(moves[q]))
                    link.append(link[q])
                    length.append(length[p] + 1)
                    link[q] = link[new] = copy
                    while p and moves[p].get(c) == q:
                        moves[p][c] = copy
                        p = link[p]
            last = new
        seen = sorted(set(sample.tolist()))
        self.width = len(seen) + 2  # padding, bytes of the sample, any other byte
        self.classes = np.full(256, self.width - 1, np.uint8)
        self.classes[seen] = np.arange(1, len(seen) + 1)
        self.classes[PAD] = 0
        table = np.zeros((len(moves), self.width), np.int32)
        for state, to in enumerate(moves):
            for c, target in to.items():
                table[state, self.classes[c]] = target
        table[:, 0] = np.arange(len(moves))  # padding changes nothing
        self.table = table
        self.restart = np.where(table[ROOT] > 0, table[ROOT], ROOT).astype(np.int32)
        self.price = float(np.log2(len(sample) + 1))

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Number of phrases in every column of ``blocks`` (folded bytes, one step a row)."""
        table, width = self.table.ravel(), self.width
        state = np.full(blocks.shape[1], ROOT, np.int32)
        count = np.zeros(blocks.shape[1], np.int32)
        for row in self.classes[blocks]:
            state = table[state * width + row]
            failed = state == DEAD
            count += failed
            np.copyto(state, self.restart[row], where=failed)
        return count + (blocks[0] != PAD)


def sample_texts(docs: DataFrame, text: str, language: str, key: str, texts: int = 60,
                 characters: int = 400) -> dict[str, np.ndarray]:
    """For each language, folded text of at most ``texts`` rows (by hash of ``key``), at most
    ``characters`` from the middle of each: the bounded sample that the automata are built from."""
    picked = (docs.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
              .select(F.col(key).alias("_k"), F.col(language).alias("_l"))
              .withColumn("_n", F.row_number().over(Window.partitionBy("_l").orderBy(F.xxhash64("_k"), "_k")))
              .filter(F.col("_n") <= texts))
    keys = [row[0] for row in picked.select("_k").distinct().collect()]  # ``texts`` for each language
    middle = F.greatest(F.lit(1), F.floor((F.char_length(text) - characters) / 2)).cast("int")
    rows = docs.filter(F.col(key).isin(keys) & F.col(language).isNotNull()).select(
        language, F.substring(text, middle, F.lit(characters)).alias("t")).orderBy(language, "t").collect()
    out: dict[str, list[str]] = {}
    for name, part in rows:
        out.setdefault(name, []).append(part or "")
    return {name: fold(np.frombuffer(" ".join(parts).encode(), np.uint8)) for name, parts in sorted(out.items())}


def _blocks(data: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Folded texts in blocks of ``BLOCK`` bytes, and each block's text."""
    offsets = np.frombuffer(data.buffers()[1], "<i8", len(data) + 1, data.offset * 8)
    whole = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    number = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(data)), number)
    out = np.zeros((int(number.sum()), BLOCK), np.uint8)
    first = np.concatenate([[0], np.cumsum(number)])
    for k in np.flatnonzero(lengths):
        out[first[k]:first[k + 1]].reshape(-1)[:lengths[k]] = fold(whole[offsets[k]:offsets[k + 1]])
    return out, owner


def identify(docs: DataFrame, samples: dict[str, np.ndarray], text: str = "text",
             prediction: str = "language") -> DataFrame:
    """Add ``prediction``: the language whose phrases cost least, and as score the share by which
    they cost less than the runner-up's. Texts that are NULL or without a letter, and all texts
    when nothing was learned, are ``und`` with score 0. Ties go to the smaller name."""
    names = sorted(name for name, sample in samples.items() if len(sample))
    model = docs.sparkSession.sparkContext.broadcast([SuffixAutomaton(samples[name]) for name in names])
    place = docs.columns.index(text)
    kind = StructType([StructField("name", StringType()), StructField("score", DoubleType())])

    def make(batch: pa.RecordBatch) -> pa.Array:
        column = batch.column(place).cast(pa.large_string()).fill_null("")
        costs = np.zeros((len(names), len(column)))
        for first in range(0, len(column), 500):  # bounds the memory for blocks
            part = column.slice(first, 500)
            blocks, owner = _blocks(part)
            for at in range(0, len(blocks), LANES):
                lanes = np.ascontiguousarray(blocks[at:at + LANES].T)
                for k, automaton in enumerate(model.value):
                    found = np.bincount(owner[at:at + LANES], automaton.phrases(lanes), len(part))
                    costs[k, first:first + len(part)] += found * automaton.price
        ranked = np.sort(costs, 0)
        second = ranked[1] if len(names) > 1 else np.inf
        score = np.clip(1 - ranked[0] / np.maximum(second, 1e-9), 0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(names).take(pa.array(costs.argmin(0))), pa.array(score)], names=["name", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"))
    if not names:
        return docs.withColumn(prediction, nothing)
    return with_column(docs, prediction, kind, make).withColumn(
        prediction, F.when(has_letter(F.col(text)), F.col(prediction)).otherwise(nothing))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))
