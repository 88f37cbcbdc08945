"""Byte-pair encoding by a token automaton, and decoding by its arc labels.

The automaton's arcs are tokens. It is compiled from one state whose arcs are the single letters, merge by merge.
Merge (u, v) is a small change, its gadget: the state after u loses its arc for v, and wherever an arc for u
exists, one for uv is added, which leads to the state after v. After the last merge each word has exactly
one path, and its arcs are the word's tokens.

States that no merge has told apart are one state, and tokens that start in the same states share a column, so the
finished table of arcs takes one bit for each state and column: some 30 MB for 50,000 tokens. It grows with the vocabulary alone.

A word is read once from left to right. Every prefix of it has exactly one path too, so of the tokens that end at a
letter, exactly one has an arc from the state where the path up to its start ends.

Words repeat and begin alike. So texts are encoded many at a time: each different word is read once, in sorted order, from
the letter where it departs from the word before.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from tillroll.llm.arrow import with_column

END = "</w>"
# Words in Latin and Cyrillic without combining marks: Python and the vocabulary's library treat them alike.
COMMON = "^[!-~\xa1-\u02ff\u0400-\u0481\u048a-\u052f]*$"
# Labels spell bytes as letters: these as in Latin-1, the others from U+0100 on.
PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHERS = {0x100 + k: byte for k, byte in enumerate(sorted({*range(0x100)} - PRINTED))}


class Arcs:
    """The finished table: the state that token t leads to has its row of ``bits`` from ``row[t]`` on, and t has
    the bit ``bit[t]`` of the byte ``byte[t]`` of each row."""

    def __init__(self, tokens: int, merges: list[tuple[int, int, int]]):
        """``merges`` holds (u, v, uv) in order of rank; all other tokens are single letters."""
        made = {uv for _, _, uv in merges}
        if len(made) < len(merges):
            raise ValueError("two merges make the same token")
        after, column = [0] * tokens, [0] * tokens
        ends, starts = [tokens - len(made)], [tokens - len(made)]  # tokens of each state and column
        # Room for a new state and column with each merge; memory that is never written to is never taken.
        table = np.zeros((len(merges) + 1, len(merges) // 8 + 1), np.uint8)
        table[0, 0] = 1
        for u, v, uv in merges:
            after[uv] = after[v]
            ends[after[v]] += 1
            if ends[after[u]] > 1:  # u gets a state of its own, with the same arcs
                ends[after[u]] -= 1
                table[len(ends)] = table[after[u]]
                after[u] = len(ends)
                ends.append(1)
            if starts[column[v]] > 1:  # and v a column
                old, new = column[v], len(starts)
                starts[old] -= 1
                table[:len(ends), new >> 3] |= (table[:len(ends), old >> 3] >> (old & 7) & 1) << (new & 7)
                column[v] = new
                starts.append(1)
            if not table[after[u], column[v] >> 3] >> (column[v] & 7) & 1:
                raise ValueError(f"an earlier merge keeps token {uv} from ever being made")
            table[after[u], column[v] >> 3] &= 255 - (1 << (column[v] & 7))
            column[uv] = column[u]
            starts[column[u]] += 1
        width = len(starts) // 8 + 1
        self.row, self.byte, self.bit = [s * width for s in after], [c >> 3 for c in column], [1 << (c & 7) for c in column]
        self.bits = table[:len(ends), :width].tobytes()

    def allow(self, before: int, token: int) -> int:
        """Not 0 if the state after ``before`` has an arc for ``token``."""
        return self.bits[self.row[before] + self.byte[token]] & self.bit[token]


class Automaton:
    """The merges of a word-level vocabulary file with end-of-word marks."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        self.pieces = regex.compile(split["pattern"]["Regex"] + "| ")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.arcs = Arcs(1 + max(ids.values()), [(ids[u], ids[v], ids[u + v]) for u, v in pairs])
        # The tokens within a word, and those at its end; a special token is a word.
        self.inner, self.final = ({label.removesuffix(END).translate(OTHERS).encode("latin-1"): i
                                   for label, i in ids.items() if label.endswith(END) == last} for last in (False, True))
        self.final |= {label.encode(): i for label, i in self.special.items()}
        # Unicode's letter classes, small letters and composed marks, as the vocabulary's own library has them.
        self.rules = Tokenizer.from_str(json.dumps(spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "pre_tokenizer": split}))

    def paths(self, pieces: Iterable[bytes]) -> pa.ListArray:
        """For each piece the ids of the only path that spells it up to its end. Letters that it shares with the piece
        before are not read again."""
        row, byte, bit, bits = self.arcs.row, self.arcs.byte, self.arcs.bit, self.arcs.bits
        ids, offsets = array("i"), array("i", [0])
        last, starts, before = [0], [0], b""  # the last token of the path to each letter, and its start
        inner, final = self.inner.get, self.final.get
        for piece in pieces:
            if (token := final(piece)) is not None:  # the first state has an arc for every token
                ids.append(token)
                offsets.append(len(ids))
                continue
            same, size, token_of = 0, len(piece), inner
            for a, b in zip(before, piece[:-1]):
                if a != b:
                    break
                same += 1
            del last[same + 1:], starts[same + 1:]
            start = starts[same]
            for end in range(same + 1, size + 1):
                if end == size:
                    token_of = final
                # Only one start is right: most often that of the token before, which grows by a letter, or a near one.
                token = token_of(piece[start:end])
                if token is None or start and not bits[row[last[start]] + byte[token]] & bit[token]:
                    start = end - 1
                    while (token := token_of(piece[start:end])) is None or (
                            start and not bits[row[last[start]] + byte[token]] & bit[token]):
                        if not start:
                            raise ValueError(f"no path spells {piece!r}")
                        start -= 1
                last.append(token)
                starts.append(start)
            before, path = piece[:-1], []
            while size:
                path.append(last[size])
                size = starts[size]
            ids.extend(path[::-1])
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def spell(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word, a run of text without white space."""
        special = pc.is_in(words, pa.array(list(self.special), words.type))
        common = pc.and_not(pc.match_substring_regex(words, COMMON), special)
        rare = pc.invert(common)
        # The pieces of all words, with a space before each word.
        found = self.pieces.findall("".join([" " + w for w in words.filter(common).to_pylist()]).lower())
        for word in words.filter(rare).to_pylist():
            found.append(" ")
            found += [word] if word in self.special else [
                p for p, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(word))]
        pieces = pa.array(found, pa.string()).dictionary_encode()
        order = pc.sort_indices(pieces.dictionary).to_numpy()
        place = np.empty(len(order), "i4")
        place[order] = np.arange(len(order))
        path = self.paths(pieces.dictionary.take(order).cast(pa.binary()).to_pylist())
        codes = pieces.indices.to_numpy()
        first = codes == pc.index(pieces.dictionary, " ").as_py()
        starts = np.append(np.flatnonzero(first) - np.arange(len(words)), len(codes) - len(words))
        spelled = grouped(path.take(pa.array(place[codes[~first]])), pa.array(starts, pa.int32()))
        # Back to the order of the words.
        taken = np.concatenate([pc.indices_nonzero(common), pc.indices_nonzero(rare)])
        return spelled.take(pa.array(np.argsort(taken)))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL has none."""
        texts = texts.fill_null("")
        if pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens become words
            texts = pc.replace_substring_regex(texts, f"({'|'.join(map(re.escape, self.special))})", " \\1 ")
        split = pc.ascii_split_whitespace(texts)
        words = split.values.dictionary_encode()
        return grouped(self.spell(words.dictionary).take(words.indices), split.offsets)

    def encode(self, text: str) -> bytes:
        """The ids (32-bit) of one text."""
        return self.encode_all(pa.array([text])).flatten().to_numpy().tobytes()


def grouped(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Neighbouring lists as one, from each offset to the next."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


@lru_cache(maxsize=1)
def compiled(vocabulary: bytes) -> Automaton:
    """The automaton of a vocabulary file's content. It takes seconds to compile, so tasks are sent the finished one."""
    return Automaton(vocabulary)


def read_vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> bytes:
    """The vocabulary file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def labels(vocabulary: bytes) -> list[str]:
    """The label of each token id."""
    spec = json.loads(vocabulary)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = [""] * (1 + max(ids.values()))
    for label, i in ids.items():
        out[i] = label
    return out


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids of the whole text. NULL text gives no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(compiled(vocabulary))
    place = docs.columns.index(text)
    return with_column(docs, ids, ArrayType(IntegerType(), True), lambda batch: shared.value.encode_all(batch.column(place)))


def decode(docs: DataFrame, vocabulary: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the labels of the arcs that ``ids`` name, joined by spaces. NULL ids give
    NULL; an id outside the vocabulary fails the job."""
    shared = docs.sparkSession.sparkContext.broadcast(labels(vocabulary))
    place = docs.columns.index(ids)

    def make(batch: pa.RecordBatch) -> pa.Array:
        tokens = batch.column(place)
        offsets = pc.subtract(tokens.offsets, tokens.offsets[0])
        spelled = pa.ListArray.from_arrays(offsets, pa.array(shared.value, pa.large_string()).take(tokens.flatten()))
        joined = pc.binary_join(spelled, pa.scalar(" ", pa.large_string()))
        return pc.if_else(tokens.is_valid(), joined, None).cast(pa.string())

    return with_column(docs, decoded, StringType(), make)
