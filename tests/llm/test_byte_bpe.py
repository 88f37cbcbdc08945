"""Byte-level tokens against the library that defines them."""

from __future__ import annotations

import random

import pytest
import tiktoken

from tillroll.llm import byte_bpe
from tillroll.llm.bpe import read_vocabulary

PARTS = ["a", "th", "e", " ", "  ", "\n", "'s", "1", "é", "\x1c", "\x85", "　", "₏", "՘", "़", "漢", "한", "𐐀", "🏽", "!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    signs = [chr(i) for i in range(0x3000) if i % 3 == 0]
    odd = [None, "", " ", "a" * 3000, "".join(rng.choices("ab", k=1500)), " " * 700 + "x", "word " * 2000]
    return odd + ["".join(rng.choices(PARTS, k=30)) for _ in range(300)] + [f"a{c}b {c}1{c}" for c in signs]


def test_ids_equal_the_library(spark, texts):
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, IDS string")
    rows = byte_bpe.pack(byte_bpe.decode(byte_bpe.encode(docs))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.ids == ids and bytes(row.decoded) == (texts[row.doc_id] or "").encode()
        assert bytes(row.packed) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_known_pieces_are_forgotten(monkeypatch, texts):
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 5)
    encoder = byte_bpe.MatrixEncoder(read_vocabulary("byte_bpe_multi_50k.tiktoken"))
    once = encoder.encode(texts)
    assert once == [encoder.encode([t])[0] for t in texts]


def test_no_rows(spark):
    none = spark.createDataFrame([], "text string")
    assert byte_bpe.pack(byte_bpe.decode(byte_bpe.encode(none))).count() == 0
