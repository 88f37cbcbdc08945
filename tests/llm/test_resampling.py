"""Resampling against a plain version that counts every feature in a dictionary."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import resampling

BUCKETS = 500


def features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


@pytest.mark.parametrize("head", [0, 3, 1000])
def test_weights_and_draw(spark, head):
    rng = random.Random(6)
    words = ["The", "of", "Été", "x9", "a-b", "漢字", "y" * 70, "z" * 9000, "in", "?"]
    texts = [None, "", " .,! ", "one", "same same same"] * 2 + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    target = ["the of the of", "Été in the x9", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("Weight", resampling.F.lit("clash"))
    goal = spark.createDataFrame([(t,) for t in target], "text string")

    source, wanted = Counter(), Counter()
    for t in texts:
        source.update(features(t)[1])
    for t in target:
        wanted.update(features(t)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + BUCKETS) / ((source[b] + 1) * (wanted.total() + BUCKETS))))
            for b in range(BUCKETS)]
    expected = {}
    for i, t in enumerate(texts):
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[b] for b in features(t)[1])
        expected[i] = [len(features(t)[1]), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    able = sorted((i for i, t in enumerate(texts) if features(t)[0] >= 20), key=lambda i: (-expected[i][2], i))
    for place, i in enumerate(able[:len(able) * 10 // 100], 1):
        expected[i][3] = place

    drawn = resampling.draw(docs, goal, percent=10, seed=7, buckets=BUCKETS, head_words=head, head_pairs=head)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in drawn.collect()} == expected


def test_joined_crc():
    rng = random.Random(8)
    pairs = [(rng.randbytes(rng.randint(0, 20)), rng.randbytes(n)) for n in (0, 1, 63, 64, 65, 5000, 70001)]
    state = lambda side: np.array([zlib.crc32(p[side]) for p in pairs], np.uint32)
    joined = resampling.joined_crc(state(0), state(1), np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw(none, none, percent=5, seed=1).count() == 0
