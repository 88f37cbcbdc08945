"""Importance resampling of documents towards a target: documents whose phrases are more frequent in the
target than in the corpus are likelier to be drawn.

Features are all runs of one to three words. A feature's bucket is the CRC-32 of its bytes modulo the number
of buckets. Corpus and target are counted by bucket, and the logarithm of the two rates is a
bucket's gain; the sum of gains over a document's features is its weight. Documents are drawn
without replacement by the highest weight plus Gumbel noise.

Most features consist of few frequent words. The vocabulary therefore has a head, which is broadcast: the CRC
states of frequent words and the buckets of frequent pairs. Features of the tail get their CRC
directly, from states of their words that are put together, since CRCs are linear. Both ways give the same buckets,
so the head changes the speed alone; its size is a parameter and does not grow with the corpus.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import slices
from tillroll.operators.ranking import with_position
from tillroll.session import checkpoint_dir

HEAD_WORDS = 1 << 14
HEAD_PAIRS = 1 << 14
_U = np.uint32


def _in_words() -> np.ndarray:
    """Which bytes of UTF-8 are in words: digits, small letters and all outside ASCII."""
    inside = np.ones(256, bool)
    inside[:128] = [chr(i) in string.digits + string.ascii_lowercase for i in range(128)]
    return inside


_INSIDE = _in_words()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shift(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][crc & _U(255)] ^ table[1][(crc >> _U(8)) & _U(255)]
            ^ table[2][(crc >> _U(16)) & _U(255)] ^ table[3][crc >> _U(24)])


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """What a byte of a CRC state becomes, by its place and value: after 0 to 63 zero bytes, and after
    64, 128, 256... of them."""
    one = np.empty((4, 256), _U)
    # The CRC of a zero byte after each state, without the part of the state that a message starts with.
    one[0] = [zlib.crc32(b"\0", 0xFFFFFFFF ^ v) ^ zlib.crc32(b"\0", 0xFFFFFFFF) for v in range(256)]
    for i in range(1, 4):
        one[i] = np.arange(256, dtype=_U) << _U(8 * (i - 1))
    few = [np.arange(256, dtype=_U)[None] << _U(8) * np.arange(4, dtype=_U)[:, None]]
    while len(few) < 64:
        few.append(_shift(few[-1], one))
    many = [_shift(few[-1], one)]
    while len(many) < 30:
        many.append(_shift(many[-1], many[-1]))
    return np.concatenate(few, 1), many


_FEW, _MANY = _shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings put together, from their CRCs and the second one's length."""
    for k in range(int(length.max(initial=0) >> 6).bit_length()):
        first = np.where(length >> (k + 6) & 1, _shift(first, _MANY[k]), first)
    row = (length & 63) << 8
    return (_FEW[0][row + (first & _U(255))] ^ _FEW[1][row + ((first >> _U(8)) & _U(255))]
            ^ _FEW[2][row + ((first >> _U(16)) & _U(255))] ^ _FEW[3][row + (first >> _U(24))] ^ second)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after the other, and the number of the text that each is in."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], "<i8", len(column) + 1, column.offset * 8)
    data = _LOWER[np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _INSIDE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    limits = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
    letters = data[inside[1:-1]].tobytes()
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(limits.tobytes()), pa.py_buffer(letters)])
    return words, np.searchsorted(offsets, starts, "right") - 1


def _runs(owner: np.ndarray, n: int) -> np.ndarray:
    """Where ``n`` consecutive words of one text start."""
    last = len(owner) - n + 1
    return np.flatnonzero(owner[:max(0, last)] == owner[n - 1:]) if last > 0 else np.empty(0, np.int64)


class Head:
    """CRC states of frequent words, and of frequent pairs of them with their buckets."""

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]], buckets: int):
        self.words, self.buckets = pa.array(words, pa.large_binary()), buckets
        self.crc = self._states(words)
        number = {w: i for i, w in enumerate(words)}
        known = [(number[a] * len(words) + number[b], zlib.crc32(a + b" " + b)) for a, b in pairs if a in number and b in number]
        self.pairs, self.pair_crc = np.array([(-2, 0), *sorted(known)], np.int64).T.copy()
        self.pair_buckets = self.pair_crc % buckets

    @staticmethod
    def _states(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, words), _U, len(words))

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bucket, text) of all features of a column of texts, and the number of words of each text."""
        words, owner = _words(texts)
        coded = words.dictionary_encode()
        index, distinct = coded.indices.to_numpy(), coded.dictionary
        head = pc.index_in(distinct, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        states = np.empty(len(distinct), _U)
        states[head >= 0] = self.crc[head[head >= 0]]
        states[head < 0] = self._states(distinct.filter(pa.array(head < 0)).to_pylist())
        lengths = pc.binary_length(distinct).to_numpy().astype(np.int64)
        spaces = joined_crc(np.full(len(distinct), zlib.crc32(b" "), _U), states, lengths)  # with a space before the word
        crc, spaced, length, head = states[index], spaces[index], lengths[index] + 1, head[index]

        two, three = _runs(owner, 2), _runs(owner, 3)
        first, second = head[two], head[two + 1]
        key = np.where((first < 0) | (second < 0), -1, first * len(self.words) + second)
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        frequent = self.pairs[place] == key
        place, rare = place[frequent], two[~frequent]
        pair, bucket = np.empty(len(owner), _U), np.empty(len(two), np.int64)
        pair[two[frequent]], bucket[frequent] = self.pair_crc[place], self.pair_buckets[place]
        pair[rare] = joined_crc(crc[rare], spaced[rare + 1], length[rare + 1])
        bucket[~frequent] = pair[rare] % _U(self.buckets)
        whole = joined_crc(pair[three], spaced[three + 2], length[three + 2])
        return (np.concatenate([crc % _U(self.buckets), bucket, whole % _U(self.buckets)]).astype(np.int64),
                np.concatenate([owner, owner[two], owner[three]]), np.bincount(owner, minlength=len(texts)))


def _most(counts: np.ndarray, limit: int) -> np.ndarray:
    """Where the ``limit`` highest counts are."""
    return np.argpartition(-counts, limit)[:limit] if len(counts) > limit else np.arange(len(counts))


def _frequent(texts: DataFrame, words: int, pairs: int) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """About the most frequent words, and pairs of neighbours. Each task counts all its texts, but forgets the
    rarest entries whenever it holds eight times as many as asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: tuple[Counter, Counter] = Counter(), Counter()
        for batch in (part for b in batches for part in slices(b)):
            found, owner = _words(batch.column(0))
            coded = found.dictionary_encode()
            index, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
            counts = np.bincount(index, minlength=len(distinct))
            best = _most(counts, words)
            total[0].update(dict(zip(distinct.take(pa.array(best)).to_pylist(), counts[best].tolist())))
            two = _runs(owner, 2)
            keys, counts = pa.array(index[two] * len(distinct) + index[two + 1]).value_counts().flatten()
            keys, counts = keys.to_numpy(), counts.to_numpy()
            best = _most(counts, pairs)
            first, second = [distinct.take(pa.array(k)).to_pylist() for k in np.divmod(keys[best], max(1, len(distinct)))]
            total[1].update({a + b" " + b: n for a, b, n in zip(first, second, counts[best].tolist())})
            for counted, limit in zip(total, (words, pairs)):
                if len(counted) > 8 * limit:
                    kept = counted.most_common(limit)
                    counted.clear()
                    counted.update(dict(kept))
        rows = [(k, *entry) for k, limit in enumerate((words, pairs)) for entry in total[k].most_common(limit)]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.binary(), pa.int64()))],
                                         names=["kind", "entry", "count"])

    counts = texts.mapInArrow(run, "kind int, entry binary, count long").groupBy("kind", "entry").agg(F.sum("count").alias("count"))
    counts = counts.checkpoint()
    head, neighbours = [[bytes(r.entry) for r in counts.filter(F.col("kind") == k).orderBy(F.desc("count"), "entry").limit(limit).collect()]
                        for k, limit in enumerate((words, pairs))]
    return head, [tuple(pair.split(b" ")) for pair in neighbours]


def bucket_counts(texts: DataFrame, head, buckets: int) -> DataFrame:
    """(bucket, count) of the features of all texts; buckets without one are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in (part for b in batches for part in slices(b)):
            total += np.bincount(head.value.features(batch.column(0))[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "count"])

    return texts.mapInArrow(run, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))


def gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """For each bucket floor(1000 ln) of its rate in the target by its rate in the corpus, one added to each count."""
    both = corpus.withColumn("side", F.lit(0)).unionByName(target.withColumn("side", F.lit(1)))
    counts = np.zeros((2, buckets))
    for row in both.collect():  # two rows for each bucket at most
        counts[row["side"], row["bucket"]] = row["count"]
    (s, t), (all_s, all_t) = counts, counts.sum(1)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise of a document, in thousandths: the same in every run with one seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def weigh(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = 10_000,
          head_words: int = HEAD_WORDS, head_pairs: int = HEAD_PAIRS) -> DataFrame:
    """``docs`` without ``text``, with n_words, n_features and weight in place of columns of these names.

    ``target`` is a table with a column of the same name. NULL texts and texts without words have no
    features and weight 0, as has every document if both tables have no words. Equal texts weigh the same."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    context = spark.sparkContext
    head = context.broadcast(Head(*_frequent(docs.select(text), head_words, head_pairs), buckets))
    gain = context.broadcast(gains(bucket_counts(docs.select(text), head, buckets),
                                   bucket_counts(target.select(text), head, buckets), buckets))
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "n_words", "n_features", "weight")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b)):
            bucket, owner, words = head.value.features(batch.column(len(kept)))
            weight = np.zeros(batch.num_rows, np.int64)
            np.add.at(weight, owner, gain.value[bucket])
            added = [words, np.bincount(owner, minlength=batch.num_rows), weight]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, added)],
                                             names=[*kept, "n_words", "n_features", "weight"])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], text)
    schema = rows.drop(text).schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return rows.mapInArrow(run, schema)


def draw(docs: DataFrame, target: DataFrame, percent: int, seed: int, text: str = "text", doc_id: str = "doc_id",
         min_words: int = 20, **settings) -> DataFrame:
    """``weigh`` with score (weight plus noise) and rank: 1, 2, 3... for the ``percent`` % of the documents of
    at least ``min_words`` words that have the highest scores, ties to the smaller id; NULL for others.

    Rows with equal ids get equal noise and are documents of their own."""
    checkpoint_dir(docs.sparkSession)
    scored = weigh(docs.drop("score", "rank"), target, text, **settings).withColumn("score", F.col("weight") + gumbel(F.col(doc_id), seed)).checkpoint()
    able = F.col("n_words") >= min_words
    count = scored.filter(able).count() * percent // 100
    order = [F.desc("score"), F.col(doc_id), F.col("weight"), F.col("n_features")]
    placed = with_position(scored.filter(able), order, name="rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank"))).unionByName(
        scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))
