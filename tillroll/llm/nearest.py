"""Exact top-k inner products by the threshold algorithm.

Vectors are dealt into blocks. Each block keeps one sorted list of its components for each dimension.
A query reads all lists from the end that its own component favours, scores each vector that it meets
for the first time, and stops when the sum of the best products still to come in each list cannot
reach its k-th score. The blocks' results are merged into the exact answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir, default_partitions

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
FIRST_DEPTH = 16


class SortedLists:
    """Vectors (rows of integers) with ids and row numbers, and the order of each dimension's components."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray):
        by_id = np.lexsort((rows, ids))
        self.ids, self.rows, self.vectors = ids[by_id], rows[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, 0)

    def top(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int, int]]:
        """The ``k`` best (id, row, score) without row ``own``, ties to smaller ids."""
        n = len(self.ids)
        rising, falling = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = np.zeros(n, bool)
        best_rows = np.empty(0, np.int64)
        best = np.empty(0, np.int64)
        depth, read = min(FIRST_DEPTH, n), 0
        while True:
            met = np.zeros(n, bool)
            met[self.order[n - depth:n - read, rising].ravel()] = True
            met[self.order[read:depth, falling].ravel()] = True
            if depth == n:
                met[:] = True  # also those that only zero components of the query would list
            fresh = np.flatnonzero(met & ~seen)
            seen[fresh] = True
            fresh = fresh[self.rows[fresh] != own]
            rows = np.concatenate([best_rows, fresh])
            scores = np.concatenate([best, self.vectors[fresh] @ query])
            keep = np.lexsort((rows, -scores))[:k]  # rows are in order of ids
            best_rows, best = rows[keep], scores[keep]
            if depth == n:
                break
            bound = self.sorted[n - depth - 1, rising] @ query[rising] + self.sorted[depth, falling] @ query[falling]
            if len(best) == k and best[-1] > bound:
                break
            read, depth = depth, min(n, 2 * depth)
        return list(zip(self.ids[best_rows].tolist(), self.rows[best_rows].tolist(), best.tolist()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, short ones filled with 0."""
    offsets = column.offsets.to_numpy() - column.offsets[0].as_py()
    lengths = np.diff(offsets)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def search(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
           vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of each row for which
    ``is_query`` holds with all other rows, on components ``floor(scale * x)``.

    Ties go to the smaller id. Vectors that are NULL or hold a NULL or non-finite component take no part;
    a shorter vector counts as filled up with zeros. Rows that are equal in id and vector are one query, and
    find each other.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    whole = F.transform(F.col(vector), lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    ready = vectors.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("vec_id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    asked = ready.filter("q").groupBy("vec_id", "v").agg(F.min("row").alias("row")).withColumn("q", F.lit(True))
    n, queries = ready.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks = max(default_partitions(spark), -(-n // BLOCK_ROWS))
    parts = max(1, -(-queries // QUERY_ROWS))
    spread = lambda number: F.pmod(F.xxhash64("row"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    # Each block of vectors meets each part of the queries once.
    dealt = ready.select("vec_id", "row", "v", F.lit(False).alias("q"), spread(blocks).alias("block"), every(parts).alias("part")).unionByName(
        asked.select("vec_id", "row", "v", "q", spread(parts).alias("part"), every(blocks).alias("block")))

    def best(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        width = max(1, int(np.max(group["v"].combine_chunks().value_lengths().to_numpy(), initial=0)))
        asks = group["q"].to_numpy()
        ids, rows, data = group["vec_id"].to_numpy(), group["row"].to_numpy(), _matrix(group["v"].combine_chunks(), width)
        found = []
        if not asks.all():
            lists = SortedLists(ids[~asks], rows[~asks], data[~asks])
            for name, own, query in zip(ids[asks].tolist(), rows[asks].tolist(), data[asks]):
                found += [(name, own, *best) for best in lists.top(query, own, k)]
        columns = list(zip(*found)) or [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "own", "vec_id", "row", "score"])

    merged = dealt.groupBy("block", "part").applyInArrow(best, "query_id long, own long, vec_id long, row long, score long")
    place = F.row_number().over(Window.partitionBy("own").orderBy(F.desc("score"), "vec_id", "row"))
    return merged.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
