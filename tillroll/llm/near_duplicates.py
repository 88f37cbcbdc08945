"""Exact similarity join of texts on word shingles, and the groups that its links form.

Two texts are linked when their shingle sets share at least ``percent`` % of their union. The work
shrinks in steps, none of which loses a link:

1. Texts with equal sets become one set.
2. Shingles are dealt by hash, and only those in two or more sets go on. As a link needs most of
   a set to be shared, nearly all unrelated texts end here.
3. The sets left are ordered by frequency of their shingles, sorted, and cut into blocks. In
   each block a prefix tree finds all links (see ``prefix_tree``).
4. Across blocks, a set is sent only to blocks that hold one of its rarest shingles (one of which
   any linked set must have) in another group. First only one set of each group goes, and only to
   the first block with the shingle, which joins the parts of large groups; then all that are
   still apart go.

Links inside a group are not listed: once a set has a link into a group, further ones are skipped.
Shingles and sets are compared by hash, 48 and 64 bits long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import slices
from tillroll.llm.prefix_tree import PrefixTree
from tillroll.llm.shingles import TOKEN_BITS, set_digests, shingle_sets
from tillroll.session import checkpoint_dir, default_partitions

BLOCK_SETS = 500
_TEXTS = {"rows": 10_000, "size": 4 << 20}  # handled at once


def _summaries(docs: DataFrame, text: str, doc_id: str, words: int) -> DataFrame:
    """(doc_id, copy, n, set): a hash of the text, number of shingles and the set's digest, NULL if the set is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, **_TEXTS)):
            sizes, digests = set_digests(*shingle_sets(batch.column(2), words), batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()),
                                              pa.array(digests, mask=sizes == 0)], names=["doc_id", "copy", "n", "set"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("copy"), text).mapInArrow(
        run, "doc_id long, copy long, n long, set long")


def _shared_shingles(docs: DataFrame, text: str, words: int, parts: int) -> DataFrame:
    """(set, sequence): for each set its shingles that are in at least two different sets, most frequent first.

    Shingles travel as byte strings: to the part of the hash range in which they are counted, and back to one place
    for each set. So there are no rows for a set's shingles, nor for its parts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, **_TEXTS)):
            tokens, owners = shingle_sets(batch.column(0), words)
            sizes, digests = set_digests(tokens, owners, batch.num_rows)
            distinct = np.zeros(batch.num_rows, bool)
            distinct[np.unique(digests, return_index=True)[1]] = True
            keep = (distinct & (sizes > 0))[owners]
            tokens, owners = tokens[keep], owners[keep]
            order = np.argsort(tokens, kind="stable")
            tokens, owners = tokens[order], owners[order]
            cuts = np.searchsorted(tokens, [(p << TOKEN_BITS) // parts for p in range(parts + 1)])
            rows = []
            for p in np.flatnonzero(np.diff(cuts)):
                here = slice(cuts[p], cuts[p + 1])
                sets, local = np.unique(owners[here], return_inverse=True)
                # Equal bytes of neighbours lie together, which the shuffle's compression uses.
                planes = tokens[here].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()
                rows.append((int(p), planes, local.astype("<u2" if len(sets) <= 1 << 16 else "<u4").tobytes(), digests[sets].tobytes()))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                names=["part", "shingles", "owners", "sets"])

    def count(group: pa.Table) -> pa.Table:
        tokens, sets = [], []
        for planes, owners, digests in zip(*[group[c].to_pylist() for c in ("shingles", "owners", "sets")]):
            wide = np.zeros((len(planes) // 6, 8), np.uint8)
            wide[:, :6] = np.frombuffer(planes, np.uint8).reshape(6, -1).T
            tokens.append(wide.view("<u8").ravel())
            sets.append(np.frombuffer(digests, "<i8")[np.frombuffer(owners, f"<u{len(owners) // len(wide)}")])
        token, owner = np.concatenate(tokens), np.concatenate(sets)
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        again = np.r_[False, token[1:] == token[:-1]]
        several = again | np.r_[again[1:], False]
        token, owner = token[several], owner[several]
        order = np.lexsort((owner, token))
        token, owner = token[order], owner[order]
        fresh = np.r_[True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])][:len(token)]
        token, owner = token[fresh], owner[fresh]
        _, place, frequency = np.unique(token, return_inverse=True, return_counts=True)
        frequency = frequency[place]
        keep = np.flatnonzero(frequency > 1)
        home = owner[keep] % parts
        keep = keep[np.argsort(home, kind="stable")]
        cuts = np.searchsorted(np.sort(home), np.arange(parts + 1))
        rows = [(int(h), *[x[keep[cuts[h]:cuts[h + 1]]].tobytes() for x in (owner, token.astype(np.int64), frequency)])
                for h in np.flatnonzero(np.diff(cuts))]
        columns = zip(*rows) if rows else ((),) * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int32(), *[pa.binary()] * 3))],
                        names=["home", "sets", "shingles", "frequencies"])

    def gather(group: pa.Table) -> pa.Table:
        owner, token, frequency = [np.frombuffer(b"".join(group[c].to_pylist()), "<i8") for c in ("sets", "shingles", "frequencies")]
        order = np.lexsort((-token, -frequency, owner))
        sets, starts = np.unique(owner[order], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(order)], pa.int32()), pa.array(token[order]))
        found = pa.table({"set": sets, "sequence": lists})
        return pa.concat_tables([found.slice(at, BLOCK_SETS) for at in range(0, max(1, len(found)), BLOCK_SETS)])

    packed = docs.select(text).mapInArrow(pack, "part int, shingles binary, owners binary, sets binary")
    return packed.groupBy("part").applyInArrow(count, "home int, sets binary, shingles binary, frequencies binary").groupBy(
        "home").applyInArrow(gather, "set long, sequence array<long>")


def _sequence(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy()
    ends = np.cumsum(column.value_lengths().to_numpy())
    return np.split(flat, ends[:-1]) if len(column) else []


def _links_in_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with ``group``, the smallest digest of the sets that links connect in a partition, and
    ``block``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        for first in range(0, len(table), 4 * BLOCK_SETS):  # an uneven partition; later steps join its pieces
            part = table.slice(first, 4 * BLOCK_SETS)
            sets, sizes, sequences = part["set"].to_numpy(), part["n"].to_numpy(), _sequence(part["sequence"])
            tree, group, count = PrefixTree(sizes, sequences, percent), np.arange(len(sets)), len(sets)
            for i in range(len(sets)):
                if count == 1:
                    break
                for j in tree.similar(int(sizes[i]), sequences[i], lambda n: group[n] == group[i]):
                    group[group == group[j]] = group[i]
                    count -= 1
            least = np.full(len(sets), np.iinfo(np.int64).max)
            np.minimum.at(least, group, sets)
            block = pa.array(part["_block"].to_numpy() * (1 << 32) + first)
            done = part.drop_columns("_block").append_column("group", pa.array(least[group])).append_column("block", block)
            yield from done.to_batches()

    return sets.mapInArrow(run, "set long, n long, sequence array<long>, group long, block long")


def _asked_blocks(placed: DataFrame, first_only: bool, percent: int) -> DataFrame:
    """(set, to): the blocks that each set must be compared with.

    Of two groups the smaller one asks, so a large group stays where it is. With ``first_only`` one
    set of each group asks the first block that has the shingle."""
    rare = F.size("sequence") - F.ceil(percent * F.col("n") / 100).cast("int") + 1
    weights = placed.groupBy("group").agg(F.struct(F.count(F.lit(1)).alias("sets"), F.col("group").alias("id")).alias("weight"))
    rarest = placed.select("set", "n", "group", "block", F.slice("sequence", F.size("sequence") - rare + 1, rare).alias("rare")).join(
        weights, "group").withColumn("shingle", F.explode("rare")).drop("rare")
    spots = rarest.groupBy("shingle", F.col("block").alias("to")).agg(
        F.max("weight").alias("heaviest"), F.min("n").alias("small"), F.max("n").alias("large"))
    spot = F.struct("to", "heaviest", "small", "large")
    # A list for each shingle: sets with a passage in common have equal lists, which count once.
    spots = spots.groupBy("shingle").agg((F.array(F.min(spot)) if first_only else F.collect_list(spot)).alias("spots"))
    asking = rarest.filter("set = group") if first_only else rarest
    wanted = lambda s: (
        (s["to"] != F.col("block"))
        & (s["heaviest"]["id"] != F.col("group") if first_only else s["heaviest"] > F.col("weight"))
        & (s["small"] * percent <= 100 * F.col("n")) & (s["large"] * 100 >= percent * F.col("n")))
    return (asking.join(spots, "shingle")
            .select("set", F.array_sort(F.transform(F.filter("spots", wanted), lambda s: s["to"])).alias("to"))
            .filter(F.size("to") > 0).groupBy("set").agg(F.collect_set("to").alias("to"))
            .select("set", F.explode(F.array_distinct(F.flatten("to"))).alias("to")))


def _renamed(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, F.col("group") == F.col("node"), "left").withColumn(
        "group", F.coalesce("root", "group")).drop("node", "root")


def _links_across(placed: DataFrame, first_only: bool, percent: int) -> DataFrame:
    """(a, b): groups joined by links between blocks."""
    sent = _asked_blocks(placed, first_only, percent).checkpoint()
    asked = placed.join(sent, "set").select("set", "n", "group", "sequence", F.col("to").alias("block"), F.lit(True).alias("asks"))
    present = placed.join(sent.select(F.col("to").alias("block")).distinct(), "block", "left_semi").select(
        "set", "n", "group", "sequence", "block", F.lit(False).alias("asks"))

    def meet(rows: pa.Table) -> pa.Table:
        asks, sizes, groups = rows["asks"].to_numpy(), rows["n"].to_numpy(), rows["group"].to_numpy()
        sequences = _sequence(rows["sequence"])
        here = np.flatnonzero(~asks)
        tree = PrefixTree(sizes[here], [sequences[i] for i in here], percent)
        there, links = groups[here], set()
        for i in np.flatnonzero(asks):
            own = int(groups[i])
            for j in tree.similar(int(sizes[i]), sequences[i], lambda n: there[n] == own or (own, int(there[n])) in links):
                links.add((own, int(there[j])))
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return asked.unionByName(present).groupBy("block").applyInArrow(meet, "a long, b long").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node that edges lead to.

    Each round points the larger neighbours of a node to its smallest one, then the smaller ones,
    until nothing changes (after a number of rounds logarithmic in the number of nodes)."""
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        edges = small.unionByName(lower.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        # Equal numbers and sums of hashes mean equal edges.
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _grouped(docs: DataFrame, text: str, doc_id: str, words: int, percent: int) -> DataFrame:
    """(doc_id, copy, n, group) for each row; rows that links connect have one group, rows without words none."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = _summaries(docs, text, doc_id, words).checkpoint()
    distinct = rows.filter("set IS NOT NULL").groupBy("set").agg(F.max("n").alias("n"))
    shared = _shared_shingles(docs, text, words, default_partitions(spark))
    able = shared.join(distinct, "set").filter(100 * F.size("sequence") >= percent * F.col("n")).select(
        "set", "n", "sequence").checkpoint()
    blocks = max(1, -(-able.count() // BLOCK_SETS))
    # Similar sets begin alike and meet in one block, unless their group is larger than that.
    dealt = able.repartitionByRange(blocks, F.slice("sequence", 1, 8), "set").withColumn(
        "_block", F.spark_partition_id().cast("long")).checkpoint()
    placed = _links_in_blocks(dealt, percent).checkpoint()
    for first_only in (True, False):
        placed = _renamed(placed, connected(_links_across(placed, first_only, percent)))
    groups = placed.select(F.col("set").alias("_set"), "group")
    return rows.join(groups, F.col("set") == F.col("_set"), "left").select(
        "doc_id", "copy", "n", F.coalesce("group", "set").alias("group")).checkpoint()


def components(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
               percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: the size of its set of ``words``-word
    shingles, and the smallest id that links lead to.

    Capitals A-Z count as small letters. A text of fewer words is one shingle; NULL and texts
    without words have none and are linked with nothing.
    """
    rows = _grouped(docs, text, doc_id, words, percent)
    least = rows.filter("group IS NOT NULL").groupBy(F.col("group").alias("_group")).agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, F.col("group") == F.col("_group"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id. Rows with equal ids and texts are
    one document; rows with equal ids and different texts are documents of their own. Rows without an id are
    kept, and so are texts without words."""
    rows = _grouped(docs, text, doc_id, words, percent).filter("doc_id IS NOT NULL")
    first = rows.filter("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "copy")).alias("first")).select("first.*")
    chosen = first.unionByName(rows.filter("group IS NULL").select("doc_id", "copy").distinct())
    mine = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(mine, F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("hash"))
    again = Window.partitionBy("id", "hash").orderBy("id")
    kept = keyed.join(chosen, (F.col("id") == F.col("doc_id")) & (F.col("hash") == F.col("copy"))).withColumn(
        "number", F.row_number().over(again)).filter("number = 1").select("row.*")
    return kept.unionByName(docs.filter(F.col(doc_id).isNull()))
