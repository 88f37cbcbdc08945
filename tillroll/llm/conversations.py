"""Repairs the structure of conversations with the cheapest edits.

A sound conversation starts with at most one system turn, then user and assistant turns alternate, and an
assistant has the last word; it may also be empty. Turns are kept, given another role, or deleted,
and empty turns are inserted. Deletion is the only way for blank and repeated turns; keeping a truncated
turn costs extra. The plan of edits is a shortest path through a lattice of (turns read, last role written),
found by Dijkstra's search from both ends. When the two searches meet, every crossing of equal
cost is finished, and of all cheapest plans the one whose audit string is least in ASCII wins.

The search sees one letter for each turn. Texts are shuffled once and flow past the finished plans in order,
so a long conversation is never held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.llm.arrow import slices, with_column

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs

# Roles written last: none, system, user, assistant; and the one that may follow, a user or an assistant.
_FOLLOWS = (2, 2, 3, 2)
_WORD = "[^\\x20\\x09-\\x0D]"


class Lattice:
    """Edges between nodes 4 * (turns read) + (role written last), for a string with a letter for each turn:
    s, u, a or x for its role, in capitals if truncated, or - if it must go."""

    def __init__(self, letters: str):
        self.letters, self.ends = letters, (4 * len(letters), 4 * len(letters) + 3)

    def _reads(self, read: int, last: int) -> Iterator[tuple[str, int, int]]:
        """(edit, role written last, cost) of the edits of turn ``read`` after role ``last``, as ASCII orders them."""
        letter, then = self.letters[read], _FOLLOWS[last]
        yield "D", last, DELETE
        if letter != "-":
            extra = TRUNCATED if letter.isupper() else 0
            role = "-sua".find(letter.lower())
            if role == then or (role == 1 and last == 0):
                yield "K", role, KEEP + extra
            yield "R", then, REROLE + extra

    def after(self, node: int) -> list[tuple[str, int, int]]:
        read, last = divmod(node, 4)
        edges = [("I", 4 * read + _FOLLOWS[last], INSERT)]
        if read < len(self.letters):
            edges += [(edit, 4 * read + 4 + role, cost) for edit, role, cost in self._reads(read, last)]
        return sorted(edges)

    def before(self, node: int) -> list[tuple[str, int, int]]:
        read, last = divmod(node, 4)
        edges = [("I", 4 * read + role, INSERT) for role in range(4) if _FOLLOWS[role] == last]
        if read:
            edges += [(edit, 4 * read - 4 + role, cost) for role in range(4)
                      for edit, then, cost in self._reads(read - 1, role) if then == last]
        return edges


@lru_cache(1 << 14)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and audit of the repair: D, I, K or R for each edit, in order."""
    lattice = Lattice(letters)
    costs = [{0: 0}, dict.fromkeys(lattice.ends, 0)]
    heaps = [[(0, node) for node in side] for side in costs]
    edges = (lattice.after, lattice.before)
    best = 0 if 0 in costs[1] else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        own, other = costs[side], costs[1 - side]
        spent, node = heappop(heaps[side])
        if spent > own[node]:
            continue
        for _, beside, cost in edges[side](node):
            if spent + cost < own.get(beside, float("inf")):
                own[beside] = spent + cost
                heappush(heaps[side], (spent + cost, beside))
                if beside in other:
                    best = min(best, spent + cost + other[beside])
    forward, backward = costs
    # All nodes from which a cheapest path leads to a crossing.
    open_ = [node for node, spent in forward.items() if spent + backward.get(node, float("inf")) == best]
    leading = set(open_)
    while open_:
        node = open_.pop()
        for _, beside, cost in lattice.before(node):
            if beside not in leading and forward.get(beside, float("inf")) + cost == forward[node]:
                leading.add(beside)
                open_.append(beside)
    node, spent, audit = 0, 0, []
    while spent < best or node not in lattice.ends:
        for edit, beside, cost in lattice.after(node):
            total = spent + cost
            if backward.get(beside) == best - total or (beside in leading and forward[beside] == total):
                break
        node, spent = beside, total
        audit.append(edit)
    return int(best), "".join(audit)


def _ordered(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, digest) with one space for a NULL role or text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.md5(text.cast("binary")).alias("digest"))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _initial(role: str = "role") -> Column:
    return F.substring(role, 1, 1)


def reports(turns: DataFrame) -> DataFrame:
    """For each conversation its faults and its repair: conv_id, gaps, blank, duplicate, truncated, illegal,
    cost and audit.

    ``turns`` has conv_id, turn, role and text. They are taken by turn, NULL first; turns of one number by role, then by a
    digest of the text. ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles
    may not follow each other. A turn has one fault at most: blank (no word), duplicate (role and text
    occurred before) or truncated (the last character is no ``.``, ``!`` or ``?``). NULL conv_id is a
    conversation of its own."""
    own = Window.partitionBy("conv_id").orderBy(*_order())
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    ended = F.regexp_extract("text", f"({_WORD})[\\x20\\x09-\\x0D]*\\z", 1)
    marked = _ordered(turns).select("conv_id", "turn", "role", "digest", ended.alias("end")).repartition("conv_id").withColumns({
        "at": F.row_number().over(own), "again": F.row_number().over(same) > 1,
        "illegal": ~F.concat(F.lag(_initial()).over(own), _initial()).isin("su", "ua", "au"),
        "fresh": F.col("turn").isNotNull() & ~F.lag("turn").over(own).eqNullSafe(F.col("turn"))})
    fault = F.when(F.col("end") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    role = F.when(_initial().isin(*"sua"), _initial()).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    counts = marked.withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("fresh"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", letter.alias("letter")))),
                                 lambda s: s["letter"]), "").alias("letters"))
    place = counts.columns.index("letters")

    def search(batch: pa.RecordBatch) -> pa.Array:
        found = [cheapest_edits(x) for x in batch.column(place).to_pylist()]
        return pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
                                          names=["cost", "audit"])

    plan = StructType([StructField("cost", LongType()), StructField("audit", StringType())])
    return with_column(counts, "plan", plan, search).select(
        *counts.columns[:place], F.col("plan.cost").alias("cost"), F.col("plan.audit").alias("audit"))


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, position, edit, role and text. ``plans`` are the
    ``reports`` of ``turns``. A conversation's turns follow each other in one partition."""
    texts = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    headed = texts.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    # A plan comes before the texts of its conversation.
    flowing = headed.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, steps, last, position = None, iter(()), 0, 0

        def written(edit: str, role: str, text: str) -> tuple:
            nonlocal last, position
            if edit != "K":
                role = ("user", "assistant")[_FOLLOWS[last] - 2]
            last, position = "-sua".index(role[0]), position + 1
            return conversation, position, edit, role, text

        for batch in (part for b in chain(batches, [None]) for part in (slices(b) if b else [None])):
            rows = zip(*[c.to_pylist() for c in batch.columns]) if batch else [(None, "", None, None)]
            out = []
            for conv_id, audit, role, text in rows:
                if audit is not None:  # the next plan, or the end: only insertions are left of the last
                    out += [written(step, "", "") for step in steps]
                    conversation, steps, last, position = conv_id, iter(audit), 0, 0
                    continue
                for step in steps:
                    if step != "D":
                        out.append(written(step, role, "" if step == "I" else text))
                    if step != "I":
                        break
            columns = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

    schema = StructType([turns.schema["conv_id"]]).add("position", "long").add("edit", "string").add("role", "string").add("text", "string")
    kinds = [to_arrow_type(f.dataType) for f in schema]
    return flowing.select("conv_id", "audit", "role", "text").mapInArrow(rewrite, schema)
