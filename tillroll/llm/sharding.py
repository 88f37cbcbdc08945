"""Shards of nearly equal size by histogram sort.

Documents are ordered by (hash of text, hash of id), so equal texts lie together and no key
range is denser than another. The splitters between shards are found by counting: each round
sums the exact bytes below finer key boundaries around every splitter that is not yet within
tolerance, 4096 boundaries at a time. Then the rows are exchanged once. A group of equal texts is
cut only where a shard would otherwise miss its size by more than the tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_position
from tillroll.session import checkpoint_dir

# Each round reads the next digit of the 64-bit keys: five digits of 12 bits and one of 4.
_SHIFTS = (52, 40, 28, 16, 4, 0)
_SIGN = -(1 << 63)


def _digits_above(key: Column, digits: int) -> Column:
    """The first ``digits`` digits of ``key`` in unsigned order."""
    flipped = key.bitwiseXOR(F.lit(_SIGN))
    return F.shiftrightunsigned(flipped, _SHIFTS[digits - 1])


def _signed(bound: int) -> int:
    return bound + _SIGN


def find_splitters(rows: DataFrame, shards: int, tolerance: float = 0.01) -> list[tuple[int, int]]:
    """Lower key bounds (of ``_group``, ``_item``) of shards 1 and up, for rows with a ``size``.

    A bound misses its target by at most ``tolerance`` of a shard, or half of one document if
    that is more. The driver gets at most 4096 sums a splitter and round.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = {i: total * i / shards for i in range(1, shards)}
    slack = tolerance * total / shards
    # Splitters to refine: the digits fixed so far, and the bytes below them.
    open_at = {i: ((), 0) for i in wanted}
    found: dict[int, tuple[int, int]] = {}
    while open_at and total:
        prefixes = sorted({prefix for prefix, _ in open_at.values()})
        depth = len(prefixes[0])
        place = F.lit(None).cast("int")
        for k, prefix in enumerate(prefixes):
            place = F.when(_starts_with(prefix), k).otherwise(place)
        column, level = ("_group", depth) if depth < 6 else ("_item", depth - 6)
        width = 4096 if level < 5 else 16
        digit = _digits_above(F.col(column), level + 1).bitwiseAND(F.lit(width - 1))
        sums: dict[int, list[tuple[int, int]]] = {}
        for k, d, size in (rows.select(place.alias("p"), digit.alias("d"), "size").filter("p IS NOT NULL")
                           .groupBy("p", "d").agg(F.sum("size")).collect()):
            sums.setdefault(k, []).append((d, size))
        for counts in sums.values():
            counts.sort()
        for i, (prefix, below) in list(open_at.items()):
            for d, size in sums[prefixes.index(prefix)]:
                if below + size >= wanted[i]:
                    break
                below += size
            nearer_end = below + size - wanted[i] < wanted[i] - below
            if min(below + size - wanted[i], wanted[i] - below) <= slack or depth == 11:
                found[i] = _bound((*prefix, d), after=nearer_end)
                del open_at[i]
            else:
                open_at[i] = ((*prefix, d), below)
    return [found[i] for i in sorted(found)]


def _value(digits: tuple[int, ...]) -> int:
    out = 0
    for d, shift in zip(digits, _SHIFTS):
        out += d << shift
    return out


def _starts_with(prefix: tuple[int, ...]) -> Column:
    group, item = prefix[:6], prefix[6:]
    out = F.lit(True)
    if group:
        out = _digits_above(F.col("_group"), len(group)) == F.lit(_value(group) >> _SHIFTS[len(group) - 1]).cast("long") \
            if len(group) < 6 else F.col("_group") == _signed(_value(group))
    if item:
        out = out & (_digits_above(F.col("_item"), len(item)) == _value(item) >> _SHIFTS[len(item) - 1])
    return out


def _bound(digits: tuple[int, ...], after: bool) -> tuple[int, int]:
    """The lowest key with these digits, or the lowest key after all of them."""
    group, item = digits[:6], digits[6:]
    if not item:
        return _value(group) + (after << _SHIFTS[len(group) - 1]), 0
    return _value(group), _value(item) + (after << _SHIFTS[len(item) - 1])


def _at_or_above(bound: tuple[int, int]) -> Column:
    group, item = bound
    if group >> 64:
        return F.lit(False)
    above = F.col("_group") > _signed(group)
    if item >> 64:
        return above
    return above | ((F.col("_group") == _signed(group)) & (F.col("_item") >= _signed(item)))


def shard(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id",
          tolerance: float = 0.01) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (from 0, gapless) of every row.

    Size is the text's UTF-8 bytes plus 8. NULL text counts as empty. Without rows there are
    no shards; rows equal in id and text share a key and stay in one shard.
    """
    checkpoint_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + 8).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("_group"),
        F.xxhash64(F.col(doc_id)).alias("_item")).checkpoint()
    number = sum((_at_or_above(b).cast("int") for b in find_splitters(keyed, shards, tolerance)), F.lit(0))
    placed = with_position(keyed.withColumn("shard", number), [F.col("_group"), F.col("_item"), F.col("doc_id")],
                           group=["shard"], name="slot")
    return placed.withColumn("slot", F.col("slot") - 1).drop("_group", "_item")
