"""Global positions, dense surrogate keys and equal-count tiles without a one-task window.

An unpartitioned ``row_number()``/``ntile()`` window moves every row into one task. Here the
rows are range-partitioned on the full sort key (tie-breaker included, so heavy ties still
spread), sorted within each partition and stamped with ``monotonically_increasing_id()``,
whose documented layout is the partition id in the upper bits and the row's position within
the partition in the lower 33 bits. One reliable checkpoint freezes that layout (range
boundaries are sampled, so a recomputation could move rows). A table of row counts per
partition (and group) then gives each partition its offset; its size is bounded by the
number of partitions plus the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir, default_partitions

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                  name: str = "position", size_name: str | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its ``group``, and
    optionally ``size_name``: the number of rows in that group.

    ``order`` must make rows unique within a group (end it with a unique key); NULL group
    values form a group of their own.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or default_partitions(spark)
    sort_key = [F.col(g).asc_nulls_last() for g in group] + list(order)
    stamped = (df.repartitionByRange(n, *sort_key)
               .sortWithinPartitions(*sort_key)
               .withColumn("_stamp", F.monotonically_increasing_id()))
    stamped = stamped.checkpoint(eager=True)
    part = F.shiftright(F.col("_stamp"), _LOCAL_BITS)
    local = F.col("_stamp").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    stamped = stamped.withColumn("_part", part).withColumn("_local", local)

    counts = stamped.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (counts
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .withColumn("_size", F.sum("_rows").over(Window.partitionBy(*group))))
    if not group:
        # One row per partition: a proven bound, so broadcasting is safe.
        offsets = F.broadcast(offsets)
    renamed = offsets.select(F.col("_part").alias("_o_part"),
                             *[F.col(g).alias(f"_o_g{i}") for i, g in enumerate(group)],
                             "_before", "_first", "_size")
    cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(g).eqNullSafe(F.col(f"_o_g{i}")) for i, g in enumerate(group)]
    joined = stamped.join(renamed, on=cond, how="inner")
    position = (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("long")
    out = [F.col(c) for c in df.columns] + [position.alias(name)]
    if size_name:
        out.append(F.col("_size").cast("long").alias(size_name))
    return joined.select(*out)


def tile_of(position: Column, size: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based position among ``size`` rows; earlier tiles take the
    remainder, so sizes differ by at most one and fewer rows than tiles fill tiles 1..size."""
    q = F.floor(size / tiles)
    r = size - q * tiles
    boundary = r * (q + 1)
    return F.when(position <= boundary, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - boundary - 1) / q) + 1).cast("int")


def with_tile(df: DataFrame, order: Sequence[Column], tiles: int, name: str,
              group: Sequence[str] = ()) -> DataFrame:
    """Equal-count tiles, as SQL ``ntile(tiles) OVER (PARTITION BY group ORDER BY order)``."""
    sized = with_position(df, order, group, name="_pos", size_name="_size")
    return sized.withColumn(name, tile_of(F.col("_pos"), F.col("_size"), tiles)).drop("_pos", "_size")


def dense_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows 1..n in ascending ``key`` (byte order), NULL last; ``key`` is unique."""
    return with_position(df, [F.col(key).asc_nulls_last()], name=name)
