"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

ROWS = 1000  # rows turned into Python objects at once
BYTES = 8 << 20  # and their bytes; a longer row is handled alone


def slices(batch: pa.RecordBatch, rows: int = ROWS, size: int = BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of bounded rows and bytes."""
    if batch.num_rows > 1 and (batch.num_rows > rows or batch.nbytes > size):
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half), rows, size)
        yield from slices(batch.slice(half), rows, size)
    elif batch.num_rows:
        yield batch


class OnePass:
    """Takes the place of ``df`` in operators that add columns by ``with_column``, and gathers what they add.

    ``select`` then makes all of it in one Python process for each task. Chained operators on a DataFrame have a
    process each, and Spark keeps all of them, with the memory they took, for later stages."""

    def __init__(self, df: DataFrame, schema: StructType | None = None, steps: tuple = ()):
        self.df, self.schema, self.steps = df, schema or df.schema, steps
        self.sparkSession, self.columns = df.sparkSession, self.schema.names

    def select(self, *names: str) -> DataFrame:
        steps, places = self.steps, [self.columns.index(name) for name in names]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for b in batches for part in slices(b)):
                for step in steps:
                    batch = step(batch)
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in places], names=list(names))

        return self.df.mapInArrow(run, StructType([self.schema[i] for i in places]))


def with_column(df: DataFrame | OnePass, name: str, kind, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame | OnePass:
    """``df`` with column ``name`` of type ``kind`` made from each batch; a column whose name differs
    at most in case is replaced."""
    fields = [f for f in df.schema.fields if f.name.lower() != name.lower()]
    schema = StructType([*fields, StructField(name, kind)])
    kept = [f.name for f in fields]

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(i) for i, f in enumerate(batch.schema) if f.name in kept]
        return pa.RecordBatch.from_arrays([*columns, make(batch)], names=[*kept, name])

    if isinstance(df, OnePass):
        return OnePass(df.df, schema, (*df.steps, step))
    return df.mapInArrow(lambda batches: (step(part) for b in batches for part in slices(b)), schema)
