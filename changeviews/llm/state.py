"""Cut lineage and combine per-task arrays, without machine-local folders."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews.llm import words as w

from changeviews.session import checkpoint_root

#: Bits that mark keys for tasks to test, 4 MB in all.
MARKS = 1 << 25


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def combined(parts: DataFrame, size: int, dtype: type, combine: Callable = np.add) -> np.ndarray:
    """Equally long arrays, one in the only (binary) column of each row, combined into one.

    Tasks combine the rows in two steps, so the driver gets a single array and
    no task more than about the square root of their number.
    """
    arrays = parts.rdd
    width = math.isqrt(arrays.getNumPartitions()) + 1

    def merge(index: int, rows: Iterator) -> Iterator[tuple[int, np.ndarray]]:
        for first in rows:
            rest = (np.frombuffer(row[0], dtype) for row in rows)
            yield index % width, reduce(combine, rest, np.frombuffer(first[0], dtype))

    some = arrays.mapPartitionsWithIndex(merge).reduceByKey(combine, width)
    total = some.map(lambda part: (0, part[1])).reduceByKey(combine, 1).values().collect()
    return total[0] if total else np.zeros(size, dtype)


def perhaps_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every integer key in the only column of ``keys``, and for a few others.

    It keeps most other rows out of the join that then decides.  Its size is fixed: the more
    keys share a bit, the more rows reach the join, and the result stays the same.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(MARKS, bool)
        for batch in batches:
            bits[_places(batch.column(0))] = True
        yield pa.RecordBatch.from_pydict({"bits": [np.packbits(bits).tobytes()]})

    found = combined(keys.mapInArrow(mark, "bits binary"), MARKS // 8, np.uint8, np.bitwise_or)
    marks = keys.sparkSession.sparkContext.broadcast(found)

    @F.arrow_udf("boolean")
    def marked(column: pa.Array) -> pa.Array:
        at = _places(column)
        return pa.array((marks.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)

    return marked


def _places(keys: pa.Array) -> np.ndarray:
    values = keys.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
    return (w.mix(values.view(np.uint64)) % np.uint64(MARKS)).astype(np.int64)
