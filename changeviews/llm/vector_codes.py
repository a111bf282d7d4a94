"""Compress vectors to short codes, comparing them with codebook entries only where distances allow it.

Vectors become integers and are cut into equal parts.  Each part position has a codebook
that starts from the first vectors and moves, round by round, to the means of the parts
nearest to each entry.  All arithmetic is exact, so codes don't depend on how Spark
deals out the rows.

A few fixed pivots make that cheap: the distance of each part to them is measured
once and stored.  In every round only the few distances between pivots and entries are
new, and the difference of a part's and an entry's distance to a pivot is at most the
distance between the two.  Entries are tried in the order of that bound, and those
whose bound exceeds the best distance found are left out.

Vectors that are null or hold a null or non-finite component are dropped.  Repeated ids are
separate vectors, and null ids never start a codebook.  Columns to keep can't be named like the results.  Vectors must have one length that
the parts divide, and components small enough for 64-bit distances; else an error says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews.llm.state import combined
from changeviews.session import fresh_dir

PIVOTS = 4
#: Larger components could overflow squared distances.
LARGEST = 1 << 27
#: Share of a distance that rounding may take; bounds give way by it.
ROUNDING = 1e-6


@dataclass
class Codebooks:
    """``entries[part, entry]`` are integer vectors; ``pivots[part]`` stay fixed."""

    entries: np.ndarray
    pivots: np.ndarray

    def text_digest(self) -> str:
        """Digest of all components in order, as decimal text."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt((((points[:, None] - pivots[None]).astype(float)) ** 2).sum(2))


def _spread(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries that lie far from each other."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(1).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first of equally near ones, and the squared distance."""
    between = _distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)))
    for k in range(len(pivots)):
        own, other = to_pivots[:, k, None], between[None, :, k]
        np.maximum(bound, np.abs(own - other) - ROUNDING * (own + other), out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    found, best = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    rows = np.arange(len(parts))
    for turn in range(len(entries)):
        entry = order[rows, turn]
        near = bound[rows, entry] ** 2 <= best[rows]
        rows, entry = rows[near], entry[near]
        if not len(rows):
            break
        exact = ((parts[rows] - entries[entry]) ** 2).sum(1)
        better = (exact < best[rows]) | ((exact == best[rows]) & (entry < found[rows]))
        found[rows[better]], best[rows[better]] = entry[better], exact[better]
    return found, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def compress(
    vectors: DataFrame, key: str, vector: str, keep: list[str], parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks]:
    """Per vector ``key``, the columns ``keep``, ``code`` (two hex digits a part) and ``error``; and the codebooks."""
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(vector).isNotNull() & finite).select(
        F.col(key).alias("id"), F.struct(*dict.fromkeys([key, *keep])).alias("kept"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
    )
    shortest, longest, largest = whole.agg(
        F.min(F.size("v")), F.max(F.size("v")), F.max(F.greatest(F.array_max("v"), -F.array_min("v")))
    ).first()
    if shortest != longest or (longest or 0) % parts:
        raise ValueError(f"vectors have {shortest} to {longest} components; all need one length that {parts} divides")
    if (largest or 0) > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST / scale}")
    width = (longest or 0) // parts
    first = whole.where("id is not null").orderBy("id", "v").limit(entries).select("v").collect()
    start = np.array([row["v"] for row in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    books = Codebooks(start, np.array([_spread(book, PIVOTS) for book in start]) if len(first) else start)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["v"], parts * width).reshape(-1, parts, width)
            far = np.stack([_distances(points[:, p], books.pivots[p]) for p in range(parts)], 1).astype(np.float32)
            ends = np.arange(len(batch) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["kept"], pa.ListArray.from_arrays(ends * parts * width, points.ravel().astype(np.int32)),
                    pa.ListArray.from_arrays(ends * (far.size // max(1, len(far))), far.ravel()),
                ],
                names=["kept", "v", "far"],
            )

    def assigned(batch: pa.RecordBatch, now: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        points = _matrix(batch["v"], parts * width).astype(np.int64).reshape(-1, parts, width)
        far = _matrix(batch["far"], now.pivots.shape[1] * parts).astype(float).reshape(len(points), parts, -1)
        for p in range(parts):
            yield points[:, p], *nearest(points[:, p], far[:, p], now.entries[p], now.pivots[p])

    kept_type = whole.schema["kept"].dataType.simpleString()
    path = fresh_dir(spark, "vector-parts")
    # An empty table has no codebook to measure against, and nothing to measure.
    measured = whole.mapInArrow(measure, f"kept {kept_type}, v array<int>, far array<float>")
    measured.write.parquet(path)
    rows = spark.read.parquet(path)
    for _ in range(rounds if len(first) else 0):
        sums = _sums(rows, spark.sparkContext.broadcast(books), assigned, (*books.entries.shape[:2], width + 1))
        counts = sums[..., -1:]
        means = sums[..., :-1] // np.maximum(counts, 1)
        books = Codebooks(np.where(counts > 0, means, books.entries), books.pivots)
    final = spark.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(assigned(batch, final.value))
            picks = np.stack([entry for _, entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array([row.tobytes().hex() for row in picks]), pa.array(sum(d for _, _, d in found), pa.int64())],
                names=["kept", "code", "error"],
            )

    codes = rows.mapInArrow(encode, f"kept {kept_type}, code string, error bigint")
    return codes.select("kept.*", "code", "error"), books


def _sums(rows: DataFrame, books, assigned, shape: tuple[int, ...]) -> np.ndarray:
    """Per part and entry, the sum of the parts assigned to it and their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for p, (points, entry, _) in enumerate(assigned(batch, books.value)):
                np.add.at(sums[p], entry, np.append(points, np.ones((len(points), 1), np.int64), 1))
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    return combined(rows.select("v", "far").mapInArrow(add, "sums binary"), int(np.prod(shape)), np.int64).reshape(shape)
