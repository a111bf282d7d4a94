"""Sampled splitters: cut a table into shards of nearly equal size.

Records get a sort key that keeps records of one group (equal texts, say)
together and yet differs within a group, so that a group of any size can be cut.
A sample that favours large records shows which keys cut the table into ranges
of equal size.  Ranges that still hold too much are cut again.  Each range then
numbers its own records, and range totals turn those numbers into positions in
the whole order, which shards divide evenly.

Nulls are fine in every column; a null size counts as 0.  Repeated rows each get
a slot.  Columns named like the results are replaced by them.  An empty table
stays empty.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeviews.llm.state import saved

#: Ranges to sort independently, per shard at least, and rows a range may hold on average.
RANGES_PER_SHARD = 8
RANGE_ROWS = 1_000_000
#: Draws of the sample for each range.
DRAWS = 32
#: A range with so many times its share is cut again.
OVERFULL = 3


def _position(bounds: list[float], key: Column) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""
    steps = [1 << k for k in reversed(range(max(1, len(bounds).bit_length())))]
    padded = F.array(*[F.lit(float(x)) for x in bounds], *[F.lit(float("inf"))] * (2 * steps[0] - len(bounds)))
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(F.get(padded, at + step - 1) <= key, at + step).otherwise(at),
    )


def _totals(rows: DataFrame, bounds: list[float]) -> list[tuple[int, int]]:
    """Size and number of rows in each range."""
    found = rows.groupBy(_position(bounds, F.col("key")).alias("range")).agg(F.sum("size"), F.count("*")).collect()
    by_range = {r: (size, n) for r, size, n in found}
    return [by_range.get(r, (0, 0)) for r in range(len(bounds) + 1)]


def _splitters(rows: DataFrame, ranges: int, total: int) -> tuple[list[float], list[tuple[int, int]]]:
    """Keys that cut the table into about equal ranges, and the ranges' totals."""
    chance = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 20)) / float(1 << 20)
    draws = F.floor(F.col("size") * float(ranges * DRAWS / max(total, 1)) + chance)
    cuts = [k / ranges for k in range(1, ranges)]
    sample = rows.select("key", draws.alias("draws")).where("draws > 0")
    bounds = sorted(set(sample.agg(F.percentile("key", cuts, F.col("draws"))).first()[0] or []))
    for _ in range(3):
        totals = _totals(rows, bounds)
        overfull = [r for r, (size, _) in enumerate(totals) if size * ranges > OVERFULL * total]
        if not overfull:
            break
        inner = (
            rows.withColumn("range", _position(bounds, F.col("key"))).where(F.col("range").isin(overfull))
            .groupBy("range").agg(F.percentile_approx("key", [k / 8 for k in range(1, 8)], 1000).alias("cuts"))
        )
        finer = sorted({*bounds, *(float(x) for row in inner.collect() for x in row["cuts"])})
        if finer == bounds:
            break
        bounds = finer
    return bounds, _totals(rows, bounds)


def shard_by_size(df: DataFrame, shards: int, size: Column, group: Column, tie: Column) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` is what shards should have in equal parts, ``group`` what to keep
    together where that allows, and ``tie`` tells the records of a group apart.
    """
    low = F.xxhash64(tie)
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
        (F.pmod(F.xxhash64(group), F.lit(1 << 32)) * (1 << 20) + F.pmod(low, F.lit(1 << 20))).cast("double").alias("key"),
        low.alias("tie"),
    )
    narrow = saved(rows.select("key", "size", "tie"))
    total, count = narrow.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    weighted = total > 0
    if not weighted:  # nothing has a size: every row counts alike
        rows, narrow, total = rows.withColumn("size", F.lit(1)), narrow.withColumn("size", F.lit(1)), max(count, 1)
    bounds, totals = _splitters(narrow, max(shards * RANGES_PER_SHARD, count // RANGE_ROWS), total)
    sizes_before = [0, *accumulate(size for size, _ in totals)]
    rows_before = [0, *accumulate(n for _, n in totals)]

    def placed(part: DataFrame) -> DataFrame:
        ordered = Window.partitionBy("range").orderBy("key", "tie", "size")
        end = F.get(F.array(*map(F.lit, sizes_before)), F.col("range")) + F.sum("size").over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        shard = F.least(F.lit(shards - 1), F.floor((2 * end - F.col("size")) * shards / F.lit(2 * total)))
        return part.withColumns({"shard": shard.cast("int"), "number": F.row_number().over(ordered)})

    narrow = narrow.withColumn("range", _position(bounds, F.col("key")))
    in_shard, cut = [0] * shards, []
    for r, (size, n) in enumerate(totals):
        start, end = 2 * sizes_before[r], 2 * sizes_before[r + 1]
        first, last = start * shards // (2 * total), max(start, end - 1) * shards // (2 * total)
        if first == last:
            in_shard[min(first, shards - 1)] += n
        else:
            cut.append(r)
    for shard, n in placed(narrow.where(F.col("range").isin(cut))).groupBy("shard").count().collect():
        in_shard[shard] += n
    first_row = [0, *accumulate(in_shard)]
    slot = (
        F.get(F.array(*map(F.lit, rows_before)), F.col("range")) + F.col("number") - 1
        - F.get(F.array(*map(F.lit, first_row)), F.col("shard"))
    )
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")]
    rows = placed(rows.withColumn("range", _position(bounds, F.col("key"))))
    return rows.select(*kept, "shard", slot.cast("bigint").alias("slot"))
