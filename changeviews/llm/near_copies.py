"""Exact n-gram Jaccard join that skips work by relations between sets.

A document's set holds its distinct four-word shingles.  Two documents link when
their sets' Jaccard similarity reaches the threshold, and linked documents form
groups.  The join is exact and finds the groups without looking at all pairs:

* Each set is ordered from rare to common shingles.  Two similar sets then share
  a shingle among the first few of each, so only those enter the index lists.  Lists
  with one document never leave the task that gathers them.
* A list is cut into blocks by set size and by the position of the shared shingle.
  Both bound the overlap that two sets can reach, so whole blocks are skipped
  before any pair is made.
* A set that is highly similar to another one takes over that set's answers:
  each list's members are first compared with one of them only.  Pairs that are
  in one group by then need no comparison of their own.

Before texts are sent anywhere, short sketches of the sets rule out most pairs: they bound how many
shingles two sets can share.  The other texts are compared in stars: those to be compared with one document
travel to it once, and a document with very many of them is sent to several tasks.

Rows: a null text has no words, an empty set, and links with nothing, like any
text without words.  Rows that share a key count as one document, which links with
whatever any of its texts is similar to.  A row whose key is null belongs to no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeviews.llm import words as w
from changeviews.llm.components import connected_components
from changeviews.llm.state import combined, perhaps_in
from changeviews.session import stored

SHINGLE_WORDS = 4
#: Counters of shingle frequency.  They only order shingles, so shared counters cost time, not links.
COUNTERS = 1 << 20
#: Bytes of text whose sets are made at once.
RUN_BYTES = 1 << 20
#: Documents compared with one other in one task, about.
STAR = 2000
#: Positions in a block of a list.
BLOCK = 8
#: Earlier lists of a document that each of its rows names, so that later lists leave out pairs found there.
EARLIER = 8
#: Lists are told apart by these bits of their shingles; two that meet only cost a comparison.
LIST_BITS = np.uint64(0xFFFFFFFFFF000000)
#: Buckets of a sketch at most, as a power of two, and the count at which one is full.
SKETCH_BITS = 12
FULL = 255


def _sets(texts: w.Texts, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; a shorter text is one shingle."""
    words = w.split(texts, w.LOWER)
    hashes, whole = w.windows(words, size)
    out = []
    for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if high - low >= size:
            out.append(w.distinct(hashes[low : high - size + 1]))
        elif high > low:
            shingle = np.zeros(1, np.uint64)
            for word in words.hashes[low:high]:
                shingle = w.mix(shingle + word)
            out.append(shingle)
        else:
            out.append(hashes[:0])
    return out


def _batch_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for texts in w.runs(batch.column(1), RUN_BYTES):
        yield from enumerate(_sets(texts, size), texts.first)


def _fingerprint(shingles: np.ndarray) -> tuple[int, int, int]:
    return len(shingles), int(shingles.sum()), int(np.bitwise_xor.reduce(w.mix(shingles)))


def _sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of some equal ranges, about four in each."""
    bits = min(max(len(shingles).bit_length() - 2, 4), SKETCH_BITS)
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, FULL).astype(np.uint8).tobytes()


def _may_share(one: bytes, other: bytes) -> int | None:
    """The most shingles that two sets with these sketches can share; None if a full bucket hides it."""
    left, right = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    if left.max() == FULL or right.max() == FULL:
        return None
    ranges = min(len(left), len(right))
    left, right = (x.reshape(ranges, -1).sum(1, dtype=np.int64) for x in (left, right))
    return int(np.minimum(left, right).sum())


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches leave room for enough overlap."""

    @F.arrow_udf("boolean")
    def room(one: pa.Array, other: pa.Array, sizes: pa.Array) -> pa.Array:
        most = map(_may_share, one.to_pylist(), other.to_pylist())
        return pa.array([m is None or (100 + percent) * m >= percent * n for m, n in zip(most, sizes.to_pylist(), strict=True)], pa.bool_())

    a, b = (sketches.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(f"sketch_{k}")) for k in "ab")
    both = pairs.join(a, "a").join(b, "b")
    return stored(both.where(room("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b"))).select("a", "b").distinct(), "pairs")


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """In how many different sets each counter's shingles occur, about."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(COUNTERS, np.int64), set()
        for batch in batches:
            fresh = []
            for _, shingles in _batch_sets(batch, size):
                if len(shingles) and (mark := _fingerprint(shingles)) not in seen:
                    seen.add(mark)
                    fresh.append(shingles)
            if fresh:
                counts += np.bincount((np.concatenate(fresh) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

    return combined(docs.mapInArrow(count, "counts binary"), COUNTERS, np.int64)


def _index(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Lists of the documents (``node``) that share a first shingle, with the set size ``n`` and the shingle's ``pos``.

    A row with ``pos`` -1 describes each document: ``same`` is the first one with an equal set
    in its task, and only that one enters the lists and has a ``sketch``.  ``heads`` are the documents that come first in the
    list among those of about the same size.  All this takes one shuffle.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, size))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple, int] = {}
        number = 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            nodes, sizes, same, sketches, starts = [], [], [], [], []

            def postings() -> pa.RecordBatch:
                lengths = [len(s) for s in starts]
                each = np.arange(len(starts))
                owner = np.concatenate([each, np.repeat(each, lengths)])
                place = np.concatenate([np.full(len(starts), -1), *map(np.arange, lengths)])
                # Descriptions are spread like shingles.
                shingles = (np.concatenate([w.mix((number + each).astype(np.uint64)), *starts]) & LIST_BITS).view(np.int64)
                columns = [pa.array(x, pa.int64()).take(pa.array(owner)) for x in (nodes, sizes)]
                # Only descriptions have these.
                for values, kind in ((same, pa.int64()), (sketches, pa.binary())):
                    columns.append(pa.concat_arrays([pa.array(values, kind), pa.nulls(len(owner) - len(each), kind)]))
                return pa.RecordBatch.from_arrays(
                    [pa.array(shingles), *columns, pa.array(place.astype(np.int32))], names=["shingle", "node", "n", "same", "sketch", "pos"]
                )

            for i, shingles in _batch_sets(batch, size):
                n, key, start = len(shingles), keys[i], shingles[:0]
                known, sketch = key, None
                if n and key is not None:
                    known = first.setdefault(_fingerprint(shingles), key)
                    if known == key:
                        order = np.lexsort((shingles, frequency.value[(shingles >> np.uint64(44)).astype(np.int64)]))
                        start, sketch = shingles[order[: n - -(-percent * n // 100) + 1]], _sketch(shingles)
                for column, value in zip((nodes, sizes, same, sketches, starts), (key, n, known, sketch, start), strict=True):
                    column.append(value)
                if len(nodes) == 1000:
                    yield postings()
                    number += len(nodes)
                    nodes, sizes, same, sketches, starts = [], [], [], [], []
            if nodes:
                yield postings()
                number += len(nodes)

    postings = docs.mapInArrow(index, "shingle bigint, node bigint, n bigint, same bigint, sketch binary, pos int")
    members = F.count(F.when(F.col("pos") >= 0, 1)).over(Window.partitionBy("shingle"))
    found = postings.withColumn("members", members).where("pos < 0 or members > 1").drop("members")
    # Sizes fall into bands twice, with shifted borders, so that no border parts a group.
    band = F.log(F.greatest("n", F.lit(1)).cast("double")) / float(np.log(100 / percent))
    own = F.struct("node", "n")
    heads = [F.min(F.when(F.col("pos") >= 0, own)).over(Window.partitionBy("shingle", F.floor(band + shift))) for shift in (0.0, 0.5)]
    near = lambda head: (head["node"] != F.col("node")) & (100 * F.least("n", head["n"]) >= percent * F.greatest("n", head["n"]))
    found = found.withColumn("heads", F.filter(F.array(*heads), near)["node"])
    return stored(found, "shingle-lists")


def _links(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough; every ``a`` is sent to its ``b``."""
    pairs = _possible(pairs, sketches, percent)
    stars = pairs.groupBy("b").agg(F.ceil(F.count("*") / STAR).alias("parts"))
    rays = pairs.join(stars, "b").select(
        F.col("a").alias("node"), F.col("b").alias("centre"), F.pmod(F.xxhash64("a"), "parts").alias("part"), F.lit(False).alias("hub")
    )
    hubs = stars.select(
        F.col("b").alias("node"), F.col("b").alias("centre"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
        F.lit(True).alias("hub"),
    )
    routes = stored(rays.union(hubs), "stars")
    wanted = perhaps_in(routes.select("node"))
    routed = docs.where(wanted(F.col("node"))).join(routes, "node").select("node", "text", "centre", "part", "hub")
    routed = routed.repartition("centre", "part").sortWithinPartitions("centre", "part", F.desc("hub"))

    def similar(left: np.ndarray, right: np.ndarray) -> bool:
        both = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * both >= percent * (len(left) + len(right) - both)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, centre = None, {}
        for batch in batches:
            nodes, centres, parts, hub = (batch[c].to_pylist() for c in ("node", "centre", "part", "hub"))
            found = []
            for i, shingles in _batch_sets(batch, size):
                if star != (centres[i], parts[i]):
                    star, centre = (centres[i], parts[i]), {}
                if hub[i]:
                    centre[_fingerprint(shingles)] = shingles.copy()
                elif any(similar(shingles, other) for other in centre.values()):
                    found.append((nodes[i], centres[i]))
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return stored(routed.mapInArrow(compare, "a bigint, b bigint").distinct(), "links")


def _pairs_left(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs in one list, but not in one group, whose sizes and positions leave room for enough overlap.

    The smallest shingle that two sets share, in the common order, has only
    smaller ones of one set before it, so the overlap is at most what follows
    it in either set.  Later shared shingles may fail the test; the first passes
    for every similar pair.  Blocks of a list are tested by their most favourable member,
    and only members of blocks that pass are paired.  Near copies meet in many lists; a pair that also
    shares one of the lists ``earlier`` than this one was found there, where it has more room.
    """

    def room(small: str, large: str) -> Column:
        rest = F.least(F.col(f"{small}.rest"), F.col(f"{large}.rest"))
        return (100 + percent) * rest >= percent * (F.col(f"{small}.n") + F.col(f"{large}.n"))

    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent))).alias("band")
    rows = lists.select("shingle", "node", "n", "component", "earlier", (F.col("n") - F.col("pos")).alias("rest"), F.struct(band, F.floor(F.col("pos") / BLOCK)).alias("block"))
    blocks = rows.groupBy("shingle", "block").agg(
        F.min("n").alias("n"), F.max("rest").alias("rest"), F.min("component").alias("first"), F.max("component").alias("last")
    )
    # Similar sets are in the same band or in neighbouring ones.
    near = (F.col("y.block.band") - F.col("x.block.band")).isin(0, 1)
    several = (F.col("x.first") != F.col("y.last")) | (F.col("x.last") != F.col("y.first"))
    open_blocks = blocks.alias("x").join(blocks.alias("y"), "shingle").where(near & several & room("x", "y")).select(
        "shingle", F.col("x.block").alias("block"), F.col("y.block").alias("other")
    )
    small = rows.join(open_blocks, ["shingle", "block"]).alias("small")
    large = rows.withColumnRenamed("block", "other").alias("large")
    return (
        small.join(large, ["shingle", "other"])
        .where(F.struct("small.n", "small.node") < F.struct("large.n", "large.node"))
        .where(F.col("small.component") != F.col("large.component")).where(room("small", "large"))
        .where(~F.arrays_overlap("small.earlier", "large.earlier"))
        .select(F.col("small.node").alias("a"), F.col("large.node").alias("b")).distinct()
    )


def near_copy_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = 85
) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, its group's smallest key."""
    docs = docs.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text"))
    found = _index(docs, size, percent)
    rows, lists = found.where("pos < 0").select("node", "n", "same"), found.where("pos >= 0").select("shingle", "node", "n", "pos")
    sketches = found.where("pos < 0 and sketch is not null").select("node", "n", "sketch")
    same = rows.where("same <> node").select(F.col("node").alias("a"), F.col("same").alias("b"))
    # Each document first meets two heads only: that of most of its lists, and the first of all.
    pairs = found.where("pos >= 0").select(F.col("node").alias("a"), F.explode("heads").alias("b")).groupBy("a", "b").count()
    two = F.array_distinct(F.array(F.max_by("b", F.struct("count", "b")), F.min("b")))
    pairs = pairs.groupBy("a").agg(two.alias("b")).select("a", F.explode("b").alias("b"))
    links = same.union(_links(pairs, docs, sketches, size, percent))
    components = stored(connected_components(links), "components")

    # What is left are pairs in one list but not yet in one group.
    grouped = lists.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lists = Window.partitionBy("shingle")
    several = F.min("component").over(lists) < F.max("component").over(lists)
    earlier = Window.partitionBy("node", "n").orderBy("pos", "shingle").rowsBetween(-EARLIER, -1)
    grouped = grouped.withColumn("several", several).where("several").drop("several")
    grouped = stored(grouped.withColumn("earlier", F.collect_list("shingle").over(earlier)), "open-lists")
    more = _links(_pairs_left(grouped, percent), docs, sketches, size, percent)
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return rows.join(components, "node", "left").select(
        F.col("node").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id")
    )
