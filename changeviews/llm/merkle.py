"""A manifest of a dataset: a tree of digests that proves what each row held.

Rows are leaves of one tree for each group (a source, say), in a stated order.  Every
run of three nodes becomes their parent, whose digest covers the digests of its
children; the tops of all groups are in turn the leaves of one more tree, with the
root of the dataset.

The manifest stores each inner node once, as a record from its digest to the digests of
its children.  Records are kept in segments of six levels under the segment's topmost
digest.  To prove leaves, requests start from the root: the digits of a leaf's rank, to
the base of three, say which child to follow, and the children passed over are
collected.  All requests below one segment go through it together, so a request costs
one look-up for every 729-fold growth of the table.  The path found is turned round, to
run from the leaf to the root.

Rows with a null group form a group of their own, which comes first.  Null fields have
a digest of their own kind, and repeated rows each get a leaf.  An empty table has no root.  A column named ``proof`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeviews.llm.state import saved

#: Nodes that share a parent, and levels of the tree that are stored together.
RUN = 3
SEGMENT_LEVELS = 6
SEGMENT = RUN**SEGMENT_LEVELS

_RECORDS = "array<struct<digest:string,children:array<string>>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes and its text, ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Manifest:
    """``leaves`` (input columns, ``tree``, ``width``, ``pos``, ``digest``), ``tops`` of all trees and node ``records``."""

    leaves: DataFrame
    tops: DataFrame
    records: DataFrame
    levels: int
    root: str | None


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Each node with its gapless ``pos`` in its tree and the tree's ``width``.

    Ranges are sorted apart from each other, so neither a tree nor a group of equal rows has to fit one task.
    """
    by = ["tree", *order, "alike"]
    ranges = nodes.withColumn("alike", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    rows = saved(
        ranges.drop("alike").withColumns({"range": F.spark_partition_id(), "number": F.monotonically_increasing_id()})
    )
    parts = rows.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "range", "first", F.sum("n").over(tree).alias("width"),
        (F.sum("n").over(tree.orderBy("range")) - F.col("n")).alias("before"),
    )
    pos = F.col("before") + F.col("number") - F.col("first")
    return rows.join(parts, ["tree", "range"]).select(*nodes.columns, "width", pos.alias("pos"))


def _height(width: Column) -> Column:
    """Levels that a segment climbs in a row of ``width`` nodes."""
    return sum(((width > RUN**k).cast("int") for k in range(SEGMENT_LEVELS)), F.lit(0))


def _parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The topmost digest of every segment, and its records."""
    for batch in batches:
        tops, found = [], []
        for nodes, height in zip(batch["nodes"].to_pylist(), batch["height"].to_pylist(), strict=True):
            records = []
            for _ in range(height):
                runs = [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]
                nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
                records += [{"digest": d, "children": run} for d, run in zip(nodes, runs, strict=True)]
            tops.append(nodes[0])
            found.append(records)
        kind = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
        columns = [batch["tree"], batch["width"], batch["pos"], pa.array(tops, pa.string()), pa.array(found, kind)]
        yield pa.RecordBatch.from_arrays(columns, names=["tree", "width", "pos", "digest", "records"])


def _grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Hash ``nodes`` until each tree has one left: these, all records, and the number of segments on a path."""
    widest = nodes.agg(F.coalesce(F.max("width"), F.lit(0))).first()[0]
    records, levels = None, 0
    while levels == 0 or widest > 1:
        node = F.struct((F.col("pos") % SEGMENT).alias("place"), "digest")
        segments = nodes.groupBy("tree", "width", F.expr(f"pos div {SEGMENT}").alias("pos")).agg(
            F.array_sort(F.collect_list(node))["digest"].alias("nodes")
        )
        segments = segments.select(
            "tree", F.expr(f"(width + {SEGMENT - 1}) div {SEGMENT}").alias("width"), "pos", "nodes", _height(F.col("width")).alias("height")
        )
        hashed = saved(segments.mapInArrow(_parents, f"tree string, width bigint, pos bigint, digest string, records {_RECORDS}"))
        found = hashed.where(F.size("records") > 0).select("digest", "records")
        records = found if records is None else records.union(found)
        nodes, levels, widest = hashed.drop("records"), levels + 1, -(-widest // SEGMENT)
    return nodes.select("tree", "digest"), records, levels


def build(rows: DataFrame, group: Column, order: list[str], digest: Column) -> Manifest:
    """The manifest of ``rows``, whose ``digest`` are leaves in the given order within each ``group``."""
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    keys = {f"by{i}": F.col(f"row.`{c}`") for i, c in enumerate(order)}
    leaves = _placed(rows.select(row, named.alias("tree"), digest.alias("digest")).withColumns(keys), [*keys]).drop(*keys)
    subroots, records, levels = _grown(leaves)
    upper = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest"), ["row"])
    top, upper_records, upper_levels = _grown(upper)
    records = saved(records.union(upper_records).dropDuplicates(["digest"]))
    root = top.first()
    none = F.array().cast("array<struct<left:string,right:string>>")
    tops = _descend(upper, top.select("tree", "digest", none.alias("steps")), records, upper_levels)
    tops = saved(tops.select(F.col("row").alias("tree"), "digest", "steps"))
    return Manifest(leaves, tops, records, levels, root["digest"] if root else None)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lead every request of a segment from its top to the wanted node, by the digits of its place."""
    for batch in batches:
        for i in range(len(batch)):
            part = batch.slice(i, 1)
            wanted = part["wanted"].flatten()
            children = {r["digest"]: r["children"] for r in part["records"][0].as_py() or ()}
            above = [(s["left"], s["right"]) for s in part["steps"][0].as_py()]
            top, height = part["digest"][0].as_py(), part["height"][0].as_py()
            found, steps = [], []
            for place in wanted.field("place").to_pylist():
                node, path = top, []
                for level in reversed(range(height)):
                    run, digit = children[node], place // RUN**level % RUN
                    path.append(("".join(run[:digit]), "".join(run[digit + 1 :])))
                    node = run[digit]
                found.append(node)
                steps += path[::-1]
                steps += above
            sides = [pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)]
            ends = pa.array(range(0, len(steps) + 1, height + len(above)) if steps else [0] * (len(found) + 1), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part["tree"][0].as_py()] * len(found), pa.string()), wanted.field("pos"), pa.array(found, pa.string()),
                    pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, fields=list(_STEP))), wanted.field("row"),
                ],
                names=["tree", "pos", "digest", "steps", "row"],
            )


def _descend(requests: DataFrame, tops: DataFrame, records: DataFrame, levels: int) -> DataFrame:
    """Per request (``tree``, ``width``, ``pos``, ``row``) its node's ``digest`` and the ``steps`` from there to the top."""
    reached = tops.withColumn("pos", F.lit(0).cast("bigint"))
    for level in reversed(range(levels)):
        size = SEGMENT**level
        row = F.col("row") if level == 0 else F.lit(None).cast("int").alias("row")
        nodes = requests.select(
            "tree", F.expr(f"(width + {size - 1}) div {size}").alias("width"), F.expr(f"pos div {size}").alias("pos"), row
        )
        nodes = nodes if level == 0 else nodes.distinct()
        wanted = nodes.groupBy("tree", "width", F.expr(f"pos div {SEGMENT}").alias("segment")).agg(
            F.collect_list(F.struct((F.col("pos") % SEGMENT).alias("place"), "pos", "row")).alias("wanted")
        )
        found = (
            wanted.withColumnRenamed("segment", "pos").join(reached.select("tree", "pos", "digest", "steps"), ["tree", "pos"])
            .join(records, "digest", "left")
            .select("tree", "digest", "steps", "records", "wanted", _height(F.col("width")).alias("height"))
        )
        result = T.StructType.fromDDL("tree string, pos bigint, digest string, steps array<struct<left:string,right:string>>")
        reached = found.mapInArrow(_follow, result.add("row", nodes.schema["row"].dataType))
    return reached


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The input columns of ``leaves`` (all of the manifest's by default) with ``proof``.

    ``proof`` has the ``leaf`` and ``subroot`` digests and ``steps``: for each level, from
    the leaf up to the root, the digests ``left`` and ``right`` of the node in its run.
    """
    found = _descend(manifest.leaves if leaves is None else leaves, manifest.tops, manifest.records, manifest.levels)
    tops = manifest.tops.select("tree", F.col("digest").alias("subroot"))
    proof = F.struct(F.col("digest").alias("leaf"), "subroot", "steps").alias("proof")
    kept = [F.col(f"row.`{c}`") for c in found.schema["row"].dataType.names if c != "proof"]
    return found.join(tops, "tree").select(*kept, proof)


def siblings_digest(steps: Column) -> Column:
    """One digest of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its siblings; only the untouched row leads to the stored root."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
