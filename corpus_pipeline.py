"""Turn raw documents into a clean, deduplicated, mixed and sharded training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
lets through, with their columns; the last adds ``shard`` and ``slot``.  Every
stage's result is written as Parquet and read back, so a lost executor costs at
most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews.llm import contamination, mixing, near_copies, quality, sharding
from changeviews.llm.state import perhaps_in, saved
from changeviews.session import fresh_dir, stored
from changeviews.sources.tables import read_table


def _row(docs: DataFrame) -> Column:
    """The whole row as one column, apart from whatever a stage computes beside it."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    statistics = saved(docs.select("doc_id", quality.rule_statistics(F.col("text")).alias("s")))
    judge = quality.fit_judge(statistics, read_table(spark, tables_dir, "labels"))
    return docs.where(judge.keeps_texts(F.col("text")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with mostly the same five-word shingles, keep the one with the smallest id.

    Ids may be null, repeated, or shared by different texts, so rows are told apart by
    numbers of their own, written down before anything refers to them.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_number"), _row(docs)), "numbered")
    groups = near_copies.near_copy_groups(rows.select("row_number", "doc.text"), key="row_number", size=5, percent=80)
    ids = rows.select("row_number", "doc.doc_id").join(groups, "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")).alias("first")
    kept = ids.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1")
    copies = stored(ids.join(kept, "component_id").where("row_number <> first.row_number").select("row_number"), "copies")
    # Most documents are surely no copies to drop, and stay where they are.
    doubtful = perhaps_in(copies)(F.col("row_number"))
    others = rows.where(doubtful).join(copies, "row_number", "left_anti")
    return rows.where(~doubtful).unionByName(others.select(*rows.columns)).select("doc.*")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up five percent or more."""
    found = contamination.item_matches(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return docs.select(_row(docs), found.alias("m")).where(~contamination.contaminated(F.col("m"))).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target weights."""
    mixed = mixing.draw_mix(docs.select(_row(docs)), "doc.doc_id", "doc.text", "doc.source", "doc.lang")
    return mixed.where("mix.drawn").select("doc.*")


def into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in 24 shards of nearly equal bytes."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    return sharding.shard_by_size(docs, 24, size, F.col("text"), F.col("doc_id"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmarks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    root = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
