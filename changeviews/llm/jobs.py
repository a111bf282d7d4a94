"""Ready-to-run jobs over the text tables of a folder, one for each operator.

Each function takes ``(spark, tables_dir)`` and works on whole tables:
``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews.llm import (
    chat, contamination, html_text, language, maxent, merkle, mixing, near_copies, quality, sharding, token_counts,
    token_store, vector_codes,
)
from changeviews.llm.state import saved
from changeviews.session import fresh_dir
from changeviews.sources.tables import read_table


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Place all documents in shards of nearly equal bytes, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.xxhash64(text).alias("copies"),
    )
    placed = sharding.shard_by_size(docs, shards, F.col("size"), F.col("copies"), F.col("doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language; one document in five is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out(5, 0).alias("held_out"))
    model = language.learn_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.identify(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.size("found.spans").alias("n_spans")
    )


def document_token_ids(
    spark: SparkSession, tables_dir: str, tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids as a binary store, then describe what it holds."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        setting = file.read()
    path = fresh_dir(spark, "token-store")
    token_store.write_store(read_table(spark, tables_dir, "documents"), path, setting, end_id=0)
    return token_store.read_documents(spark, path).withColumnRenamed("key", "doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh and draw documents so that sources, languages and topics come closer to equal shares."""
    mixed = mixing.draw_mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text"))
    return mixed.select("doc_id", "source", "lang", "mix.*")


def page_texts(spark: SparkSession, tables_dir: str, field: html_text.Field | None = None) -> DataFrame:
    """Extract the main text of every web page.

    Pages that mark their article train the field.  Where the table has none, pass
    a ``field`` that ``html_text.learn_field`` made from other pages.
    """
    pages = read_table(spark, tables_dir, "pages")
    text = html_text.main_text(F.col("html"), field or html_text.learn_field(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose four-word shingles are at least 85 percent the same."""
    return near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by quality rules and their joint statistics."""
    docs = read_table(spark, tables_dir, "documents")
    statistics = saved(docs.select("doc_id", quality.rule_statistics(F.col("text")).alias("s")))
    judge = quality.fit_judge(statistics, read_table(spark, tables_dir, "labels"))
    s = F.col("s")
    return statistics.select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
        quality.base_failed(s).alias("base_failed"), judge.keeps(s).alias("kept"), judge.score(s).alias("anomaly"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items whose words occur in each document."""
    docs = read_table(spark, tables_dir, "documents")
    found = contamination.item_matches(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", found.alias("m")).select(
        "doc_id", "m.n_words", "m.n_hit", "m.n_items", "m.items_sha256",
        contamination.contaminated(F.col("m")).alias("contaminated"), "m.spans",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model; one in seven is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", _held_out(7, 2).alias("held_out"))
    training = docs.where("not held_out")
    counts = saved(maxent.count_words(training))
    vocabulary = maxent.Vocabulary.of(counts)
    model = maxent.train(training, vocabulary)
    return maxent.score(docs, counts, vocabulary, model).select(
        "doc_id", "held_out", "lm.n_tokens", "lm.n_known", F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        "lm.base_score", "lm.score",
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Rebuild and render conversations from their events; describe what reading the result gives back."""
    back = chat.read_back(chat.render(chat.fold_events(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the manifest of the whole table, half of them after dropping their line breaks.

    Only documents that are as they were lead to the stored root.
    """
    docs = read_table(spark, tables_dir, "documents")
    stripped = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    digests = [merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), t) for t in (F.col("text"), stripped)]
    rows = docs.select("doc_id", "source", digests[0].alias("leaf"), digests[1].alias("now"))
    manifest = merkle.build(rows, F.col("source"), ["doc_id", "leaf"], F.col("leaf"))
    steps = F.col("proof.steps")
    root = F.lit(manifest.root)
    return merkle.prove(manifest).withColumn("folded_root", merkle.folded(F.col("now"), steps)).select(
        "doc_id", "proof.leaf", "proof.subroot", root.alias("root"), merkle.siblings_digest(steps).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"),
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count every document's tokens and tell which documents exceed a context of ``limit`` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer), "rb") as file:
        model = file.read()
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return counted.select("doc_id", "count.*", (F.col("count.n_tokens") > limit).alias("over_limit"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings to eight-byte codes, with the error of each and of each label."""
    codes, books = vector_codes.compress(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", ["label"])
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.text_digest()).alias("codebooks_sha256")
    )
