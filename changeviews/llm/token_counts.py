"""Count the tokens of whole texts without encoding them whole.

A pre-token is a run of spaces with what follows it up to the next space, or a line
break with what follows it.  The tokenizer never joins characters across these cuts, so a
text has as many tokens as its pre-tokens together.  The job counts pre-tokens over the
table, splits each different one into pieces once, and joins the numbers of pieces back to
the frequencies that documents have of them.

A few hundred thousand pre-tokens make up most of any corpus.  Their numbers of pieces
go to every task, where documents look them up; only the rarer ones are joined through a
shuffle, and as each of those is rare, no key is hot.

A null or empty text has no tokens.  Repeated rows are counted each on their own.  A table
needs some column besides the text; one named ``count`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews.llm import words as w
from changeviews.session import fresh_dir

#: Pre-tokens whose numbers of pieces are sent to every task, at most; 12 bytes each.
FREQUENT = 1 << 19
#: Bytes of text whose pre-tokens are told apart at once.
RUN_BYTES = 16 << 20
#: Pre-tokens encoded at once.
CHUNK = 1 << 15
SPACE, LINE_BREAK, MARK = 0x20, 0x0A, "▁"


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def check_model(model: bytes) -> None:
    """Raise ``ValueError`` if a piece could join characters across the cuts between pre-tokens."""
    pieces = _processor(model)
    for piece in map(pieces.id_to_piece, range(pieces.get_piece_size())):
        if "\n" in piece or MARK in piece.lstrip(MARK):
            raise ValueError(f"the tokenizer joins characters across words: {piece!r}")


def _pre_tokens(texts: w.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of all pre-tokens, and for each text its first one.

    The tokenizer puts a space before each text that isn't empty, and so does this.
    """
    filled = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], SPACE)
    offsets = texts.offsets + np.concatenate(([0], np.cumsum(filled)))
    opens = data == SPACE
    opens[1:] &= data[:-1] != SPACE
    # The mark that stands for a space inside the tokenizer may also be in a text.
    marks = (data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81)
    opens[3:] &= ~marks
    opens |= data == LINE_BREAK
    opens[offsets[:-1][filled]] = True
    starts = np.flatnonzero(opens)
    return data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    flat = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)]
    ).cast(pa.binary())


def _vocabulary(texts: DataFrame, model) -> DataFrame:
    """Each different ``pre_token`` with its ``hash``, how often it occurs (``n``) and its number of ``pieces``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in w.runs(batch.column(0), RUN_BYTES):
                data, starts, ends, _ = _pre_tokens(run)
                _, first, times = np.unique(w.hash_spans(data, starts, ends), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([_strings(data, starts[first], ends[first]), pa.array(times)], names=["pre_token", "n"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _processor(model.value)
        # A line break keeps the space that the tokenizer puts first apart from the pre-token.
        extra = len(tokenizer.encode("\n"))
        for batch in batches:
            for low in range(0, len(batch), CHUNK):
                part = batch.slice(low, CHUNK)
                found = part["pre_token"].to_pylist()
                ids = tokenizer.encode(["\n" + text.decode() for text in found], num_threads=1)
                data, ends = np.frombuffer(b"".join(found), np.uint8), np.cumsum([len(text) for text in found])
                hashes = w.hash_spans(data, np.append(0, ends[:-1]), ends)
                pieces = np.fromiter(map(len, ids), np.int64, len(ids)) - extra
                yield pa.RecordBatch.from_arrays(
                    [part["pre_token"], pa.array(hashes.view(np.int64)), part["n"], pa.array(pieces)],
                    names=["pre_token", "hash", "n", "pieces"],
                )

    counted = texts.mapInArrow(count, "pre_token binary, n bigint").groupBy("pre_token").agg(F.sum("n").alias("n"))
    path = fresh_dir(texts.sparkSession, "pre-tokens")
    counted.mapInArrow(split, "pre_token binary, hash bigint, n bigint, pieces bigint").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _least_frequent(vocabulary: DataFrame) -> int:
    """From how many occurrences on a pre-token counts as frequent, so that at most ``FREQUENT`` do."""
    tally = vocabulary.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.count("*").alias("n"), F.min("n").alias("least"))
    total, least = 0, np.iinfo(np.int64).max
    for row in tally.orderBy(F.desc("step")).collect():
        total += row["n"]
        if total > FREQUENT:
            break
        least = row["least"]
    return int(least)


def count_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``count``: its ``n_bytes`` and ``n_tokens``."""
    spark = docs.sparkSession
    check_model(model)
    vocabulary = _vocabulary(docs.select(F.col(text)), spark.sparkContext.broadcast(model))
    least = _least_frequent(vocabulary)
    top = vocabulary.where(F.col("n") >= least).select("hash", "pieces").toArrow()
    hashes = top["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = spark.sparkContext.broadcast((hashes[order], top["pieces"].to_numpy()[order].astype(np.int32)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = frequent.value
        for batch in batches:
            for run in w.runs(batch["text"], RUN_BYTES):
                data, starts, ends, bounds = _pre_tokens(run)
                different, first, which = np.unique(w.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
                place = np.minimum(np.searchsorted(known, different), max(0, len(known) - 1))
                found = known[place] == different if len(known) else np.zeros(len(different), bool)
                sums = np.append(0, np.cumsum(np.where(found, pieces[place], 0)[which] if len(known) else np.zeros(len(which), np.int64)))
                # What is left are the frequencies of rarer pre-tokens in each text.
                rare = np.flatnonzero(~found[which])
                owner = np.searchsorted(bounds, rare, "right") - 1
                pairs, times = np.unique(owner * len(different) + which[rare], return_counts=True)
                chosen = first[pairs % max(1, len(different))]
                entries = pa.StructArray.from_arrays([_strings(data, starts[chosen], ends[chosen]), pa.array(times)], ["pre_token", "times"])
                cuts = np.searchsorted(pairs, np.arange(len(run) + 1) * len(different)) if len(different) else np.zeros(len(run) + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].slice(run.first, len(run)), pa.array(np.diff(run.offsets)), pa.array(np.diff(sums[bounds])),
                        pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), entries),
                    ],
                    names=["row", "n_bytes", "known", "rare"],
                )

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, "count")]).alias("row")
    rows = docs.select(rest, F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    path = fresh_dir(spark, "token-counts")
    counted = rows.mapInArrow(look_up, f"row {kind}, n_bytes bigint, known bigint, rare array<struct<pre_token:binary,times:bigint>>")
    counted.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    counted = spark.read.parquet(path)
    joined = counted.select("number", F.inline("rare")).join(vocabulary.where(F.col("n") < least).select("pre_token", "pieces"), "pre_token")
    joined = joined.groupBy("number").agg(F.sum(F.col("times") * F.col("pieces")).alias("joined"))
    total = F.col("known") + F.coalesce("joined", F.lit(0))
    return counted.join(joined, "number", "left").select("row.*", F.struct("n_bytes", total.alias("n_tokens")).alias("count"))
