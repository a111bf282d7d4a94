"""Store token ids of documents as raw binary blocks with a minimal perfect hash index.

Documents are encoded in the order of their keys and written as blocks of ids, a few
thousand documents each.  Every block carries its own index: a hash function
without collisions or gaps sends each key of the block to one slot, which holds the
document's offset and length and a fingerprint that turns away keys the block does
not have.  Looking a document up takes the same few steps however many there are.

A store is a Parquet folder, one row per block:

* ``shard`` and ``block``: order of the blocks; ``first`` and ``last``: their range of keys
* ``ids``: the ids of all documents as little-endian unsigned 16- or 32-bit integers
  (``width`` bytes each), every document closed by the end id
* ``keys``, ``lengths``: 64-bit keys and 32-bit id counts in stored order
* ``seeds``, ``slots``: the hash function's seed for each bucket, and for each slot
  the document's place, offset in ids and fingerprint

A null text is stored as empty.  Rows that share a key are all stored; look-ups find the
first.  Rows with a null key come first, with ``first`` null, and can't be looked up.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeviews.llm import words as w

BLOCK_IDS = 1 << 20
BUCKET_KEYS = 4
#: Bytes of text whose pieces are told apart at once.
RUN_BYTES = 16 << 20
#: Pieces whose ids a worker keeps for later texts; others are encoded again.
KNOWN_PIECES = 1 << 21
_SLOT = np.dtype([("place", "<i4"), ("offset", "<i4"), ("print", "<u4")])
_BLOCKS = (
    "shard int, block int, first bigint, last bigint, width int, n_ids bigint, "
    "ids binary, keys binary, lengths binary, seeds binary, slots binary"
)


class PieceEncoder:
    """Encode texts piece by piece, each different piece once for as long as it is kept.

    A byte-level tokenizer never joins what a single space separates, so a text's ids
    are those of its pieces in a row, each piece with the space before it.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # Hashes of known pieces in order; each one's ids are a span of the pool.
        self.known, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, f"<u{self.width}")

    @staticmethod
    def _cuts(data: np.ndarray) -> np.ndarray:
        """Spaces with a character on both sides that is surely no white space."""
        plain = (data > 0x20) & (data < 0x7F)
        two_bytes = (data >= 0xC3) & (data < 0xE0)  # leads a letter, not one of the rare spaces
        before = plain.copy()
        before[1:] |= two_bytes[:-1]
        return np.flatnonzero((data[1:-1] == 0x20) & before[:-2] & (plain | two_bytes)[2:]) + 1

    def encode(self, texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        data, offsets = texts.data, texts.offsets
        starts = w.distinct(np.concatenate([self._cuts(data), offsets[:-1][np.diff(offsets) > 0]]))
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first, place = np.unique(w.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.searchsorted(self.known, hashes, "right") == at)
        sizes, pool = self._encode_pieces(data, starts[first[new]], ends[first[new]])
        pool = np.concatenate([self.pool, pool])
        slots = at[new]
        known = np.insert(self.known, slots, hashes[new])
        begins = np.insert(self.begins, slots, len(self.pool) + np.cumsum(sizes) - sizes)
        lengths = np.insert(self.sizes, slots, sizes)
        if len(known) <= KNOWN_PIECES:
            self.known, self.begins, self.sizes, self.pool = known, begins, lengths, pool
        piece = np.searchsorted(known, hashes)[place]
        sizes = lengths[piece]
        done = np.cumsum(sizes)
        out = pool[np.arange(sizes.sum()) + np.repeat(begins[piece] - (done - sizes), sizes)]
        totals = np.concatenate(([0], done))[np.searchsorted(starts, offsets)]
        return out, np.diff(totals)

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the ids of all in a row."""
        raw = data.tobytes()
        pieces = [raw[low:high].decode() for low, high in zip(starts.tolist(), ends.tolist(), strict=True)]
        lengths, pool = [np.zeros(0, np.int64)], [np.zeros(0, f"<u{self.width}")]
        for low in range(0, len(pieces), 1 << 15):  # an encoding takes far more memory than its ids
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(pieces[low : low + (1 << 15)], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            pool.append(np.fromiter(chain.from_iterable(ids), pool[0].dtype, int(lengths[-1].sum())))
        return np.concatenate(lengths), np.concatenate(pool)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder that the tasks of a Python worker share, with the pieces they have met."""
    return PieceEncoder(tokenizer_json)


def build_index(keys: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket seeds and slots of a minimal perfect hash over the different ``keys``."""
    keys, place = np.unique(keys, return_index=True)
    n = len(keys)
    slots = np.zeros(n, _SLOT)
    hashed = w.mix(keys.view(np.uint64))
    bucket = (hashed % np.uint64(max(1, n // BUCKET_KEYS))).astype(np.int64)
    seeds = np.zeros(max(1, n // BUCKET_KEYS), "<u4")
    free = np.ones(n, bool)
    order = np.argsort(bucket, kind="stable")
    members = np.split(order, np.cumsum(np.bincount(bucket, minlength=len(seeds)))[:-1])
    for b in sorted(range(len(seeds)), key=lambda b: -len(members[b])):
        own, seed = members[b], 0
        while len(own):
            tries = np.arange(seed, seed + 64, dtype=np.uint64)
            to = (w.mix(hashed[own][None] + tries[:, None] * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)
            apart = np.diff(np.sort(to, axis=1), axis=1).all(1) if len(own) > 1 else True
            good = np.flatnonzero(free[to].all(1) & apart)
            if len(good):
                seeds[b], to = seed + good[0], to[good[0]]
                free[to] = False
                slots["place"][to], slots["offset"][to] = place[own], offsets[place[own]]
                slots["print"][to] = hashed[own] >> np.uint64(32)
                break
            seed += 64
    return seeds, slots


def find_all(keys: np.ndarray, seeds: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots that the keys are sent to, and whether the fingerprints there are theirs."""
    hashed = w.mix(keys.astype(np.int64).view(np.uint64))
    if not len(slots):
        return np.zeros(len(keys), _SLOT), np.zeros(len(keys), bool)
    seed = seeds[(hashed % np.uint64(len(seeds))).astype(np.int64)].astype(np.uint64)
    found = slots[(w.mix(hashed + seed * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(len(slots))).astype(np.int64)]
    return found, found["print"] == hashed >> np.uint64(32)


def find(key: int, seeds: np.ndarray, slots: np.ndarray) -> tuple[int, int] | None:
    """The place and offset of a key's document, or None for a key that is not there."""
    (slot,), (there,) = find_all(np.array([key], np.int64), seeds, slots)
    return (int(slot["place"]), int(slot["offset"])) if there else None


def _offsets(row: dict, keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each document of a block starts and how many ids it has, by the block's index.

    Repeats of a key follow the document that the index finds; null keys, which it doesn't
    hold, are counted off from the block's start.
    """
    walked = np.cumsum(lengths) - lengths
    if row["last"] is None:
        return walked, lengths
    first = np.searchsorted(keys, keys)
    slots, there = find_all(keys, np.frombuffer(row["seeds"], "<u4"), np.frombuffer(row["slots"], _SLOT))
    if not there.all():
        raise ValueError(f"the index of block {row['block']} in shard {row['shard']} lacks keys that the block holds")
    after = np.arange(len(keys)) - first
    return slots["offset"] + walked - walked[first], lengths[slots["place"] + after]


def write_store(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` and write them to ``path`` in ascending order of ``key``."""
    setting = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(setting.value)
        shard, number = TaskContext.get().partitionId(), 0
        waiting: list[tuple[int | None, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            keys = np.array([k for k, _ in waiting if k is not None], np.int64)
            lengths = np.array([len(ids) for _, ids in waiting], "<u4")
            offsets = np.cumsum(lengths) - lengths
            nulls = len(waiting) - len(keys)
            seeds, slots = build_index(keys, offsets[nulls:])
            slots["place"] += nulls
            first, last = (int(keys[0]), int(keys[-1])) if len(keys) else (None, None)
            values = [
                shard, number, None if nulls else first, last, encoder.width, int(lengths.sum()),
                np.concatenate([ids for _, ids in waiting]).tobytes(),
                np.concatenate([np.zeros(nulls, np.int64), keys]).astype("<i8").tobytes(), lengths.tobytes(),
                seeds.tobytes(), slots.tobytes(),
            ]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds, strict=True)], names=names)

        size = 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for texts in w.runs(batch.column(1), RUN_BYTES):
                ids, counts = encoder.encode(texts)
                for k, part in enumerate(np.split(ids, np.cumsum(counts)[:-1]), texts.first):
                    if waiting and (size + len(part) >= BLOCK_IDS or (waiting[-1][0] is None) != (keys[k] is None)):
                        yield block()
                        waiting, size, number = [], 0, number + 1
                    waiting.append((keys[k], np.append(part, np.array([end_id], part.dtype))))
                    size += len(part) + 1
        if waiting:
            yield block()

    names = [field.split()[0] for field in _BLOCKS.split(", ")]
    by_name = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    kinds = [by_name[field.split()[1]] for field in _BLOCKS.split(", ")]
    ordered = docs.select(F.col(key).cast("bigint"), F.col(text)).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Each key's ids are found through the hash index; one that lacks a stored key is an error.
    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    order = Window.orderBy("shard")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", (F.sum("n").over(order) - F.col("n")).alias("base"))
    within = Window.partitionBy("shard").orderBy("block")
    starts = blocks.select("shard", "block", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("offset")).join(shards, "shard")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                keys = np.frombuffer(row["keys"], "<i8")
                starts, lengths = _offsets(row, keys, lengths)
                sums = [zlib.crc32(ids[at : at + n]) for at, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
                named = np.full(len(lengths), row["last"] is not None)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(lengths), row["shard"], np.int32)), pa.array(np.full(len(lengths), row["block"], np.int32)),
                        pa.array(keys, mask=~named),
                        pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64()),
                    ],
                    names=["shard", "block", "key", "at", "n_tokens", "ids_crc32"],
                )

    found = blocks.select("shard", "block", "last", "width", "ids", "keys", "lengths", "seeds", "slots").mapInArrow(
        documents, "shard int, block int, key bigint, at bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return found.join(starts, ["shard", "block"]).select(
        "key", (F.col("base") + F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def fetch(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``key`` and ``ids`` of the stored documents with the given keys, through the blocks' indexes."""
    wanted = sorted(set(keys))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                seeds, slots = np.frombuffer(row["seeds"], "<u4"), np.frombuffer(row["slots"], _SLOT)
                lengths, ids = np.frombuffer(row["lengths"], "<u4"), np.frombuffer(row["ids"], f"<u{row['width']}")
                low, high = np.searchsorted(wanted, row["first"]), np.searchsorted(wanted, row["last"], "right")
                found = [(key, at) for key in wanted[low:high] if (at := find(key, seeds, slots))]
                parts = [ids[offset : offset + lengths[place]].astype(np.int64) for _, (place, offset) in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key for key, _ in found], pa.int64()), pa.array(parts, pa.list_(pa.int64()))], names=["key", "ids"]
                )

    low, high = (wanted[0], wanted[-1]) if wanted else (0, -1)
    near = spark.read.parquet(path).where((F.col("first") <= high) & (F.col("last") >= low))
    return near.select("first", "last", "width", "ids", "lengths", "seeds", "slots").mapInArrow(
        look, "key bigint, ids array<bigint>"
    ).dropDuplicates(["key"])
