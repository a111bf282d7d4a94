"""Find benchmark items in documents with a generalised suffix automaton.

The normalised words of all test items go into one automaton.  Reading a
document word by word, it knows at every word how long the longest run of words
is that ends there and occurs in some item.  Wherever that length reaches a
window of an item, the window's words are hit.  Spans of hit words can be cut
out, and documents with too many of them removed.

Most stretches of a document cannot match: a match needs every pair of
neighbouring words to be neighbours in some item as well.  Such stretches are
skipped for whole batches at once.

The test items are a set that someone states, not a corpus.  They are read in
blocks of bounded size, each with an automaton of its own, so their number is
not limited by the memory of a task.

Rows: null texts have no words, hit nothing, and as items match nothing; items
of the same text both count.  Items with a null id are found but not listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews.llm import words as w

WINDOW_WORDS = 13
#: Bytes of text handled at once.
RUN_BYTES = 1 << 20
#: Words of test items in one automaton.
BLOCK_WORDS = 500_000


class ItemAutomaton:
    """A suffix automaton over the words of many items, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int) -> None:
        """``items``: id and word hashes of each item or part of an item."""
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.found: dict[int, set] = {}  # by state: items that have its window
        self.short: dict[int, list[tuple[int, str | None]]] = {}  # by state: whole shorter items
        items = [(name, item) for name, item in items if len(item)]
        for _, item in items:
            last = 0
            for word in item.tolist():
                last = self._extend(last, word)
        for name, item in items:
            if len(item) < window:
                state, _ = self._read(item.tolist(), len(item))[-1]
                self.short.setdefault(state, []).append((len(item), name))
            else:
                for state, length in self._read(item.tolist(), window):
                    if length == window:
                        self.found.setdefault(state, set()).add(name)
        self.least = min((min(len(item), window) for _, item in items), default=window)
        pairs = [item[:-1] * np.uint64(3) + item[1:] for _, item in items if len(item) > 1]
        self.pairs = np.unique(np.concatenate(pairs or [np.zeros(0, np.uint64)]))
        self.words = np.unique(np.concatenate([item for _, item in items] or [np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[w.mix(self.pairs) >> np.uint64(44)] = True

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the state ``last`` of the item being read."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            below = self.next[at][word]
            self.link[new] = below if self.length[below] == self.length[at] + 1 else self._split(at, word, below)
        else:
            self.link[new] = 0
        return new

    def _split(self, at: int, word: int, old: int) -> int:
        """Give the shorter runs of ``old`` a state of their own."""
        new = self._state(self.length[at] + 1, dict(self.next[old]))
        self.link[new], self.link[old] = self.link[old], new
        while at != -1 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(-1)
        self.length.append(length)
        return len(self.next) - 1

    def _read(self, words: list[int], most: int | None = None) -> list[tuple[int, int]]:
        """After each word: the state of the longest run ending there, and its length.

        ``most`` keeps the run to so many words.
        """
        state, length, out = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if most is not None and length > most:
                length = most
            if most is not None:
                while self.length[self.link[state]] >= length > 0:
                    state = self.link[state]
            out.append((state, length))
        return out

    def hits(self, words: w.Words) -> Iterator[tuple[int, int, set]]:
        """Runs of words that are windows of items: first word, end, ids of the items."""
        n = len(words.hashes)
        if not n or not len(self.words):
            return
        pairs = np.zeros(n, np.uint64)
        pairs[:-1] = words.hashes[:-1] * np.uint64(3) + words.hashes[1:]
        joined = np.zeros(n, bool)  # this word and the next one are neighbours in an item
        at = np.flatnonzero(self.maybe[w.mix(pairs) >> np.uint64(44)])
        joined[at] = np.isin(pairs[at], self.pairs)
        joined[-1] = False
        ends = words.bounds[1:][words.counts > 0]
        joined[ends - 1] = False
        first = np.flatnonzero(~np.concatenate(([False], joined[:-1])))
        last = np.flatnonzero(~joined) + 1
        long = last - first >= self.least
        for low, high in zip(first[long].tolist(), last[long].tolist(), strict=True):
            part = words.hashes[low:high].tolist()
            for k, (state, length) in enumerate(self._read(part), low + 1):
                if not length:
                    continue
                up = state
                while up > 0:
                    for size, name in self.short.get(up, ()):
                        if size <= length:
                            yield k - size, k, {name}
                    if length >= self.window and self.length[self.link[up]] < self.window <= self.length[up]:
                        yield k - self.window, k, self.found.get(up, set())
                    up = self.link[up]


def _blocks(items: DataFrame, key: str, text: str, window: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Items as word hashes, in blocks; longer ones are cut into parts that share a window less one word."""
    block, size = [], 0
    for row in items.select(F.col(key).cast("string"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        for texts in w.runs(pa.array([row[1]])):
            hashes = w.split(texts, w.ALPHANUMERIC).hashes
            for low in range(0, max(1, len(hashes) - window + 1), BLOCK_WORDS):
                part = hashes[low : low + BLOCK_WORDS + window - 1]
                if block and size + len(part) > BLOCK_WORDS:
                    yield block
                    block, size = [], 0
                block.append((row[0], part))
                size += len(part)
    yield block


def item_matches(
    text: Column, items: DataFrame, key: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS
) -> Column:
    """A struct per text: ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``spans``.

    ``spans`` has the byte ranges of the hit stretches, ``items_sha256`` a digest
    of the found items' ids, sorted as text and joined by commas.
    """
    context = items.sparkSession.sparkContext
    automata = [context.broadcast(ItemAutomaton(block, window)) for block in _blocks(items, key, item_text, window)]
    kind = "struct<n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,spans:array<struct<low:int,high:int>>>"

    @F.arrow_udf(kind)
    def matches(column: pa.Array) -> pa.Array:
        counts, hit, found, spans = [], [], [], []
        for texts in w.runs(column, RUN_BYTES):
            words = w.split(texts, w.ALPHANUMERIC)
            flags = np.zeros(len(words.hashes) + 1, bool)
            names: list[set] = [set() for _ in range(len(texts))]
            for automaton in automata:
                for low, high, items in automaton.value.hits(words):
                    flags[low:high] = True
                    names[int(np.searchsorted(words.bounds, low, "right")) - 1] |= items
            counts += words.counts.tolist()
            sums = np.concatenate(([0], np.cumsum(flags)))
            hit += (sums[words.bounds[1:]] - sums[words.bounds[:-1]]).tolist()
            for i, items in enumerate(names):
                found.append(sorted(name for name in items if name is not None))
                spans.append(_stretches(words, flags, i, int(texts.offsets[i])) if items or hit[len(found) - 1] else [])
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(hit, pa.int64()),
                pa.array([len(x) for x in found], pa.int64()),
                pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in found], pa.string()),
                pa.array(spans, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))),
            ],
            names=["n_words", "n_hit", "n_items", "items_sha256", "spans"],
        )

    return matches(text)


def _stretches(words: w.Words, flags: np.ndarray, i: int, start: int) -> list[dict[str, int]]:
    low, high = words.bounds[i], words.bounds[i + 1]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags[low:high], [False])).astype(np.int8)))
    return [
        {"low": int(words.starts[low + a] - start), "high": int(words.ends[low + b - 1] - start)}
        for a, b in edges.reshape(-1, 2)
    ]


def contaminated(found: Column, percent: int = 5) -> Column:
    """Whether hit words make up at least ``percent`` of a text's words."""
    return (found.n_hit > 0) & (100 * found.n_hit >= percent * found.n_words)


def without_spans(text: Column, found: Column) -> Column:
    """The text without its hit stretches."""
    data = F.encode(text, "UTF-8")
    kept = F.aggregate(
        found.spans,
        F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("kept")),
        lambda done, span: F.struct(
            span.high.alias("at"),
            F.concat(done.kept, F.substring(data, done.at + 1, span.low - done.at)).alias("kept"),
        ),
    )
    return F.when(F.size(found.spans) == 0, text).otherwise(
        F.decode(F.concat(kept.kept, F.substring(data, kept.at + 1, F.length(data))), "UTF-8")
    )
