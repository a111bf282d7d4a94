"""A hashed maximum-entropy language model, trained by gradient steps in every task.

Words are ordered by frequency and split into 16 classes of about equal use, each of
these into 16 again, and so on until a word has a place of its own.  A word's
probability is the product of the choices on its path.  Each choice is a softmax over
the logarithms of the parts' counted shares and of weights that hashed features select:
the class that is split, with the word before, the one before that, and both together.  So an untrained model
gives every word its counted frequency, and training adds what the words before tell.
Frequent words have short paths, so the cost of a token follows the logarithm of the
vocabulary.  Both the classes and the rows of weights grow with it.

Words too many to broadcast find their class by their hash.  The few that meet in one
share its probability by their smoothed counts, which are joined.

Training runs in rounds.  In each, every task starts from the same weights, takes
gradient steps over its part of the round's documents, and each row of weights is
averaged over the tasks that changed it.  Word counts cover all training documents.

A null text reads as empty: it has only the end token.  Rows are scored alike
whatever else they hold.  Without any training document every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews.llm import words as w
from changeviews.llm.state import combined, saved

#: Parts that a class is split into, as a power of two.
BITS = 4
WIDTH = 1 << BITS
#: Tasks that train in one round, at least; their weights are averaged.
LEARNERS = 8
#: Counts of the most frequent words go to every task; the others are joined.
BROADCAST_WORDS = 400_000
#: Tokens in one gradient step.
STEP_TOKENS = 1 << 13
END = np.uint64(0x656E64)  # the end token; no word hash is expected to equal it


def _with_ends(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, each text closed by an end token, and the texts' bounds."""
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    return tokens, words.bounds + np.arange(len(words.bounds))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (its hash) and ``count`` over all documents, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for texts in w.runs(batch.column(0)):
                found, times = np.unique(_with_ends(w.split(texts, w.LOWER))[0], return_counts=True)
                seen.append(found)
                counts.append(times)
                if sum(map(len, seen)) > 4 * len(seen[0]) + (1 << 20):
                    seen, counts = _merged(seen, counts)
        seen, counts = _merged(seen, counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen[0].view(np.int64)), pa.array(counts[0])], names=["word", "count"])

    return docs.select(text).mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _merged(seen: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    words, place = np.unique(np.concatenate(seen), return_inverse=True)
    return [words], [np.bincount(place, np.concatenate(counts), len(words)).astype(np.int64)]


@dataclass
class Vocabulary:
    """Frequent words by hash, with counts and their place in the order of frequency; totals are of all words."""

    words: np.ndarray
    counts: np.ndarray
    place: np.ndarray
    total: int
    distinct: int

    @staticmethod
    def of(counts: DataFrame) -> Vocabulary:
        total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        top = counts.orderBy(F.desc("count"), "word").limit(BROADCAST_WORDS).toArrow()
        words = top["word"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(words)
        return Vocabulary(words[order], top["count"].to_numpy().astype(np.int64)[order], order, total, distinct)

    def __post_init__(self) -> None:
        """Most look-ups end at the most frequent word of a bucket; the others search."""
        self.bucket = np.full(1 << 20, -1)
        by_rank = np.argsort(-self.place, kind="stable")
        self.bucket[self.words[by_rank] >> np.uint64(44)] = by_rank
        self._lay_paths()
        self._sent: tuple[SparkContext, Broadcast] | None = None

    def __reduce__(self) -> tuple:
        """Only the counts travel, a fifth of the whole; tasks work out the rest again."""
        return Vocabulary, (self.words, self.counts, self.place.astype(np.int32), self.total, self.distinct)

    def shared(self, context: SparkContext) -> Broadcast:
        """The vocabulary for tasks, sent once for all jobs: each executor keeps every broadcast on disk."""
        if self._sent is None or self._sent[0] is not context:
            self._sent = (context, context.broadcast(self))
        return self._sent[1]

    def _lay_paths(self) -> None:
        """A word's path is the digits, to the base of ``WIDTH``, of the share of tokens before it."""
        self.levels = 2
        smoothed = self.total + self.distinct + 1  # every word counts once more, and so do all unknown ones together
        while WIDTH**self.levels < 2 * smoothed + WIDTH:
            self.levels += 1
        ranked = np.zeros(len(self.words), np.int64)
        ranked[self.place] = self.counts + 1
        room = WIDTH**self.levels - WIDTH
        before = np.append(0, np.cumsum(ranked))
        starts = (before / smoothed * room).astype(np.int64)
        self.tail = -(-int(starts[-1]) // WIDTH)  # the first class of words that are not listed
        # A path ends where no other word goes the same way.
        starts[-1] = self.tail * WIDTH
        depth = np.ones(len(ranked), np.int64)
        for level in range(1, self.levels):
            same = np.diff(starts >> (BITS * (self.levels - level))) == 0
            depth[same | np.append(False, same[:-1])] = level + 1
        self.codes, self.depths = starts[:-1], depth
        self._count_shares(before, smoothed)

    def _count_shares(self, before: np.ndarray, smoothed: int) -> None:
        """For each class that a listed word's path splits, the logarithms of its parts' shares of all tokens."""
        levels = np.arange(self.levels)
        splits = (self.codes[:, None] >> (BITS * (self.levels - levels))) + (np.int64(1) << (BITS * levels))
        splits[levels >= self.depths[:, None]] = 1  # never asked for
        self.splits, place = np.unique(splits, return_inverse=True)
        # Words that are not listed, the last row, have to search.
        self.split_of = np.vstack([place.reshape(splits.shape), np.zeros((1, self.levels), np.int64)]).astype(np.int32)
        level = np.frexp(self.splits.astype(np.float64))[1] - 1
        level //= BITS
        inside = self.splits - (np.int64(1) << (BITS * level))
        edges = (inside[:, None] * WIDTH + np.arange(WIDTH + 1)) << (BITS * (self.levels - 1 - level))[:, None]
        tail, end = self.tail * WIDTH, WIDTH**self.levels
        mass = before[np.searchsorted(self.codes, edges)] + (smoothed - before[-1]) * np.clip((edges - tail) / (end - tail), 0, 1)
        shares = np.log(np.maximum(np.diff(mass, axis=1), 1e-6))
        # A class that only unlisted words split has equal parts.
        self.shares = np.vstack([shares - shares.max(1, keepdims=True), np.zeros((1, WIDTH))]).astype(np.float32)

    def log_shares(self, rank: np.ndarray, level: np.ndarray, split: np.ndarray) -> np.ndarray:
        """Logarithms of the shares that a class's parts have, but for a constant."""
        at = self.split_of[rank, level]
        searched = np.flatnonzero(rank < 0)
        if len(searched) and len(self.splits):
            place = np.minimum(np.searchsorted(self.splits, split[searched]), len(self.splits) - 1)
            at[searched] = np.where(self.splits[place] == split[searched], place, len(self.splits))
        return self.shares.take(at, 0)

    def tail_classes(self, tokens: np.ndarray) -> np.ndarray:
        """The class that each unlisted word belongs to."""
        part = (tokens >> np.uint64(11)).astype(np.float64) / (1 << 53)
        return self.tail + (part * (WIDTH ** (self.levels - 1) - self.tail)).astype(np.int64)

    def paths(self, tokens: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's digits as one number, and how many of them count."""
        codes, depths = self.tail_classes(tokens) * WIDTH, np.full(len(tokens), self.levels - 1)
        listed = rank >= 0
        codes[listed], depths[listed] = self.codes[rank[listed]], self.depths[rank[listed]]
        return codes, depths

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's rank by frequency, -1 if it is not listed, and its count."""
        at = self.bucket[tokens >> np.uint64(44)]
        taken = np.flatnonzero(at >= 0)
        other = taken[self.words[at[taken]] != tokens[taken]]
        place = np.minimum(np.searchsorted(self.words, tokens[other]), len(self.words) - 1)
        at[other] = np.where(self.words[place] == tokens[other], place, -1) if len(other) else place
        if not len(self.words):
            return at, np.zeros(len(tokens), np.int64)
        return np.where(at >= 0, self.place[at], -1), np.where(at >= 0, self.counts[at], 0)


class Model:
    """Rows of weights, ``WIDTH`` in each, that features select by hash."""

    def __init__(self, weights: np.ndarray, vocabulary: Vocabulary) -> None:
        self.weights, self.vocabulary = weights, vocabulary
        self.shift = np.uint64(64 - (len(weights).bit_length() - 1))

    @staticmethod
    def untrained(vocabulary: Vocabulary) -> Model:
        """Words are as probable as they are frequent; there are more weights than words."""
        rows = 1 << max(12, (vocabulary.distinct // WIDTH).bit_length())
        return Model(np.zeros((rows, WIDTH), np.float32), vocabulary)

    @staticmethod
    def contexts(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each token, hashes of the word before it in its text, of the one before that, and of both."""
        place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
        out = np.zeros((len(tokens), 3), np.uint64)
        for back in (1, 2):
            out[back:, back - 1] = tokens[:-back]
            out[place < back, back - 1] = 0
            out[:, back - 1] = w.mix(out[:, back - 1] + np.uint64(back))
        out[:, 2] = w.mix(out[:, 0] + np.uint64(3) * out[:, 1])
        return out

    def log_probabilities(
        self, contexts: np.ndarray, rank: np.ndarray, codes: np.ndarray, depths: np.ndarray, gradient: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log probability of each token's path; with rows and sums that step towards higher ones if asked."""
        first = np.cumsum(depths) - depths
        owner = np.repeat(np.arange(len(depths)), depths)
        level = np.arange(len(owner)) - first[owner]
        above = codes[owner] >> (BITS * (self.vocabulary.levels - 1 - level))
        split = (above >> BITS) + (np.int64(1) << (BITS * level))
        rows = (((contexts.take(owner, 0) ^ w.mix(split.astype(np.uint64))[:, None]) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)
        logits = self.vocabulary.log_shares(rank[owner], level, split)
        for k in range(rows.shape[1]):
            logits += self.weights.take(rows[:, k], 0)
        out, p = _softmax(logits, above & (WIDTH - 1), gradient)
        out = np.add.reduceat(out.astype(np.float64), first)
        return (out, *_by_row(rows, p)) if gradient else (out, rows[:0, 0], logits[:0])


def _put(table: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """Replace rows of ``table``, each moved as one item; like ``take``, far faster than an index along short rows."""
    whole = np.dtype((np.void, table.strides[0]))
    table.view(whole)[places, 0] = values.view(whole)[:, 0]


def _softmax(logits: np.ndarray, target: np.ndarray, gradient: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each row's target and, if asked, its derivative by the logits."""
    # Work along long columns is far faster than along short rows.
    p = np.ascontiguousarray(logits.T)
    most = p.max(0)
    p -= most
    np.exp(p, out=p)
    total = p[: WIDTH // 2] + p[WIDTH // 2 :]
    while len(total) > 1:
        total = total[::2] + total[1::2]
    at = np.arange(len(target))
    out = logits[at, target] - most - np.log(total[0])
    if not gradient:
        return out, None
    p /= -total
    p = np.ascontiguousarray(p.T)
    p[at, target] += 1
    return out, p


def _by_row(rows: np.ndarray, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the gradients of all choices that select the same row."""
    bits = rows.size.bit_length()
    ordered = np.sort((rows.ravel() << bits) + np.arange(rows.size))  # far faster than sorting places
    flat, order = ordered >> bits, ordered & ((1 << bits) - 1)
    first = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1])))
    sums = gradient.take(order[first] // rows.shape[1], 0)
    # Sums along many short runs are slow, so rows that are selected up to four times are added up together.
    times = np.diff(first, append=len(flat))
    few = np.flatnonzero((times > 1) & (times <= 4))
    rest = gradient.take(order[first[few] + 1] // rows.shape[1], 0)
    for k in (2, 3):
        more = np.flatnonzero(times[few] > k)
        _put(rest, more, rest.take(more, 0) + gradient.take(order[first[few[more]] + k] // rows.shape[1], 0))
    _put(sums, few, sums.take(few, 0) + rest)
    often = times > 4
    if often.any():
        parts = gradient.take(order[np.repeat(often, times)] // rows.shape[1], 0)
        sums[often] = np.add.reduceat(parts, np.cumsum(times[often]) - times[often], axis=0)
    return flat[first], sums


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", rounds: int = 2, rate: float = 0.15, caution: float = 3.0) -> Model:
    """Fit the weights to all documents; each is read in one of the rounds.

    A row's steps shrink with the squares of its gradients so far, which start at ``caution``:
    with more of it, contexts seen once or twice change less.
    """
    context = docs.sparkSession.sparkContext
    known = vocabulary.shared(context)
    model = Model.untrained(vocabulary)
    shape = model.weights.shape
    # Every task sends all weights, so each gets at least as many tokens as there are weights.
    tasks = max(LEARNERS, vocabulary.total // (rounds * model.weights.size))
    for turn in range(rounds):
        start = context.broadcast(model.weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Model(start.value.copy(), known.value)
            squares = np.full(shape, caution, np.float32)
            for batch in batches:
                for texts in w.runs(batch.column(0)):
                    tokens, bounds = _with_ends(w.split(texts, w.LOWER))
                    rank = known.value.look_up(tokens)[0]
                    codes, depths = known.value.paths(tokens, rank)
                    contexts = Model.contexts(tokens, bounds)
                    for low in range(0, len(tokens), STEP_TOKENS):
                        part = slice(low, low + STEP_TOKENS)
                        _, rows, sums = own.log_probabilities(contexts[part], rank[part], codes[part], depths[part], gradient=True)
                        past = squares.take(rows, 0)
                        past += sums * sums
                        _put(squares, rows, past)
                        sums *= rate
                        sums /= np.sqrt(past, out=past)
                        sums += own.weights.take(rows, 0)
                        _put(own.weights, rows, sums)
            own.weights -= start.value
            changed = own.weights.any(1).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"change": [own.weights.tobytes() + changed.tobytes()]})

        part = docs.where(F.pmod(F.xxhash64(F.lit("turn"), text), F.lit(rounds)) == turn).select(text).coalesce(tasks)
        change = combined(part.mapInArrow(learn, "change binary"), shape[0] * (WIDTH + 1), np.float32)
        start.destroy()
        times = np.maximum(change[shape[0] * WIDTH :], 1)
        model = Model(model.weights + change[: shape[0] * WIDTH].reshape(shape) / times[:, None], vocabulary)
    return model


def _tail_counts(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each class of unlisted words: ``words`` with counts, and ``all``, the sum of smoothed counts."""
    known = vocabulary.shared(counts.sparkSession.sparkContext)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(0).to_numpy().view(np.uint64)
            batch = batch.append_column("class", pa.array(known.value.tail_classes(tokens)))
            yield batch.filter(pa.array(known.value.look_up(tokens)[0] < 0))

    placed = counts.select("word", "count").mapInArrow(place, "word bigint, count bigint, class bigint")
    return placed.groupBy("class").agg(
        F.collect_list(F.struct("word", "count")).alias("words"), (F.sum(F.col("count") + 1) + 1).alias("all")
    )


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without the text, with a struct ``lm`` of log10 probabilities and token counts.

    ``lm`` has ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    by smoothed word counts alone, and ``score`` by the model.
    """
    context = docs.sparkSession.sparkContext
    known, weights = vocabulary.shared(context), context.broadcast(model.weights)
    base = np.log10(vocabulary.total + vocabulary.distinct + 1)
    kind = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double,unlisted:array<struct<word:bigint,class:bigint>>>"
    listing = pa.struct([("word", pa.int64()), ("class", pa.int64())])

    @F.arrow_udf(kind)
    def read(column: pa.Array) -> pa.Array:
        own, parts = Model(weights.value, known.value), []
        for texts in w.runs(column):
            tokens, bounds = _with_ends(w.split(texts, w.LOWER))
            rank, count = known.value.look_up(tokens)
            codes, depths = known.value.paths(tokens, rank)
            contexts = Model.contexts(tokens, bounds)
            logs = np.concatenate([
                own.log_probabilities(*(x[low : low + STEP_TOKENS] for x in (contexts, rank, codes, depths)))[0]
                for low in range(0, len(tokens), STEP_TOKENS)
            ]) / np.log(10)
            own_count = np.log10(count + 1.0)
            first = bounds[:-1]
            unlisted = rank < 0
            rare = tokens[unlisted]
            rare = pa.StructArray.from_arrays([pa.array(rare.view(np.int64)), pa.array(known.value.tail_classes(rare))], fields=list(listing))
            ends = np.cumsum(np.add.reduceat(unlisted.astype(np.int64), first))
            parts.append(pa.StructArray.from_arrays(
                [
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                    pa.array(np.add.reduceat(own_count - base, first)),
                    pa.array(np.add.reduceat(logs, first)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), rare),
                ],
                names=["n_tokens", "n_known", "base_score", "score", "unlisted"],
            ))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
            ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
            ("unlisted", pa.list_(listing)),
        ]))

    others = [c for c in docs.columns if c != text]
    rows = saved(docs.select(F.struct(*others).alias("row"), read(text).alias("lm"))).withColumn("at", F.monotonically_increasing_id())
    count = F.coalesce(F.get(F.filter("words", lambda x: x.word == F.col("unlisted.word")), F.lit(0))["count"], F.lit(0))
    more = (
        rows.select("at", F.explode("lm.unlisted").alias("unlisted")).groupBy("at", "unlisted").agg(F.count("*").alias("times"))
        .withColumn("class", F.col("unlisted.class")).join(_tail_counts(counts, vocabulary), "class", "left")
        .select("at", "times", count.alias("count"), F.log10(F.coalesce("all", F.lit(1)).cast("double")).alias("all"))
        .groupBy("at").agg(
            F.sum(F.when(F.col("count") > 0, F.col("times"))).alias("known"),
            F.sum(F.col("times") * F.log10(F.col("count") + 1.0)).alias("log"), F.sum(F.col("times") * F.col("all")).alias("all"),
        )
    )
    log, seen = F.coalesce("log", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return rows.join(more, "at", "left").select(
        "row.*",
        F.struct(
            "lm.n_tokens",
            (F.col("lm.n_known") + seen).alias("n_known"),
            (F.col("lm.base_score") + log).alias("base_score"),
            (F.col("lm.score") + log - F.coalesce("all", F.lit(0.0))).alias("score"),
        ).alias("lm"),
    )
