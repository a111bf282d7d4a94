"""Quality rules whose joint statistics an isolation forest judges.

Fixed rules catch documents that are far too short or mostly repeat themselves.
Everything between is judged by how unusual a document's rule statistics are
together: an isolation forest separates rows by random splits, and rows that
few splits isolate are anomalies.  Labelled rows set the score beyond which a
document is rejected.

Nulls: a null text has no words and fails the base rules.  Repeated rows are
judged alike.  Without labelled rows of both kinds the forest rejects nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews.llm import words as w

#: Bytes of text counted at once.
RUN_BYTES = 1 << 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bins of the anomaly score, which lies between 0 and 1, for calibration.
SCORE_BINS = 1000


def _repeated(texts: w.Texts, words: w.Words) -> np.ndarray:
    """Words of each text inside a three-word window that the text has twice or more."""
    hashes, whole = w.windows(words, 3)
    owner = words.owner
    at = np.flatnonzero(whole)
    keys = w.mix(hashes[at] + owner[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(hashes), bool)
    twice[at[order[1:][same]]] = True
    twice[at[order[:-1][same]]] = True
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]
    return np.bincount(owner[covered], minlength=len(texts))


def _counts(texts: w.Texts) -> list[np.ndarray]:
    words = w.split(texts, w.PLAIN)
    data = texts.data
    characters = texts.count(((data & 0xC0) != 0x80) & (w.PLAIN[data] != 0))
    repeats, lines = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i in range(len(texts)):
        filled = [line for line in texts.text(i).split(b"\n") if line.strip()]
        lines[i] = len(filled)
        repeats[i] = len(filled) - len(set(filled))
    return [
        words.counts, characters, texts.count(_SYMBOLS[data]), repeats, _repeated(texts, words), lines,
    ]


def rule_statistics(text: Column) -> Column:
    """A struct of the counts in ``COUNTS`` for each text."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    def statistics(column: pa.Array) -> pa.Array:
        parts = [_counts(texts) for texts in w.runs(column, RUN_BYTES)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[k] for p in parts] or [np.zeros(0)]).astype(np.int64)) for k in range(len(COUNTS))],
            names=list(COUNTS),
        )

    return statistics(text)


def base_failed(s: Column) -> Column:
    """Under 50 words, or over half of the words in repeated windows."""
    return (s.n_words < 50) | (100 * s.n_repeat_words > 50 * s.n_words)


def features(s: Column) -> Column:
    """The statistics as rates, so that long and short documents compare.

    Word length and symbols saturate: past ten characters a word, or one symbol
    in three words, more of them says nothing new.  Repeated words are left to
    the base rules.
    """
    words = F.greatest(s.n_words, F.lit(1)).cast("double")
    return F.array(
        F.least(s.word_chars / words / 10, F.lit(1.0)),
        F.least(3 * s.n_symbols / words, F.lit(1.0)),
        s.n_dup_lines / F.greatest(s.n_lines, F.lit(1)),
    )


@dataclass
class IsolationForest:
    """Random split trees as arrays: node k tests a feature, leaves repeat themselves."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    roots: np.ndarray
    levels: int
    sample: int

    @staticmethod
    def fit(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        """Each tree cuts the box from ``low`` to ``high`` at random until its ``sample`` rows are apart.

        Cuts cover the whole box, not just where the sample lies: regions that
        usual documents leave empty are then cut off after few splits.
        """
        random = np.random.default_rng(seed)
        levels = max(1, int(np.ceil(np.log2(max(2, sample)))))
        nodes: list[tuple[int, float, int, float]] = []

        def grow(part: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> int:
            at = len(nodes)
            nodes.append((0, np.inf, at, level + _expected_depth(len(part))))
            wide = np.flatnonzero(high > low)
            if len(part) > 1 and level < levels and len(wide):
                feature = int(random.choice(wide))
                cut = random.uniform(low[feature], high[feature])
                below, above = high.copy(), low.copy()
                below[feature] = above[feature] = cut
                left = part[:, feature] <= cut
                nodes[at] = (feature, cut, grow(part[left], low, below, level + 1), grow(part[~left], above, high, level + 1))
            return at

        size = min(sample, len(rows))
        roots = [grow(rows[random.choice(len(rows), size, replace=False)], low, high, 0) for _ in range(trees)]
        feature, cut, first, second = (np.array(x) for x in zip(*nodes, strict=True))
        leaf = np.isinf(cut)
        child = np.stack([first, np.where(leaf, first, second)], 1).astype(np.int64)
        return IsolationForest(feature.astype(np.int64), cut, child, np.where(leaf, second, 0.0), np.array(roots), levels, size)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher means isolated by fewer splits than usual."""
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.levels):
                node = self.child[node, (rows[at_row, self.feature[node]] > self.cut[node]).astype(int)]
            total += self.depth[node]
        return 2.0 ** (-total / len(self.roots) / max(_expected_depth(self.sample), 1e-9))


def _expected_depth(n: int) -> float:
    """Mean depth of a failed search in a binary search tree of n keys."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class Judge:
    """A fitted forest with the score from which on documents are rejected."""

    forest: IsolationForest | None
    threshold: float

    def score(self, s: Column) -> Column:
        """The anomaly score of each document's rule statistics."""
        forest = self.forest

        @F.arrow_udf("double")
        def anomaly(rates: pa.Array) -> pa.Array:
            if forest is None or not len(rates):
                return pa.array(np.zeros(len(rates)))
            return pa.array(forest.score(_matrix(rates)))

        return anomaly(features(s))

    def keeps(self, s: Column) -> Column:
        """True for documents that pass the base rules and look usual enough."""
        return ~base_failed(s) & (self.score(s) < self.threshold)


    def keeps_texts(self, text: Column) -> Column:
        """``keeps`` of the texts' own statistics, in one pass over them."""
        judge = self

        @F.arrow_udf("boolean")
        def kept(column: pa.Array) -> pa.Array:
            out = [np.zeros(0, bool)]
            for texts in w.runs(column, RUN_BYTES):
                s = dict(zip(COUNTS, (np.asarray(x, float) for x in _counts(texts)), strict=True))
                words = np.maximum(s["n_words"], 1)
                rates = np.column_stack(
                    [
                        np.minimum(s["word_chars"] / words / 10, 1), np.minimum(3 * s["n_symbols"] / words, 1),
                        s["n_dup_lines"] / np.maximum(s["n_lines"], 1),
                    ]
                )
                score = judge.forest.score(rates) if judge.forest else np.zeros(len(rates))
                failed = (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
                out.append(~failed & (score < judge.threshold))
            return pa.array(np.concatenate(out))

        return kept(text)


def _matrix(rates: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(rates, pa.ChunkedArray):
        rates = rates.combine_chunks()
    return rates.flatten().to_numpy(zero_copy_only=False).reshape(len(rates), -1)


def fit_judge(
    statistics: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    trees: int = 100,
    sample: int = 256,
    good_weight: float = 10.0,
) -> Judge:
    """Grow the forest from good documents and calibrate its threshold.

    ``statistics`` has ``key`` and the struct ``s``; ``labels`` has ``key`` and
    ``quality`` (1 good, 0 bad).  The trees share ``trees * sample`` rows labelled
    good, which a hash draws from all of them, and cut the range that all
    documents span.  The threshold weighs every labelled row: losing a share of
    the good ones counts ``good_weight`` times as much as keeping that share of
    the bad ones.
    """
    usable = statistics.where(~base_failed(F.col("s"))).withColumn("rates", features(F.col("s")))
    labelled = usable.join(labels.select(key, "quality").where(F.col("quality").isin(0, 1)), key)
    drawn = (
        labelled.where("quality = 1").select(F.xxhash64(F.lit(7), key, "rates").alias("h"), "rates")
        .orderBy("h", "rates").limit(trees * sample).toArrow()["rates"]
    )
    if not len(drawn):
        return Judge(None, 1.0)
    rows = _matrix(drawn)
    edges = usable.select(
        *[f(F.col("rates")[k]) for f in (F.min, F.max) for k in range(rows.shape[1])]
    ).first()
    low, high = np.array(edges, float).reshape(2, -1)
    judge = Judge(IsolationForest.fit(rows, low, high, trees, sample, seed=1), 1.0)
    at_least = np.zeros((2, SCORE_BINS + 1))
    bins = labelled.groupBy("quality", F.floor(judge.score(F.col("s")) * SCORE_BINS).alias("bin")).count()
    for row in bins.collect():
        at_least[row["quality"], row["bin"]] = row["count"]
    at_least = at_least[:, ::-1].cumsum(1)[:, ::-1]
    if at_least[:, 0].all():
        bad, good = at_least / at_least[:, :1]
        gain = bad - good_weight * good
        best = np.flatnonzero(gain >= gain.max() - 1e-9)
        judge.threshold = (best[0] + best[-1]) / 2 / SCORE_BINS
    return judge
