"""Mix sources to target weights by iterative proportional fitting.

A training mix is stated as marginals: how many of all tokens should come from
each source, each language and each topic.  The corpus has token counts for every
combination.  Raking scales them along one marginal after the other until all
three hold, and the ratio of the fitted to the actual count is each
combination's sampling weight.  Documents are then drawn with probabilities in
proportion to it.

Documents carry no topic, so one is found for each: topic words are words that
about one document in twenty uses, and a document's topic is the one it uses most.

Nulls count as a value of their own in each marginal; a null text has no tokens
and is drawn with its group's probability.  Repeated rows are drawn alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews.llm import words as w
from changeviews.llm.state import combined, saved

TOPICS = 16
#: Bytes of text handled at once.
RUN_BYTES = 1 << 20
TOPIC_SHARE = 0.05
_WORDS = 1 << 20


def _topic_words(docs: DataFrame, text: str) -> np.ndarray:
    """Hashed words whose share of documents is nearest to ``TOPIC_SHARE``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(_WORDS + 1, np.int64)
        for batch in batches:
            found[-1] += len(batch)
            for texts in w.runs(batch.column(0), RUN_BYTES):
                words = w.split(texts, w.ALPHANUMERIC)
                pairs = w.distinct(words.owner * _WORDS + (words.hashes >> np.uint64(44)).astype(np.int64))
                found[:-1] += np.bincount(pairs % _WORDS, minlength=_WORDS)
        yield pa.RecordBatch.from_pydict({"found": [found.tobytes()]})

    found = combined(docs.select(text).mapInArrow(count, "found binary"), _WORDS + 1, np.int64)
    nearest = np.argsort(np.abs(found[:-1] - TOPIC_SHARE * found[-1]), kind="stable")[:TOPICS]
    return np.sort(nearest[found[nearest] > 0])


def tokens_and_topic(docs: DataFrame, text: str = "text") -> Column:
    """A struct per text: ``tokens``, its number of words, and ``topic``, null without topic words."""
    chosen = _topic_words(docs, text)
    number = np.full(_WORDS, -1)
    number[chosen] = np.arange(len(chosen))

    @F.arrow_udf("struct<tokens:bigint,topic:int>")
    def read(column: pa.Array) -> pa.Array:
        tokens, topics = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for texts in w.runs(column, RUN_BYTES):
            words = w.split(texts, w.ALPHANUMERIC)
            topic = number[(words.hashes >> np.uint64(44)).astype(np.int64)]
            at = topic >= 0
            uses = np.bincount(words.owner[at] * TOPICS + topic[at], minlength=len(texts) * TOPICS).reshape(-1, TOPICS)
            tokens.append(words.counts)
            topics.append(np.where(uses.any(1), uses.argmax(1), -1))
        topic = np.concatenate(topics)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(tokens)), pa.array(topic.astype(np.int32), mask=topic < 0)], names=["tokens", "topic"]
        )

    return read(F.col(text))


def flattened(counts: np.ndarray, power: float) -> np.ndarray:
    """Shares between the actual ones (power 1) and equal ones (power 0)."""
    raised = np.where(counts > 0, np.maximum(counts, 1e-9) ** power, 0)
    return raised / max(raised.sum(), 1e-9)


def _share(counts: np.ndarray, axis: int) -> np.ndarray:
    """The part of all tokens that each value of an axis has."""
    return counts.sum(tuple(a for a in range(counts.ndim) if a != axis)) / max(counts.sum(), 1e-9)


def rake(counts: np.ndarray, targets: list[np.ndarray], most: float, rounds: int = 2000) -> np.ndarray:
    """Weights up to ``most`` for the cells of ``counts`` that bring each axis to its target shares.

    A cell at the limit stays there while the others make up for it, so the
    shares hold whenever any weights within the limit meet them.
    """
    free = np.ones(counts.shape)
    total = counts.sum()
    for _ in range(rounds):
        off = 0.0
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(counts.ndim) if a != axis)
            have = (np.minimum(free, most) * counts).sum(others)
            factor = np.where(have > 0, target * total / np.maximum(have, 1e-9), 1.0)
            off = max(off, np.abs(factor - 1)[target > 0].max(initial=0))
            free = np.minimum(free * np.expand_dims(factor, others), 1e30)
        if off < 1e-6:
            break
    return np.minimum(free, most)


def fitted_weights(counts: np.ndarray, targets: list[np.ndarray]) -> np.ndarray | None:
    """Weights that meet all targets with the lowest maximum, or None if the targets contradict each other.

    Documents are drawn with their weight's share of the maximum, so the lowest
    one keeps most of the corpus.
    """

    def met(most: float) -> np.ndarray | None:
        weights = rake(counts, targets, most)
        near = all(np.allclose(_share(weights * counts, a), t, rtol=1e-3, atol=1e-9) for a, t in enumerate(targets))
        return weights if near and np.isclose((weights * counts).sum(), counts.sum(), rtol=1e-3) else None

    best = met(np.inf)
    if best is None or not counts.any():
        return best
    low, high = 1.0, float(best[counts > 0].max())
    while high > 1.01 * low:
        middle = (low * high) ** 0.5
        found = met(middle)
        if found is None:
            low = middle
        else:
            best, high = found, middle
    return np.minimum(best, high)


def sampling_rates(cells: DataFrame, power: float = 0.8, targets: dict[str, dict] | None = None) -> DataFrame:
    """``source``, ``lang``, ``topic`` and ``rate``, the probability to draw their documents.

    ``cells`` has the three columns and ``tokens``, one row for each combination:
    as many as the stated marginals multiply to, whatever the number of documents.

    ``targets`` gives the wanted shares of a column's values, such as
    ``{"lang": {"en": 0.7, "de": 0.3}}``; values that it leaves out are not drawn.
    Columns without targets come closer to equal shares by ``power``.
    """
    names, targets = ("source", "lang", "topic"), targets or {}
    if unknown := set(targets) - set(names):
        raise ValueError(f"targets are for {', '.join(names)}, not for {', '.join(sorted(unknown))}")
    rows = cells.collect()
    values = [list(dict.fromkeys([*(row[name] for row in rows), *targets.get(name, {})])) for name in names]
    counts = np.zeros([max(1, len(v)) for v in values])
    places = [tuple(values[axis].index(row[name]) for axis, name in enumerate(names)) for row in rows]
    for place, row in zip(places, rows, strict=True):
        counts[place] = row["tokens"]
    shares = [flattened(_share(counts, axis), power) for axis in range(3)]
    for axis, name in enumerate(names):
        if name in targets:
            stated = np.array([targets[name].get(value, 0) for value in values[axis]], float)
            shares[axis] = stated / stated.sum()
    weights = fitted_weights(counts, shares) if counts.any() else np.ones(counts.shape)
    if weights is None and targets:
        raise ValueError("no weights meet all targets: some values have no documents, or only together with others")
    if weights is None:  # columns depend on each other; shares of flattened combinations can always be met
        joint = flattened(counts, power)
        weights = fitted_weights(counts, [_share(joint, axis) for axis in range(3)])
    top = max((weights[place] for place in places if counts[place] or not counts.any()), default=1.0)
    rates = [(*(row[name] for name in names), float(min(1.0, weights[place] / top))) for place, row in zip(places, rows, strict=True)]
    kind = cells.select(*names).schema.add("rate", "double")
    return cells.sparkSession.createDataFrame(rates, kind)


def draw_mix(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang",
    targets: dict[str, dict] | None = None,
) -> DataFrame:
    """``docs`` with a struct ``mix``: tokens, topic, sampling ``rate`` and whether the document is ``drawn``.

    ``targets`` are the wanted shares, as for ``sampling_rates``.
    """
    marked = docs.withColumn("mix", tokens_and_topic(docs, text))
    names = [F.col(source).alias("source"), F.col(lang).alias("lang"), F.col("mix.topic").alias("topic")]
    cells = saved(marked.groupBy(*names).agg(F.sum("mix.tokens").alias("tokens")))
    rates = {tuple(row[:3]): row["rate"] for row in sampling_rates(cells, targets=targets).collect()}
    name = F.to_json(F.struct(*names))
    listed = cells.select(F.to_json(F.struct("source", "lang", "topic")), "source", "lang", "topic").collect()
    table = F.create_map(*[F.lit(x) for row in listed for x in (row[0], rates[tuple(row[1:])])]) if listed else F.lit(None)
    rate = F.element_at(table, name) if listed else F.lit(None).cast("double")
    chance = F.pmod(F.xxhash64(F.lit("mix"), key, text), F.lit(1 << 40)) / float(1 << 40)
    return marked.withColumn(
        "mix", F.struct("mix.tokens", "mix.topic", rate.alias("rate"), (chance < rate).alias("drawn"))
    )
