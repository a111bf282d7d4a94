"""Identify the languages of a text, word by word.

Training counts three-byte sequences of words for each language.  A word's score
for a language is the log probability of its sequences there.  The word's script
narrows the candidates: a language that is never written in a script cannot win a
word in it.  The Viterbi path over the words, with a penalty for each switch,
labels stretches of mixed-language text; the language with most letters is the
document's.

A null text, or one without any letter, is undetermined.  Rows without a language
are not learned from.  With nothing to learn from, every text is undetermined.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews.llm import words as w
from changeviews.llm.state import combined

UNDETERMINED = "und"
#: Log-probability a path loses when the language changes between two words.
SWITCH_PENALTY = 12.0
BUCKETS = 1 << 16


def _scripts() -> np.ndarray:
    """Script number by a character's first UTF-8 byte; 0 for bytes that settle nothing."""
    # First code point of each run of scripts: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic, Indic, Thai to Hangul Jamo
    starts = (0x41, 0x370, 0x400, 0x530, 0x600, 0x900, 0xE00, 0x2E80, 0xAC00)
    table = np.zeros(256, np.uint8)
    for byte in (*range(0x41, 0x5B), *range(0x61, 0x7B)):
        table[byte] = 1
    for byte in range(0xC3, 0xF0):
        point = (byte - 0xC0) << 6 if byte < 0xE0 else (byte - 0xE0) << 12 | 0x800 * (byte == 0xE0)
        table[byte] = np.searchsorted(starts, point, "right")
    return table


_SCRIPT = _scripts()
SCRIPTS = int(_SCRIPT.max()) + 1
_LETTERS = w.byte_table(bytes(b for b in range(128) if not chr(b).isalpha()), lower=True)


def _sequences(data: np.ndarray) -> np.ndarray:
    """A bucket for each byte and its two neighbours; other than letters count as a border."""
    folded = _LETTERS[data].astype(np.uint32)
    around = np.concatenate(([0], folded, [0])).astype(np.uint32)
    return ((around[:-2] * 40503 + around[1:-1] * 7919 * 256 + around[2:] * 2654435761) >> np.uint32(7)) % BUCKETS


class LanguageModel:
    """Scores of byte sequences for each language, and the scripts it is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray) -> None:
        self.languages = languages
        self.scores = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)).T.astype(np.float32).copy()
        used = scripts / np.maximum(scripts.sum(1, keepdims=True), 1) > 0.001
        used |= ~used.any(0)  # nobody's script leaves all languages in
        self.barred = np.where(used.T, 0, -1e4).astype(np.float32)

    def label(self, texts: w.Texts) -> tuple[w.Words, np.ndarray]:
        """The words of letters in each text, and each word's language number."""
        words = w.split(texts, _LETTERS)
        if not len(words.hashes):
            return words, np.zeros(0, np.int64)
        letters = self.scores[_sequences(texts.data)]
        bounds = np.stack([words.starts, words.ends], 1).ravel()
        if bounds[-1] == len(letters):
            bounds = bounds[:-1]
        scores = np.add.reduceat(letters, bounds, axis=0)[::2]
        scripts = np.maximum.reduceat(_SCRIPT[texts.data], bounds)[::2]
        return words, self._paths(scores + self.barred[scripts], words.bounds)

    def _paths(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best path through each text's words; all texts take a step at a time."""
        counts = np.diff(bounds)
        order = np.argsort(-counts, kind="stable")
        starts, counts = bounds[:-1][order], counts[order]
        active = np.searchsorted(-counts, -np.arange(counts[0]), "left")  # texts longer than each step
        came = np.empty(scores.shape, np.min_scalar_type(scores.shape[1]))
        best = scores[starts[: active[0]]].copy()
        final = np.empty(len(counts), np.int64)
        for step in range(1, counts[0] + 1):
            n = active[step] if step < counts[0] else 0
            final[n : len(best)] = best[n:].argmax(1)
            best = best[:n]
            if not n:
                break
            top = best.argmax(1)
            switched = best[np.arange(n), top] - SWITCH_PENALTY
            stay = best >= switched[:, None]
            at = starts[:n] + step
            came[at] = np.where(stay, np.arange(scores.shape[1]), top[:, None])
            best = np.where(stay, best, switched[:, None]) + scores[at]
            best -= best.max(1, keepdims=True)
        path = np.empty(len(scores), np.int64)
        state = final
        for step in range(counts[0] - 1, -1, -1):
            n = active[step]
            at = starts[:n] + step
            path[at] = state[:n]
            if step:
                state[:n] = came[at, state[:n]]
        return path


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the byte sequences of all rows of ``docs`` that have a text and a language."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    languages = sorted(row[0] for row in known.select("lang").distinct().collect())
    number = {lang: k for k, lang in enumerate(languages)}
    width = BUCKETS + SCRIPTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            owner = np.array([number[x] for x in batch.column(0).to_pylist()])
            for texts in w.runs(batch.column(1)):
                letter = _LETTERS[texts.data] != 0
                row = np.repeat(owner[texts.first : texts.first + len(texts)], np.diff(texts.offsets))[letter] * width
                counts += np.bincount(row + _sequences(texts.data)[letter], minlength=len(counts))
                counts += np.bincount(row + BUCKETS + _SCRIPT[texts.data][letter], minlength=len(counts))
        yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

    counts = combined(known.mapInArrow(count, "counts binary"), len(languages) * width, np.int64).reshape(-1, width)
    scripts = counts[:, BUCKETS:].copy()
    scripts[:, 0] = 0  # continuation bytes have no script of their own
    return LanguageModel(languages, counts[:, :BUCKETS], scripts)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct per text: ``lang``, its share of the letters as ``score``, and ``spans``.

    ``spans`` lists the stretches of one language with their byte ranges.
    """
    kind = "struct<lang:string,score:double,spans:array<struct<low:int,high:int,lang:string>>>"
    # Every byte has a score for each language, so more languages leave room for fewer bytes at once.
    run_bytes = min(w.RUN_BYTES, 8 * w.RUN_BYTES // max(1, len(model.languages)))

    @F.arrow_udf(kind)
    def languages(column: pa.Array) -> pa.Array:
        out = []
        for texts in w.runs(column, run_bytes):
            words, path = model.label(texts) if model.languages else (w.split(texts, _LETTERS), np.zeros(0, np.int64))
            for i in range(len(texts)):
                low, high = words.bounds[i], words.bounds[i + 1]
                ascii_letter = low < high and bool((texts.data[words.starts[low:high]] < 128).any())
                if not model.languages or low == high or not (ascii_letter or _has_letter(texts.text(i))):
                    out.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
                    continue
                own = path[low:high]
                share = np.bincount(own, words.ends[low:high] - words.starts[low:high], len(model.languages))
                first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                last = np.append(first[1:], high - low) - 1
                spans = [
                    {
                        "low": int(words.starts[low + a] - texts.offsets[i]),
                        "high": int(words.ends[low + b] - texts.offsets[i]),
                        "lang": model.languages[own[a]],
                    }
                    for a, b in zip(first, last, strict=True)
                ]
                best = int(share.argmax())
                out.append({"lang": model.languages[best], "score": float(share[best] / share.sum()), "spans": spans})
        span = pa.struct([("low", pa.int32()), ("high", pa.int32()), ("lang", pa.string())])
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))

    return languages(text)


def _has_letter(text: bytes) -> bool:
    return any(unicodedata.category(c)[0] == "L" for c in text.decode())
