"""Whole-batch word splitting and hashing on UTF-8 bytes, in numpy.

The operators that work on words read texts as Arrow batches and need, for
millions of words, an integer that identifies each word.  Splitting and hashing
run over the bytes of many texts at once instead of word by word.

A word is a maximal run of bytes that a 256-entry table does not map to 0; the
table also folds case.  All bytes of a non-ASCII character count as word bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once: bounds the scratch arrays whatever the length of a text.
BLOCK_BYTES = 1 << 20
#: Bytes of text handled at once; one longer text makes a run of its own.
RUN_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Byte to byte: 0 for separators, ``A-Z`` folded to lower case if asked."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 255  # a NUL byte is an ordinary character; no UTF-8 text has byte 255
    table[list(separators)] = 0
    return table


SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
PLAIN = byte_table(SPACES, lower=False)
LOWER = byte_table(SPACES, lower=True)
#: Letters, digits and all non-ASCII characters make words; the rest separates.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of them can serve as a bucket number."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending; faster than hashing them."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _grown_powers(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are ascending and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        high = ends[last - 1]
        power, inverse = _grown_powers(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=sums[1:])
        begin = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[begin]) * inverse[begin]
        first = last
    return mix(out)


@dataclass
class Texts:
    """A run of texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


@dataclass
class Words:
    """Words of a run of texts in order; those of text i are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """For each word, the text it is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """The texts of a string column in runs of bounded size; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last


def split(texts: Texts, table: np.ndarray) -> Words:
    """The words of each text."""
    data = table[texts.data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = data != 0
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
    opens[cuts] = inside[cuts]
    closes = inside[:-1] & ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, texts.offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they are all in its text."""
    n = len(words.hashes)
    whole = np.arange(n) + size <= np.repeat(words.bounds[1:], words.counts)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        out[: n - k] = out[: n - k] * np.uint64(_BASE) + words.hashes[k:]
    return mix(out), whole
