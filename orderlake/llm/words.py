"""Words of a whole column of texts at once, as numpy arrays.

Arrow hands a task its texts as one block of UTF-8 bytes.  Word bounds, word
hashes and sums per text come from a few passes over that block, so the cost
of a word does not include a Python object.  Blocks are cut between texts to
``BLOCK_BYTES``; only a single text longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# Bytes that belong to a word.  Bytes of 0x80 and above are parts of non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (one-to-one)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(n: int, way: str) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2**64."""
    if len(_powers[way]) < n:
        base = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


class Block:
    """Some texts as one run of bytes, with hashes of any stretch of it."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        """data: the bytes; text i is data[bounds[i]:bounds[i + 1]]."""
        self.data = LOWER[data] if lower else data
        self.bounds = bounds
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the stretches, equal for equal bytes."""
        if self._sums is None:
            n = len(self.data)
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * _power(n, "up")
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        value = (self._sums[ends] - self._sums[starts]) * _power(len(self.data) + 1, "down")[starts]
        return mix(value + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of each text (one more at the end)."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = word_bytes[self.data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        opens[cuts] = inside[1:-1][cuts]
        closes[cuts - 1] = inside[1:-1][cuts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return sums(flags, self.bounds)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each i."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item of bounds[0]..bounds[-1], the group it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def grams(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words, and the run bounds of each text.

    Run j of text i starts at word ``bounds[i] + j``.
    """
    counts = np.maximum(np.diff(bounds) - (k - 1), 0)
    runs = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(runs[-1]) + np.repeat(bounds[:-1] - runs[:-1], counts)
    value = np.zeros(len(at), np.uint64)
    for i in range(k):
        value = value * np.uint64(0x2545F4914F6CDD1D) + hashes[at + i]
    return mix(value), runs


def stretches(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at the words ``first``, at one step a run whatever its size."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _power(len(hashes), "up"), dtype=np.uint64)])
    return mix((sums[first + size] - sums[first]) * _power(len(hashes) + 1, "down")[first])


def repeated(keys: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Flags the items whose key occurs again in the same group, the first one included."""
    own = keys ^ mix(group.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = np.zeros(len(own) + 1, bool)
    same[1:-1] = own[order][1:] == own[order][:-1]
    flags = np.zeros(len(own), bool)
    flags[order] = same[1:] | same[:-1]
    return flags


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Block]]:
    """Cut a string array into blocks: (number of the first text, block). Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    bounds = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, n)
        yield first, Block(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], lower)
        first = last
