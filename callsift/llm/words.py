"""Words and word shingles of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space.  Its hash is a polynomial
over a table of random bytes' values, computed for all words of a batch with a
few array operations instead of one Python call a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPACES = b" \t\n\v\f\r"
_SEGMENT = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (splitmix64's last steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C13
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP = _powers(_BASE, 2 * _SEGMENT)
_DOWN = _powers(pow(_BASE, -1, 2**64), 2 * _SEGMENT)


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  # uint64
    text: np.ndarray    # index of the text that holds the word
    starts: np.ndarray  # first byte in ``data``
    ends: np.ndarray
    data: np.ndarray    # the texts' bytes, each followed by a line feed
    bounds: np.ndarray  # text i is data[bounds[i] : bounds[i + 1] - 1]

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.bounds) - 1)


def split_words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none, data, bounds)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + _SEGMENT, side="right")))
        n = int(ends[upto - 1] - low)
        up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n), _DOWN)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data[low:low + n]] * up[:n], out=sums[1:])
        a, b = starts[at:upto] - low, ends[at:upto] - low
        hashes[at:upto] = (sums[b] - sums[a]) * down[a]
        at = upto
    return Words(mix(hashes), np.searchsorted(bounds, starts, side="right") - 1, starts, ends, data, bounds)


def _fold(hashes: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    out = hashes[first] + np.uint64(k)
    for j in range(1, k):
        out = out * np.uint64(_BASE) + hashes[first + j]
    return mix(out)


def shingles(words: Words, k: int = 5, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and first word index of each run of ``k`` words within a text.

    With ``short``, a text of fewer than ``k`` words, but one at least, has one
    shingle of all its words.
    """
    n = len(words.hashes)
    first = np.flatnonzero(words.text[:max(0, n - k + 1)] == words.text[k - 1:])
    found = [(_fold(words.hashes, first, k), words.text[first], first)]
    if short:
        counts = words.counts
        begin = np.cumsum(counts) - counts
        for c in range(1, k):
            of = np.flatnonzero(counts == c)
            found.append((_fold(words.hashes, begin[of], c), of, begin[of]))
    if len(found) == 1:
        return found[0]
    hashes, text, first = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable") if any(len(x[0]) for x in found[1:]) else slice(None)
    return hashes[order], text[order], first[order]


def utf8(column) -> list[bytes]:
    """The texts of an Arrow string column in UTF-8; a null is empty."""
    import pyarrow as pa

    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def portions(texts: list[bytes], most: int = 4 << 20, count: int = 10_000):
    """The texts in lists of at most ``count`` texts and ``most`` bytes, or one text; an empty list if there are none.

    Array work needs many times the memory of its texts, so it is done by portion.
    """
    some, size = [], 0
    for t in texts:
        if some and (size + len(t) > most or len(some) == count):
            yield some
            some, size = [], 0
        some.append(t)
        size += len(t)
    yield some
