"""Words of many texts at once, as NumPy arrays: where they start, and a 64-bit hash of each.

Used inside Spark tasks. A batch of texts becomes one byte array, so that finding and hashing
words takes a fixed number of array passes instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IN_SPACED_WORD = ~_SPACE
# Letters, digits and every byte of a non-ASCII character; ASCII punctuation separates words.
_IN_PLAIN_WORD = np.zeros(256, dtype=bool)
_IN_PLAIN_WORD[48:58] = _IN_PLAIN_WORD[65:91] = _IN_PLAIN_WORD[97:123] = True
_IN_PLAIN_WORD[128:] = True
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1024), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole of it (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def substring_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends in `data` (bytes) giving the 64-bit hash of what lies between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    inverse = _power(_BASE_INVERSE, len(data))
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a block of texts, in order."""

    n_texts: int
    text: np.ndarray  # index of the word's text within the block
    hash: np.ndarray  # 64-bit hash of the word, ASCII letters lower-cased

    def grams(self, n: int, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of each run of `n` words taken `gap` apart that lies within one text."""
        span = (n - 1) * gap
        if len(self.hash) <= span:
            return self.text[:0], self.hash[:0]
        last = len(self.hash) - span
        inside = self.text[:last] == self.text[span:]
        h = np.full(last, n * 31 + gap, np.uint64)
        for k in range(n):
            h = mix(h * np.uint64(0x100000001B3) ^ self.hash[k * gap: k * gap + last])
        return self.text[:last][inside], h[inside]


def words_of(texts: list[bytes], plain: bool = False) -> Words:
    """Words of `texts`: runs free of ASCII white space, or (`plain`) of letters and digits."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_starts = np.concatenate([[1], 1 + np.cumsum(lengths)[:-1]]) if texts else lengths
    inside = (_IN_PLAIN_WORD if plain else _IN_SPACED_WORD)[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1))
                     * _power(_BASE, len(data)), dtype=np.uint64)
    h = mix((sums[ends - 1] - sums[starts - 1]) * _power(_BASE_INVERSE, len(data))[starts])
    return Words(len(texts), np.searchsorted(text_starts, starts, side="right") - 1, h)


def blocks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """`texts` as UTF-8 in lists of about a megabyte, each with the index of its first text."""
    first, held, size = 0, [], 0
    for i, t in enumerate(texts):
        raw = t.encode("utf-8", "replace") if isinstance(t, str) else b""
        if held and size + len(raw) > BLOCK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held
