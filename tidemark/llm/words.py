"""Words, their hashes and word windows of whole batches of texts, computed on the UTF-8 bytes.

Bytes of multi-byte characters are all 0x80 or above, so splitting words at
ASCII separators gives the same words on bytes as on characters. A batch is
handled in blocks of a few MB; a single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that similar inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fold_ascii(is_word: np.ndarray) -> np.ndarray:
    """Values per byte: 0 for separators, else a random number that A-Z share with a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * ODD) | np.uint64(1)
    values[65:91] = values[97:123]
    return np.where(is_word, values, np.uint64(0))


SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
FOLDED = fold_ascii(~SPACES)
EXACT = np.where(SPACES, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * ODD) | np.uint64(1))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(length, base, np.uint64), np.full(length, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, offsets of the texts, bytes) of about ``size`` bytes; null texts are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


class Words:
    """The words of a block: ``starts`` and ``ends`` in bytes, ``hashes``, and each text's ``first`` word."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, values: np.ndarray):
        n = len(data)
        symbols = values[data]
        inside = symbols != 0
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = _powers(1 << max(21, (n + 1).bit_length()))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * up[:n], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + ODD)
        self.first = np.searchsorted(self.starts, offsets)

    def windows(self, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and the index of each run's first word.

        With ``short``, a text of fewer words gives one run of all of them.
        """
        counts = np.diff(self.first)
        stop = np.repeat(self.first[1:], counts)
        n = len(self.hashes)
        at = np.arange(n)
        whole = at + size <= stop
        if short:
            whole |= at == np.repeat(self.first[:-1], counts)
        at, stop = at[whole], stop[whole]
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        found = np.zeros(len(at), np.uint64)
        for k in range(size):
            found = (found ^ (found >> np.uint64(29))) * ODD + np.where(at + k < stop, padded[at + k], np.uint64(0))
        return mix(found), at
