"""Words of whole texts as numpy arrays, for the operators that count or hash them.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  These bytes never occur inside a
longer UTF-8 character, so words are found on the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Letters and digits (all bytes above ASCII among them), marks, and white space.
KIND = np.full(256, 2, np.uint8)
KIND[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = 1
KIND[SPACE] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts are handled this many bytes at a time (or one text, if longer), which
# bounds the memory of a task whatever the size of its Arrow batches.
BLOCK_BYTES = 1 << 18
BLOCK_TEXTS = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MUL = np.uint64(0xBF58476D1CE4E5B9)
_MUL2 = np.uint64(0x94D049BB133111EB)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= _MUL  # in place from here on, on an array of its own
    x ^= x >> np.uint64(27)
    x *= _MUL2
    x ^= x >> np.uint64(31)
    return x


class TextBlock:
    """Some consecutive texts: their bytes, and where each text starts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data  # followed by eight spare bytes
        self.bounds = bounds

    @property
    def n(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "TextBlock":
        """The same texts with A-Z in lower case."""
        return TextBlock(LOWER[self.data], self.bounds)

    def split(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of bytes that are not separators."""
        size = int(self.bounds[-1])
        gap = separator[self.data[:size]]
        first, last = ~gap, ~gap
        first[1:] &= gap[:-1]
        last[:-1] &= gap[1:]
        edges = self.bounds[:-1][np.diff(self.bounds) > 0]
        first[edges] = ~gap[edges]
        before = edges[edges > 0] - 1
        last[before] = ~gap[before]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the index of its text."""
        starts, ends = self.split(SPACE)
        return starts, ends, self.text_of(starts)

    def tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``words``, but a run of marks is a token of its own."""
        kind = KIND[self.data[:int(self.bounds[-1])]]
        change = np.ones(len(kind) + 1, bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[self.bounds] = True
        edges = np.flatnonzero(change)
        kept = kind[edges[:-1]] > 0
        starts = edges[:-1][kept]
        return starts, edges[1:][kept], self.text_of(starts)

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(starts, self.bounds))
        return np.repeat(np.arange(self.n), counts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end."""
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        left = ends - starts
        out = mix(left.astype(np.uint64) + _ODD)
        at, who = starts, np.arange(len(starts))
        while len(who):
            out[who] = mix((out[who] ^ (eight[at] & _KEEP[np.minimum(left, 8)])) * _ODD)
            more = left > 8
            who, at, left = who[more], at[more] + 8, left[more] - 8
        return out


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """The texts (null: empty) in blocks of ``size`` bytes, each with the row it begins at."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, row + BLOCK_TEXTS)
        part = np.zeros(offsets[end] - offsets[row] + 8, np.uint8)
        part[:-8] = data[offsets[row]:offsets[end]]
        yield row, TextBlock(part, offsets[row:end + 1] - offsets[row])
        row = end


def shingles(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the first word's index."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = mix(out * _ODD + hashes[k:n + k])
    inside = np.flatnonzero(text[:n] == text[width - 1:])
    return out[inside], inside
