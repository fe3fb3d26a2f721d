"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All texts of a batch are handled at once: finding
words and hashing them, or any run of them, is a few array operations, so a
task spends nanoseconds on a word and holds a few numbers for each.

Hashes are polynomials over random byte values modulo 2**64, passed through a
mixing step. Equal word sequences always have equal hashes; unequal ones
collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes with A-Z as a-z.
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
BYTE_VALUES = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_powers = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 2**64): np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first `n` powers of the base, or of its inverse, modulo 2**64."""
    base = pow(BASE, -1, 2**64) if inverse else BASE
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each sequence values[start:end]."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(values) + 1, inverse=True)[starts])


class Words:
    """The words of several texts.

    `text` holds the UTF-8 bytes of all texts in a row; word i is
    text[starts[i]:ends[i]], and text t has the words first[t] to first[t + 1].
    """

    def __init__(self, text: np.ndarray, bounds: np.ndarray):
        self.text, self.bounds = text, bounds
        solid = ~WHITE[text]
        cuts = bounds[(bounds > 0) & (bounds < len(text))]
        joined = np.zeros(len(text) + 1, bool)  # whether a byte continues the word before it
        joined[1:-1] = solid[1:] & solid[:-1]
        joined[cuts] = False
        self.starts = np.flatnonzero(solid & ~joined[:-1])
        self.ends = np.flatnonzero(solid & ~joined[1:]) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            a = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, a + (1 << 18), "right")))
            part = BYTE_VALUES[self.text[a:self.ends[j - 1]]]
            out[i:j] = sequence_hashes(part, self.starts[i:j] - a, self.ends[i:j] - a)
            i = j
        return out

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """XXH3 of each run of words [start, end), joined by single spaces. It
        shares nothing with the hashes above, so runs that agree in both are equal."""
        lengths = self.ends - self.starts
        at = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths + 1, out=at[1:])
        joined = np.full(at[-1], 32, np.uint8)
        i = 0
        while i < len(lengths):
            a = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, a + (1 << 18), "right")))
            part = self.text[a:self.ends[j - 1]]
            part = part[~WHITE[part]]
            joined[at[i] + np.arange(len(part)) + np.repeat(np.arange(j - i), lengths[i:j])] = part
            i = j
        view, digest = memoryview(joined), xxhash.xxh3_64_intdigest
        return np.fromiter((digest(view[a:b]) for a, b in zip(at[starts].tolist(), (at[ends] - 1).tolist())), np.uint64, len(starts))

    def text_of(self, i: int, j: int) -> str:
        """The text from word i up to word j."""
        return self.text[self.starts[i]:self.ends[j - 1]].tobytes().decode() if j > i else ""


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, their words), in order, for all rows."""
    data, at = utf8(column)
    i, n = 0, len(at) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(at, at[i] + SLICE_BYTES, "right")) - 1))
        yield i, j, Words(data[at[i]:at[j]], at[i:j + 1] - at[i])
        i = j
