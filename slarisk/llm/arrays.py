"""The texts of an Arrow batch as numpy arrays: bytes, words and 64-bit hashes of spans.

Many operators need the hash of every word, of every run of k words or of every k bytes.
Here one running sum per slice of texts gives the hash of any span with two look-ups:
with H[i] = sum of x[j] * BASE**j over j < i (modulo 2**64), the span from s to e has
(H[e] - H[s]) / BASE**s, whatever its place.  A last mixing step spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Which bytes belong to words: all but white space; or letters, digits and non-ASCII.
BETWEEN_SPACES = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
ALPHANUMERIC = np.array([bytes([b]).isalnum() or b >= 0x80 for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Spans:
    """Hashes of any spans of one array of values."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        n = len(values)
        self.inverse = powers(pow(base, -1, 1 << 64), n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(base, n), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every ``size`` values in a row."""
        if len(self.sums) <= size:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


@dataclass
class Slice:
    """Some rows of a batch: their texts' bytes one after the other, text i at offsets[i:i+2]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts (null: empty) into slices of about ``limit`` bytes, whole texts each."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Slice(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """The words of a slice: their hashes and places; those of text i are first[i]:first[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(part: Slice, in_word: np.ndarray) -> Words:
    """Find the lower-cased (A-Z only) words of each text: runs of bytes marked in ``in_word``."""
    data = LOWER[part.data]
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    held = np.diff(part.offsets) > 0
    heads, tails = part.offsets[:-1][held], part.offsets[1:][held] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(Spans(data).hashes(starts, ends), starts, ends, np.searchsorted(starts, part.offsets))


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's longs, bit by bit."""
    return x.view(np.int64)


def look_up(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``values`` that hold one of the sorted distinct ``keys``, and which."""
    if not len(keys) or not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    maybe = np.zeros(1 << 20, bool)
    maybe[keys >> np.uint64(44)] = True
    at = np.flatnonzero(maybe[values >> np.uint64(44)])
    which = np.minimum(np.searchsorted(keys, values[at]), len(keys) - 1)
    same = keys[which] == values[at]
    return at[same], which[same]
