"""Vectorised splitting of UTF-8 text into words and 64-bit word hashes, for use inside Arrow batches.

Texts are taken whole. A batch is worked through in small slices, so memory stays bounded
by the longest single text, whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # arrays of eight bytes for each byte of text stay in a core's cache
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LONG_WORD = 128  # bytes; longer words are hashed by sums over their bytes
_POWERS: dict[int, np.ndarray] = {}

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Bytes that belong to words when words are parted by ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(_SPACES)] = False
#: Bytes that belong to words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64; grown by doubling and kept."""
    known = _POWERS.get(base, np.ones(1, dtype=np.uint64))
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    if len(known) <= 16 * SLICE_BYTES:
        _POWERS[base] = known
    return known[:count]


@dataclass
class Spans:
    """Words of several texts in order. Word k of text i has index first[i] + k."""

    data: np.ndarray  # the texts' bytes, with one more between texts
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    first: np.ndarray  # of length texts + 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        sizes = self.ends - self.starts
        # Every place read as eight bytes; what lies beyond a word's end is shifted out.
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        out = sizes.astype(np.uint64) * np.uint64(_BASE)
        rest = np.flatnonzero(sizes <= _LONG_WORD)
        for at in range(0, _LONG_WORD, 8):
            if at:
                rest = rest[sizes[rest] > at]
            if not len(rest):
                break
            beyond = np.maximum(8 + at - sizes[rest], 0).astype(np.uint64) * np.uint64(8)
            out[rest] = mix(out[rest] + (eights[self.starts[rest] + at] << beyond))
        long = np.flatnonzero(sizes > _LONG_WORD)
        if len(long):
            sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _powers(_BASE, len(self.data)), out=sums[1:])
            spread = (sums[self.ends[long]] - sums[self.starts[long]]) * _powers(_INVERSE, len(self.data) + 1)[self.starts[long]]
            out[long] = mix(spread + out[long])
        return out

    def texts(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column without copying; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets.astype(np.int64)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(from row, to row, bytes, offsets) of runs of texts that hold about `most` bytes together."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, side="right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, lower: bool = True) -> Spans:
    """Maximal runs of bytes that `inside` marks, never across two texts; A-Z made lower case if asked."""
    # One gap byte stands after each text, so that a word can't run on into the next text.
    raw, cuts = data.tobytes(), offsets.tolist()
    gapped = b" ".join([*(raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])), b""])
    gapped = gapped.lower() if lower else gapped  # of bytes, this changes A-Z alone
    word = np.zeros(len(gapped) + 2, dtype=bool)
    word[1:-1] = np.frombuffer(gapped.translate(inside.tobytes()), dtype=bool)
    word[offsets[1:] + np.arange(1, len(offsets))] = False
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, np.append(offsets[:-1] + np.arange(len(offsets) - 1), len(gapped)))
    return Spans(np.frombuffer(gapped, dtype=np.uint8), starts, ends, first)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive words, wherever it starts; the caller drops runs across texts."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all `width`-word shingles, text by text, and where each text's begin (texts + 1 entries).

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    sizes = np.diff(first)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    begin = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(begin[-1], dtype=np.uint64)
    whole = sizes >= width
    runs = window_hashes(words, width)
    held = np.repeat(whole, counts)
    source = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], counts)
    out[held] = runs[source[held]]
    for size in range(1, width):
        short = np.flatnonzero(sizes == size)
        if len(short):
            out[begin[short]] = mix(window_hashes(words, size)[first[short]] + np.uint64(size))
    return out, begin
