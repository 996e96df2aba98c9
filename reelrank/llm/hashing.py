"""Word and shingle hashes of whole Arrow text columns, in NumPy.

Texts are hashed straight from the column's UTF-8 buffer, so no Python object is
made per word.  A batch is worked through in pieces of bounded size; a longer text
is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix64(np.arange(256, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = mix64(np.arange(1 << 12, dtype=np.uint64) + np.uint64(1 << 40)) | np.uint64(1)


def _places(n: int) -> np.ndarray:
    if n <= len(_PLACE):
        return _PLACE
    return mix64(np.arange(n, dtype=np.uint64) + np.uint64(1 << 40)) | np.uint64(1)


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows; a null row has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(raw: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more than there are texts)."""
    inside = ~_BLANK[raw]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(raw)]
    start[cuts] = inside[cuts]  # a text's first byte continues no word of the text before it
    at = np.flatnonzero(start)
    bounds = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    letters = raw[inside]
    first = np.flatnonzero(start[inside])
    length = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, length)
    terms = (_BYTE_LOWER if lower else _BYTE)[letters] * _places(int(length.max()))[place]
    return mix64(np.add.reduceat(terms, first) + length.astype(np.uint64)), bounds


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as its only shingle; one without
    words has none.
    """
    factors = mix64(np.arange(size, dtype=np.uint64) + np.uint64(1 << 41)) | np.uint64(1)
    for _, raw, offsets in pieces(texts):
        words, bounds = word_hashes(raw, offsets)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size if len(runs) else 0):
            runs += words[k:k + len(runs)] * factors[k]
        runs = mix64(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                yield mix64((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
