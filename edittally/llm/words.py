"""Words, shingles and 64-bit hashes of whole Arrow batches of texts.

Every function works on the text bytes of a batch at once with numpy, so a batch costs a few
passes over its bytes and no Python object per word.  A word is a run of bytes other than space
and ``\\t \\n \\v \\f \\r``; A-Z count as a-z.  Null texts count as empty.  The hashes depend on
the bytes alone: the same word has the same hash in every task, run and machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the memory that hashing takes besides the batch itself.
_CHUNK = 1 << 20
_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so it adds no collisions)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))


_EXACT = _byte_values()
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_BASE = 0x5851F42D4C957F2D
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    size = max(_CHUNK, 1 << int(n).bit_length())
    if size not in _POWERS:
        steps = np.full((2, size), _U(1))
        steps[0, 1:], steps[1, 1:] = _U(_BASE), _U(pow(_BASE, -1, 1 << 64))
        _POWERS.clear()
        _POWERS[size] = tuple(np.cumprod(steps, axis=1, dtype=_U))
    return _POWERS[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each begins."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every word starts and stops in ``data``, and the position of each text's first word."""
    gap = np.ones(len(data) + 1, bool)
    np.take(_SPACE, data, out=gap[:-1])
    begins = ~gap[:-1]
    begins[1:] &= gap[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = ~gap[cuts]
    ends = ~gap[:-1] & gap[1:]
    ends[cuts - 1] = ~gap[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold: bool = True) -> np.ndarray:
    """The hash of every span of ``data``; with ``fold``, A-Z count as a-z."""
    values = _FOLDED if fold else _EXACT
    out = np.empty(len(starts), _U)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, low + _CHUNK, "right")))
        power, inverse = _powers(stops[j - 1] - low)
        total = np.zeros(stops[j - 1] - low + 1, _U)
        np.cumsum(values[data[low : stops[j - 1]]] * power[: len(total) - 1], out=total[1:])
        a, b = starts[i:j] - low, stops[i:j] - low
        out[i:j] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(_U))
        i = j
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the position of each text's first word.

    The second array has one entry more than there are texts: text ``i`` owns the words from
    ``first[i]`` up to ``first[i + 1]``.
    """
    data, offsets = text_bytes(texts)
    starts, stops, first = word_spans(data, offsets)
    return hash_spans(data, starts, stops), first


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``words`` words of each text, sorted, as hashes.

    Returns the hashes of all texts in a row and the offsets of each text's set.  A text with
    fewer words has its whole sequence as its only shingle; one without words has none.
    """
    hashes, first = word_hashes(texts)
    counts = np.diff(first)
    rolled = np.zeros(len(hashes), _U)
    for k in range(words):
        part = hashes[k:] if k else hashes
        rolled[: len(part)] = mix(rolled[: len(part)] * _U(3) + part)
    sets = []
    for i, n in enumerate(counts):
        if n >= words:
            sets.append(np.unique(rolled[first[i] : first[i + 1] - words + 1]))
        elif n:
            whole = np.zeros(1, _U)
            for h in hashes[first[i] : first[i + 1]]:
                whole = mix(whole * _U(3) + h)
            sets.append(mix(whole + _U(int(n))))
        else:
            sets.append(np.zeros(0, _U))
    offsets = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=offsets[1:])
    return (np.concatenate(sets) if sets else np.zeros(0, _U)), offsets


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each hold about ``most_bytes``, one text at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run, in a row."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
