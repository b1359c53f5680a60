"""Statistics of whole texts, in a module of its own so that workers load nothing else for it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from edittally.llm.words import mix, slices, text_bytes, word_hashes

#: What is measured of a text; see :func:`_measure`.
STATISTICS = [
    "words", "word_length", "upper", "digits", "stops", "marks", "wide", "lines",
    "distinct_words", "distinct_pairs", "same_as_before",
]
_U = np.uint64
_CLASSES = {
    "upper": [*range(65, 91)],
    "digits": [*range(48, 58)],
    "stops": [ord(c) for c in ".,;:?'\"-"],
    "marks": [ord(c) for c in "!#$%&()*+/<=>@[\\]^_`{|}~"],
    "wide": [*range(192, 256)],
    "lines": [10],
}


def text_statistics(text: Column | str) -> Column:
    """A struct of the :data:`STATISTICS` of whole texts; null counts as empty, which gives zeros."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        kind = pa.struct([(name, pa.float64()) for name in STATISTICS])
        batches = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
        parts = [pa.StructArray.from_arrays([pa.array(v) for v in _measure(b.column("text"))], STATISTICS) for b in batches]
        return pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)

    return statistics(text)


def _measure(texts: pa.Array) -> list[np.ndarray]:
    """Word count and mean length; shares of kinds of characters, of distinct words and pairs, and of repeats."""
    data, offsets = text_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    hashes, first = word_hashes(texts)
    words = np.diff(first)
    spread = np.maximum(words, 1)
    out = {"words": np.log1p(words)}
    kind = np.zeros(256, np.uint8)
    for i, codes in enumerate(_CLASSES.values()):
        kind[codes] = i + 1
    kinds = kind[data]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.bincount(text * 8 + kinds, minlength=len(texts) * 8).reshape(-1, 8)
    for i, name in enumerate(_CLASSES):
        out[name] = counts[:, i + 1] / sizes
    out["word_length"] = np.diff(offsets) / spread
    owner = np.repeat(np.arange(len(texts)), words)
    salt = mix(owner.astype(_U) + _U(7))
    out["distinct_words"] = _distinct(hashes ^ salt, owner, len(texts)) / spread
    inner = owner[1:] == owner[:-1]
    pairs = mix(hashes[:-1] * _U(3) + hashes[1:]) ^ salt[1:]
    out["distinct_pairs"] = _distinct(pairs[inner], owner[1:][inner], len(texts)) / spread
    out["same_as_before"] = np.bincount(owner[1:][inner & (hashes[1:] == hashes[:-1])], minlength=len(texts)) / spread
    return [out[name].astype(float) for name in STATISTICS]


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    _, at = np.unique(hashes, return_index=True)
    return np.bincount(owner[at], minlength=n)
