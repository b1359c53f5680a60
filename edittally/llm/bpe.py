"""Exact byte-pair merging of many words at once, for tokenizer files in the ``tokenizers`` JSON form.

Merging works on flat arrays: in each round every unfinished word merges its best-ranked pair,
all words together, until no word has a pair left.  The library's own normaliser and splitter turn
distinct words into pieces, so Unicode cases follow it exactly.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: White space as tokenizers see it: Unicode's property, without the separators U+001C to U+001F.
SPACES = "\t-\r \x85\xa0  -     　"
_NONE = np.iinfo(np.int64).max


def tokenizer_path(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> str:
    """Send a file of the driver to every executor; returns the name that opens it there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=4)
def shared_merges(name: str) -> Merges:
    """The merges of a tokenizer file that :func:`share_file` sent, read once per Python worker."""
    return Merges(SparkFiles.get(name))


def _ascii_split(spec: dict) -> Callable[[str], list[str]] | None:
    """The tokenizer's own split pattern for printable ASCII words, if it lower-cases and then splits by pattern."""
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    split = (spec["pre_tokenizer"].get("pretokenizers") or [{}])[0]
    if steps != ["NFC", "Replace", "Lowercase"] or split.get("type") != "Split" or not split["invert"]:
        return None
    pattern = split["pattern"]["Regex"].replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9")
    return re.compile(pattern).findall


class Merges:
    """The vocabulary and merge rules of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)").split
        end = spec["model"].get("end_of_word_suffix") or ""
        self._ascii_split = _ascii_split(spec)
        self._size = max(self.vocab.values()) + 1
        letters = [t for t in self.vocab if len(t) == 1]
        self._inner = np.zeros(max(map(ord, letters)) + 1, np.int64)
        self._last = self._inner.copy()
        for t in letters:
            self._inner[ord(t)], self._last[ord(t)] = self.vocab[t], self.vocab[t + end]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in merges]
        a, b, merged = np.array(self.pairs, np.int64).T
        order = np.argsort(a * self._size + b)
        self._keys, self._ranks, self._merged = (a * self._size + b)[order], order, merged[order]

    def pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The pieces that merging never crosses, in the tokenizer's own alphabet of bytes.

        ``words`` hold no white space.  Also returns the position of each piece's word.
        """
        pieces, owners = [], []
        for i in range(0, len(words), 1000):
            text = " ".join(words[i : i + 1000])
            if self._ascii_split and text.isascii() and text.isprintable():
                split = [self._ascii_split(word) for word in text.lower().split(" ")]
                pieces += chain.from_iterable(split)
                owners.append(i + np.repeat(np.arange(len(split)), [len(found) for found in split]))
                continue
            if self.library.normalizer:
                text = self.library.normalizer.normalize_str(text)
            found = self.library.pre_tokenizer.pre_tokenize_str(text)
            gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
            pieces += [piece for piece, _ in found]
            owners.append(i + np.searchsorted(gaps, np.fromiter((span[0] for _, span in found), np.int64, len(found))))
        return pieces, np.concatenate(owners) if owners else np.zeros(0, np.int64)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all (non-empty) pieces in a row, and the number of tokens of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ids, piece = self._inner[letters], np.repeat(np.arange(len(pieces)), sizes)
        ends = np.cumsum(sizes) - 1
        ids[ends] = self._last[letters[ends]]
        done_ids, done_pieces = [], []
        while len(ids):
            key = ids[:-1] * self._size + ids[1:]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = (self._keys[at] == key) & (piece[:-1] == piece[1:])
            rank = np.append(np.where(known, self._ranks[at], _NONE), _NONE)
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            # A pair of equal symbols can overlap itself, as in "aaa": every second one merges.
            hits = np.flatnonzero((rank == best) & (best < _NONE))
            count = np.arange(len(hits))
            first = np.append(True, np.diff(hits) != 1)[: len(hits)]
            hits = hits[(count - np.maximum.accumulate(np.where(first, count, 0))) % 2 == 0]
            ids[hits] = self._merged[at[hits]]
            stay = np.ones(len(ids), bool)
            stay[hits + 1] = False
            over = best == _NONE
            done_ids.append(ids[over])
            done_pieces.append(piece[over])
            stay &= ~over
            ids, piece = ids[stay], piece[stay]
        if not done_ids:
            return np.zeros(0, np.int64), sizes
        owners = np.concatenate(done_pieces)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_ids)[order], np.bincount(owners, minlength=len(pieces))
