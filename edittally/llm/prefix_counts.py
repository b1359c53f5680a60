"""Token counts of every prefix of a text, for byte-level BPE tokenizers.

Dynamic programming over the prefixes of a word: the encoding of each prefix ends in exactly one
token whose seam with the encoding before it is stable, so the count of a prefix is one more than
that of a shorter prefix.  Words are solved once and reused; a text's table is the running sum of
its words' tables.  From the table, questions about truncation and budgets are answered without
encoding anything again.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edittally.llm.bpe import SPACES, Merges, share_file, shared_merges, tokenizer_path
from edittally.llm.words import expand, slices
from edittally.session import share_library

#: Distinct words, and pairs of tokens, that a Python worker remembers before it starts afresh.
_REMEMBERED = 500_000
_BLANKS = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACES}]", c))
#: A word with the space before it, or white space up to the last one before a word.
_parts = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+").findall
#: How byte-level tokenizers split text of ASCII and Latin letters.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_is_latin = re.compile(f"[\0-\x7f{_LATIN}]*").fullmatch
_latin_pieces = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\t-\r {_LATIN}0-9]+|[\t-\r ]+").findall
#: How they spell bytes: control characters, the space and a few more get letters from U+0100 on.
_SPELLING = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
#: Zero for the bytes that go on with a character, one for all others.
_BEGINS = bytes(byte & 0xC0 != 0x80 for byte in range(256))
_NEVER = float("inf")


def token_budget(docs: DataFrame, limit: int, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``fit_chars``, from the prefix table of each whole ``text``.

    ``n_tokens`` (long) is the tokenizer's own count, without special tokens around the text;
    special strings inside it count as their one token.  ``fit_chars`` (long) is the length of the
    longest prefix of at most ``limit`` tokens.  Null and empty texts give 0 for both.  Existing
    columns of these names are replaced; all others stay.
    """
    name = _share(docs, tokenizer)

    @F.arrow_udf("n_tokens long, fit_chars long")
    def budget(texts: pa.Array) -> pa.Array:
        parts = []
        for counts, ends in _counter(name).tables(texts):
            sizes = np.diff(ends)
            full = sizes > 0
            total, fit = np.zeros((2, len(sizes)), np.int64)
            total[full] = counts[ends[1:][full] - 1]
            place = np.arange(1, len(counts) + 1) - np.repeat(ends[:-1], sizes)
            if full.any():
                fit[full] = np.maximum.reduceat(np.where(counts <= limit, place, 0), ends[:-1][full])
            parts.append(pa.StructArray.from_arrays([pa.array(total), pa.array(fit)], ["n_tokens", "fit_chars"]))
        kind = pa.struct([("n_tokens", pa.int64()), ("fit_chars", pa.int64())])
        return pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)

    return _with(docs, budget("text"), "n_tokens", "fit_chars")


def _with(docs: DataFrame, found: F.Column, *names: str) -> DataFrame:
    rest = [docs[c] for c in docs.columns if c not in names]
    return docs.select(F.struct(*rest).alias("row"), found.alias("found")).select("row.*", *(f"found.{n}" for n in names))


def prefix_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``prefix_tokens`` (array of int): entry ``i`` counts the tokens of the first ``i + 1`` characters."""
    name = _share(docs, tokenizer)

    @F.arrow_udf("array<int>")
    def table(texts: pa.Array) -> pa.Array:
        parts = [
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(counts.astype(np.int32)))
            for counts, ends in _counter(name).tables(texts)
        ]
        kind = pa.list_(pa.int32())
        return pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)

    return docs.withColumn("prefix_tokens", table("text"))


def _share(docs: DataFrame, tokenizer: str | None) -> str:
    share_library(docs.sparkSession)
    return share_file(docs.sparkSession, tokenizer_path("byte_bpe_50k.json", tokenizer))


@lru_cache(maxsize=2)
def _counter(name: str) -> PrefixCounter:
    return PrefixCounter(shared_merges(name))


class PrefixCounter:
    """Builds prefix tables and remembers the words it has solved, up to a bound."""

    def __init__(self, merges: Merges) -> None:
        self._merges = merges
        self._begun = {token[:size] for token in merges.vocab for size in range(len(token) + 1)}
        self._rank = {(a, b): rank for rank, (a, b, _) in enumerate(merges.pairs)}
        # For each token, the symbols at its edges while it grows, and the rank of the merge that ends each.
        self._left = {i: [(i, _NEVER)] for i in merges.vocab.values()}
        self._right = {i: [(i, _NEVER)] for i in merges.vocab.values()}
        for rank, (a, b, token) in enumerate(merges.pairs):
            self._left[token] = [(token, _NEVER), (a, rank), *self._left[a][1:]]
            self._right[token] = [(token, _NEVER), (b, rank), *self._right[b][1:]]
        self._right[-1] = []  # stands before a piece, where nothing can merge
        self._ends: dict[str, tuple[int, list[tuple[int, int]]]] = {}
        self._stable: dict[tuple[int, int], bool] = {}
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _holds(self, a: int, b: int) -> bool:
        """Whether no merge ever crosses the seam between neighbouring tokens ``a`` and ``b``."""
        if (a, b) not in self._stable:
            if len(self._stable) > _REMEMBERED:
                self._stable.clear()
            rank = self._rank.get
            self._stable[a, b] = not any(
                rank((x, y), _NEVER) < x_ends and rank((x, y), _NEVER) <= y_ends
                for x, x_ends in self._right[a]
                for y, y_ends in self._left[b]
                if (x, y) in self._rank
            )
        return self._stable[a, b]

    def _ending(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """The size of the longest end of ``text`` that begins a token, and all tokens at its end with their sizes, longest first."""
        if len(self._ends) > _REMEMBERED:
            self._ends.clear()
        sizes = range(len(text), 0, -1)
        begun = next((size for size in sizes if text[-size:] in self._begun), 0)
        find = self._merges.vocab.get
        self._ends[text] = found = begun, [(size, find(text[-size:])) for size in sizes if text[-size:] in self._merges.vocab]
        return found

    def _solve(self, pieces: list[str]) -> dict[str, list[int]]:
        """Tokens of every prefix of each piece, spelt in the tokenizer's alphabet of bytes.

        In sorted order a piece takes over what it shares with the one before it.  Going along a piece,
        only the longest end that may still grow into a token has to be looked up.
        """
        ends, stable = self._ends.get, self._stable.get
        solved, before, last, counts, begun = {}, "", [-1], [0], [0]
        for piece in sorted(pieces):
            shared = 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], counts[shared + 1 :], begun[shared + 1 :]
            start = begun[shared]
            for end in range(shared + 1, len(piece) + 1):
                text = piece[start:end]
                size, tokens = ends(text) or self._ending(text)
                start = end - size
                begun.append(start)
                for size, token in tokens:
                    seam = last[end - size], token
                    holds = stable(seam)
                    if holds or holds is None and self._holds(*seam):
                        last.append(token)
                        counts.append(counts[end - size] + 1)
                        break
            solved[piece] = counts[1:]
            before = piece
        return solved

    def _split(self, word: str) -> list[tuple[str, str]]:
        """The pieces of a word, as text and in the tokenizer's alphabet of bytes."""
        if word.isascii() and word.isalpha():
            return [(word, word)]
        if _is_latin(word):
            return [(piece, piece.encode().decode("latin-1").translate(_SPELLING)) for piece in _latin_pieces(word)]
        found = self._merges.library.pre_tokenizer.pre_tokenize_str(word)
        return [(word[start:end], piece) for piece, (start, end) in found]

    def _tables(self, words: list[str]) -> list[list[int]]:
        """Tokens of every prefix of each word, by character."""
        splits = [self._split(word) for word in words]
        solved = self._solve({piece for split in splits for _, piece in split})
        for end in ("'re", "'ve", "'ll"):
            if end in solved:
                solved[end][:2] = 1, 2  # cut before its last letter, it is no longer one piece
        tables = []
        for split in splits:
            counts, base = [], 0
            for text, piece in split:
                found = solved[piece]
                if len(text) < len(piece):
                    # Only the counts at the last byte of each character.
                    ends = (text.encode()[1:] + b" ").translate(_BEGINS)
                    counts += [base + n for n in compress(found, ends)]
                elif base:
                    counts += [base + n for n in found]
                else:
                    counts = found
                base += found[-1]
                if len(split) > 1 and counts is found:
                    counts = found[:]
            tables.append(counts)
        return tables

    def _lookup(self, words: list[str]) -> list[bytes]:
        """The tables of distinct words; those in use stay remembered, others are forgotten in time."""
        recent, older = self._recent, self._older
        new = []
        for word in words:
            if word not in recent:
                if word in older:
                    recent[word] = older[word]
                else:
                    new.append(word)
        recent.update(zip(new, (array("i", table).tobytes() for table in self._tables(new))))
        found = [recent[word] for word in words]
        if len(recent) > _REMEMBERED:
            self._recent, self._older = {}, recent
        return found

    def tables(self, texts: pa.Array):
        """Yields the prefix counts of some texts in a row, and the offsets of each text's counts."""
        for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 4 << 20):
            rows = [text or "" for text in batch.column("text").to_pylist()]
            special = {i for i, text in enumerate(rows) if len(self._merges.split_special(text)) > 1}
            counts, ends = self._plain(["" if i in special else text for i, text in enumerate(rows)])
            if special:
                tables = [self._with_special(t) if i in special else counts[ends[i] : ends[i + 1]] for i, t in enumerate(rows)]
                counts, ends = np.concatenate(tables), np.append(0, np.cumsum([len(t) for t in tables]))
            yield counts, ends

    def _with_special(self, text: str) -> np.ndarray:
        """The table of a text with special strings: each is one token once it is whole."""
        parts = self._merges.split_special(text)
        out, base = [], 0
        for plain, special in zip(parts[::2], [*parts[1::2], ""]):
            counts, _ = self._plain([plain + special[:-1]])
            out.append(base + counts)
            base += int(counts[len(plain) - 1]) if plain else 0
            if special:
                base += 1
                out.append(np.array([base]))
        return np.concatenate(out)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [_parts(text) for text in texts]
        flat = [w for row in words for w in row]
        ends = np.append(0, np.cumsum([len(t) for t in texts]))
        if not flat:
            return np.zeros(0, np.int64), ends
        distinct = dict.fromkeys(flat)
        solved = self._lookup(list(distinct))
        distinct.update(zip(distinct, range(len(distinct))))
        places = np.fromiter(map(distinct.__getitem__, flat), np.int64, len(flat))
        table = np.frombuffer(b"".join(solved), np.int32)
        lengths = np.fromiter(map(len, solved), np.int64, len(solved)) // 4
        table_ends = np.cumsum(lengths)
        per_text = np.array([len(row) for row in words])
        totals = table[table_ends - 1][places].astype(np.int64)
        before = np.cumsum(totals) - totals
        first = (np.cumsum(per_text) - per_text)[per_text > 0]
        before -= np.repeat(before[first], per_text[per_text > 0])
        sizes = lengths[places]
        counts = table[expand((table_ends - lengths)[places], sizes)] + np.repeat(before, sizes)
        # A prefix that ends within white space takes all of it as one piece, up to its end.
        blank = np.array([word[-1] in _BLANKS for word in distinct])[places]
        leads = np.array([word[0] in _BLANKS for word in distinct])[places]
        at = np.flatnonzero(blank[:-1] & leads[1:])
        at = at[~np.isin(at + 1, first)]
        if len(at):
            runs = [flat[i] + flat[i + 1][0] for i in at]
            distinct = list(set(runs))
            known = {run: table[-1] for run, table in zip(distinct, self._tables(distinct))}
            starts = np.cumsum(sizes) - sizes
            counts[starts[at + 1]] = before[at] + [known[run] for run in runs]
        return counts, ends
