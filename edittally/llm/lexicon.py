"""BPE encoding through a lexicon of frequent words, and decoding.

The frequent words of the corpus are compiled once into a minimal acyclic transducer: an automaton
whose words share both prefixes and suffixes, and whose edges carry numbers that add up to the
word's place in a table of token ids.  It is one array in one file, which every executor receives
and maps into memory.  Words outside the lexicon are merged exactly, so the ids never depend on
which words the lexicon holds.

This fits tokenizers whose splitting never joins two words across white space, such as
lower-casing tokenizers with word ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edittally.llm.bpe import SPACES, Merges, share_file, shared_merges, tokenizer_path
from edittally.llm.frequent import frequent
from edittally.llm.words import expand, hash_spans, slices, text_bytes, word_spans
from edittally.session import Scratch, share_library


def encode(docs: DataFrame, tokenizer: str | None = None, lexicon_words: int = 200_000) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int): the whole ``text`` of each row, encoded.

    Equals the tokenizer's own encoding without special tokens around the text; special strings
    inside a text become their special tokens.  Null and empty texts have no tokens.  An existing
    column ``token_ids`` is replaced; all others stay.  ``lexicon_words`` bounds the lexicon,
    which is made of the most frequent words of all texts.
    """
    spark = docs.sparkSession
    share_library(spark)
    path = tokenizer_path("word_bpe_49k.json", tokenizer)
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = Scratch(spark, "lexicon").save("words", counts)
    merges = share_file(spark, path)
    words = frequent(counts, lexicon_words).select("word").union(spark.createDataFrame([(None,)], "word string"))
    # Compiled in a task, as it takes many times the memory of the result.
    compiled = words.groupBy().applyInArrow(lambda words: _compile(words, merges), "lexicon binary").first()
    table = np.frombuffer(compiled.lexicon, np.int64)
    file = f"{tempfile.mkdtemp(prefix='edittally-lexicon-')}/{uuid.uuid4().hex}.npy"
    np.save(file, table)
    names = share_file(spark, file), merges

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _encoder(*names).encode(texts)

    # Marked so that Spark runs it once, however often the column is used.
    return docs.withColumn("token_ids", token_ids.asNondeterministic()("text"))


def decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``decoded`` (string): the text that the tokenizer gives for ``token_ids``.

    Special tokens stay; ids that the tokenizer doesn't know are left out; null counts as no ids.
    """
    share_library(docs.sparkSession)
    name = share_file(docs.sparkSession, tokenizer_path("word_bpe_49k.json", tokenizer))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array(_decode(ids, _tokens(name)), pa.string())

    return docs.withColumn("decoded", decoded("token_ids"))


def _decode(ids: pa.Array, tokens: dict[int, str]) -> Iterator[str]:
    for i in range(0, len(ids), 256):
        block = ids[i : i + 256]
        found = list(map(tokens.get, block.flatten().to_numpy(zero_copy_only=False).tolist()))
        start = 0
        for size in pc.fill_null(pc.list_value_length(block), 0).to_pylist():
            yield " ".join(filter(None, found[start : start + size]))
            start += size


@lru_cache(maxsize=2)
def _tokens(name: str) -> dict[int, str]:
    merges = shared_merges(name)
    return {i: token for token, i in (merges.vocab | merges.special).items()}


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, the place and size of each distinct word, which one stands at each position, and where texts start."""
    data, offsets = text_bytes(texts)
    lead = data[:-1]
    if ((lead >= 0xE1) & (lead <= 0xE3)).any() or ((lead == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))).any():
        # There may be white space beyond ASCII.
        data, offsets = text_bytes(pc.replace_substring_regex(texts, f"[{SPACES}]", " "))
    starts, stops, first = word_spans(data, offsets)
    # Hashed rather than sorted; numbers follow the words' first places.
    word = pa.array(hash_spans(data, starts, stops, fold=False)).dictionary_encode().indices.to_numpy()
    at = np.flatnonzero(np.diff(np.maximum.accumulate(word), prepend=-1)) if len(word) else word
    return data, starts[at], stops[at] - starts[at], word, first


def _spell(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[a : a + n].decode() for a, n in zip(starts.tolist(), sizes.tolist())]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, starts, sizes, word, _ = _distinct_words(batch.column("text"))
        counts = np.bincount(word, minlength=len(starts))
        yield pa.RecordBatch.from_arrays([pa.array(_spell(data, starts, sizes), pa.string()), pa.array(counts)], ["word", "n"])


def _encode_words(merges: Merges, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words in a row, and the offsets of each word's ids."""
    parts, owners, special = [], [], {}
    for i, word in enumerate(words):
        for part in merges.split_special(word):
            if part:
                if part in merges.special:
                    special[len(parts)] = merges.special[part]
                    part = "!"  # one letter, hence one token, which the special id then replaces
                parts.append(part)
                owners.append(i)
    pieces, part_of = merges.pieces(parts)
    ids, sizes = merges.merge(pieces)
    starts = np.cumsum(sizes) - sizes
    for part, token in special.items():
        ids[starts[np.searchsorted(part_of, part)]] = token
    totals = np.bincount(np.array(owners, np.int64)[part_of], weights=sizes, minlength=len(words)).astype(np.int64)
    return ids, np.append(0, np.cumsum(totals))


def _compile(words: pa.Table, tokenizer: str) -> pa.Table:
    table = compile_lexicon(shared_merges(tokenizer), words["word"].drop_null().to_pylist())
    return pa.table({"lexicon": [table.tobytes()]})


def compile_lexicon(merges: Merges, words: list[str]) -> np.ndarray:
    """The transducer of ``words`` and the token ids of each, as one array of integers."""
    words = sorted(set(words), key=str.encode)
    known: dict[tuple, int] = {}
    accepted: list[int] = []  # words that can be completed from each state
    keys, targets, outputs = [], [], []

    def settle(node: tuple[list[bool], list[tuple[int, int]]]) -> int:
        """The number of the state that equals ``node``: words with equal endings share it."""
        shape = (node[0][0], *node[1])
        if shape not in known:
            known[shape] = state = len(accepted)
            before = int(node[0][0])
            for letter, target in node[1]:
                keys.append(state << 8 | letter)
                targets.append(target)
                outputs.append(before)
                before += accepted[target]
            accepted.append(before)
        return known[shape]

    open_nodes, last = [([False], [])], b""
    for word in [*(w.encode() for w in words), None]:
        shared = 0
        while word and shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        while len(open_nodes) > shared + 1:
            node = open_nodes.pop()
            open_nodes[-1][1].append((last[len(open_nodes) - 1], settle(node)))
        if word is not None:
            open_nodes += [([False], []) for _ in word[shared:]]
            open_nodes[-1][0][0] = True
            last = word
    root = settle(open_nodes[0])
    final = np.zeros(len(accepted), np.int64)
    final[[state for shape, state in known.items() if shape[0]]] = 1
    ids, offsets = _encode_words(merges, words)
    longest = max((len(w.encode()) for w in words), default=0)
    parts = [np.array(keys, np.int64), np.array(targets, np.int64), np.array(outputs, np.int64), final, offsets, ids]
    return np.concatenate([np.array([root, longest, *map(len, parts)], np.int64), *parts])


class Lexicon:
    """A compiled lexicon; looks up many words at once, one letter of each per step."""

    def __init__(self, table: np.ndarray) -> None:
        self._root, self._longest = int(table[0]), int(table[1])
        ends = 8 + np.append(0, np.cumsum(table[2:8]))
        parts = [table[a:b] for a, b in zip(ends, ends[1:])]
        self._keys, self._targets, self._outputs, self._final, self.offsets, self.ids = parts

    def find(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The place of each word in the table of ids, or -1; words are spans of ``data``."""
        state, place = np.full(len(starts), self._root), np.zeros(len(starts), np.int64)
        alive = np.flatnonzero(sizes <= self._longest)
        found = np.full(len(starts), -1)
        for step in range(self._longest + 1):
            over = sizes[alive] == step
            ended = alive[over]
            ended = ended[self._final[state[ended]] == 1]
            found[ended] = place[ended]
            alive = alive[~over]
            if not len(alive):
                break
            key = state[alive] << 8 | data[starts[alive] + step]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            hit = self._keys[at] == key
            alive, at = alive[hit], at[hit]
            state[alive] = self._targets[at]
            place[alive] += self._outputs[at]
        return found


@lru_cache(maxsize=2)
def _encoder(lexicon: str, tokenizer: str) -> Encoder:
    return Encoder(Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")), shared_merges(tokenizer))


class Encoder:
    """Encodes texts: each distinct word of a slice is looked up, or else merged, once."""

    def __init__(self, lexicon: Lexicon, merges: Merges) -> None:
        self._lexicon, self._merges = lexicon, merges

    def encode(self, texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.int32())
        parts = [self._encode(b.column("text")) for b in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")]
        return pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, starts, sizes, word, first = _distinct_words(texts)
        places = self._lexicon.find(data, starts, sizes)
        known, rare = np.flatnonzero(places >= 0), np.flatnonzero(places < 0)
        beyond_ascii = np.append(0, np.cumsum(data >= 128))
        rare = rare[np.argsort(beyond_ascii[starts[rare] + sizes[rare]] > beyond_ascii[starts[rare]], kind="stable")]  # plain words split faster
        ids, ends = _encode_words(self._merges, _spell(data, starts[rare], sizes[rare]))
        table = np.append(self._lexicon.ids, ids).astype(np.int32)
        begin, count = np.zeros((2, len(starts)), np.int64)
        begin[known], count[known] = self._lexicon.offsets[places[known]], np.diff(self._lexicon.offsets)[places[known]]
        begin[rare], count[rare] = len(self._lexicon.ids) + ends[:-1], np.diff(ends)
        totals = np.append(0, np.cumsum(count[word]))[first]
        return pa.ListArray.from_arrays(pa.array(totals.astype(np.int32)), pa.array(table[expand(begin[word], count[word])]))
