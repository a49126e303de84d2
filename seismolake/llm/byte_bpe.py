"""Byte-level BPE with a public vocabulary: encode, decode and count tokens.

``ByteBpe`` reads a ``tokenizers`` JSON file of the byte-level BPE kind and
cuts texts into pre-tokens the way that library does. Two engines turn
pre-tokens into tokens:

* ``merge`` keeps the symbols of one pre-token in a doubly linked list and the
  merges that are possible in a priority queue by rank. Entries that an
  earlier merge made stale are skipped when they come up.
* ``count_symbols`` holds many pre-tokens as one ragged numpy array and applies
  the lowest-rank pair of every sequence at the same time, until none is left.

Both give the same tokens: a merge only ever makes pairs of a higher rank.
Texts repeat most of their words, so results are kept by pre-token, up to
``REMEMBERED`` of them in each Python process.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

REMEMBERED = 1 << 20
REMEMBERED_CHARS = 64

#: How byte-level BPE cuts text before merging (white space as Unicode defines it).
PRE_TOKENS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Remembered(dict):
    """Results by pre-token, made on first use and dropped all at once when they grow too many."""

    def __init__(self, make):
        super().__init__()
        self._make = make

    def __missing__(self, word: str):
        made = self._make(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = made
        return made


class ByteBpe:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        letters = _byte_letters()
        as_byte = {letter: byte for byte, letter in enumerate(letters)}
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for text, at in vocabulary.items():
            if text not in added:
                self.strings[at] = bytes(as_byte[letter] for letter in text)
        for text, at in added.items():
            self.strings[at] = text.encode()
        self.byte_ids = [vocabulary[letter] for letter in letters]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        self.merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._added = {text: array("I", [at]).tobytes() for text, at in added.items()}
        self._parts = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._words = regex.compile(PRE_TOKENS)
        self._ids = _Remembered(lambda word: array("I", self.merge(word)).tobytes())
        self._counts: dict[str, int] = {}
        keys = np.array([left << 32 | right for left, right in self.merges], np.int64)
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._pair_ranks = np.array([rank for rank, _ in self.merges.values()], np.int64)[order]
        self._made = np.array([made for _, made in self.merges.values()], np.int64)

    def merge(self, word: str) -> list[int]:
        """Token ids of one pre-token, by a queue of merge ranks over a linked list of symbols."""
        symbols = [self.byte_ids[byte] for byte in word.encode()]
        end, merges = len(symbols), self.merges
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [
            (*merges[pair], at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in merges
        ]
        heapify(queue)
        while queue:
            _, made, at, left, right = heappop(queue)
            behind = after[at]
            if symbols[at] != left or behind >= end or symbols[behind] != right:
                continue  # stale: an earlier merge took one of the two
            symbols[at], symbols[behind] = made, -1
            after[at] = following = after[behind]
            if following < end:
                before[following] = at
                if found := merges.get((made, symbols[following])):
                    heappush(queue, (*found, at, made, symbols[following]))
            if (leading := before[at]) >= 0 and (found := merges.get((symbols[leading], made))):
                heappush(queue, (*found, leading, symbols[leading], made))
        return [symbol for symbol in symbols if symbol >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        ids, words = self._ids.__getitem__, self._words.findall
        if self._parts is None or not self._parts.search(text):
            return b"".join(map(ids, words(text)))
        return b"".join(
            self._added[part] if at % 2 else b"".join(map(ids, words(part)))
            for at, part in enumerate(self._parts.split(text))
        )

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of token ids: their vocabulary strings one after another."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def count_symbols(self, words: list[str]) -> np.ndarray:
        """How many tokens each pre-token gives, all merged together rank by rank."""
        encoded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(words))
        symbols = np.array(self.byte_ids, np.int64)[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        counts = sizes.copy()
        none = len(self._made)
        while len(symbols) > 1:
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self._pair_keys, keys), none - 1)
            ranks = np.where((self._pair_keys[at] == keys) & (owner[:-1] == owner[1:]), self._pair_ranks[at], none)
            ranks = np.append(ranks, none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(owner))))
            chosen = (ranks == lowest) & (ranks < none)
            # In a run such as "aaaa" pairs overlap: take every other one, from the left.
            places = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen, -1, places))
            chosen &= (places - run_start) % 2 == 1
            symbols = np.where(chosen, self._made[np.minimum(ranks, none - 1)], symbols)
            stays = ~np.append(False, chosen[:-1])
            stays &= lowest < none  # finished pre-tokens leave the arrays
            counts -= np.bincount(owner[chosen], minlength=len(words))
            symbols, owner = symbols[stays], owner[stays]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Numbers of tokens of whole texts."""
        totals, cut = [], []
        for text in texts:
            parts = self._parts.split(text) if self._parts is not None else [text]
            totals.append(len(parts) // 2)
            cut.append([word for part in parts[::2] for word in self._words.findall(part)] if len(parts) > 1 else self._words.findall(text))
        known = self._counts
        if len(known) >= REMEMBERED:
            known.clear()
        if new := list(set().union(*cut) - known.keys()):
            known.update(zip(new, self.count_symbols(new).tolist(), strict=True))
        counts = [total + sum(map(known.__getitem__, words)) for total, words in zip(totals, cut, strict=True)]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
        return counts


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer, read once in each Python process."""
    return ByteBpe(path)


def _grouped(column: pa.Array, chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Texts (null: empty) in lists of about a million characters, with the row each list begins at."""
    start, group, size = 0, [], 0
    for value in column:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= chars:
            yield start, group
            start, group, size = start + len(group), [], 0
    if group:
        yield start, group


def encode_decode(df: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Token ids of every text, and the text decoded from them again.

    Returns ``key``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (UTF-8), one row for each input row. A null text counts as
    empty and has no ids. Repeated rows are all kept; other columns are not
    looked at, whatever their names.
    """
    path = tokenizer_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for start, texts in _grouped(batch.column(1)):
                ids = [bpe.encode(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                    names=[key, "ids", "decoded"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids binary, decoded binary")


def encode_digests(df: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """As ``encode_decode``, with ids and decoded text reduced to SHA-256 inside the task.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    path = tokenizer_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for start, texts in _grouped(batch.column(1)):
                rows = []
                for text in texts:
                    ids = bpe.encode(text)
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
                counts, id_sums, text_sums = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts, pa.int64()), pa.array(id_sums), pa.array(text_sums)],
                    names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_counts(
    df: DataFrame, key: str = "doc_id", text: str = "text", limit: int = 1024, path: str | None = None
) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it is over ``limit`` tokens.

    Returns ``key``, ``n_bytes``, ``n_tokens`` and ``over_limit``, one row for
    each input row. A null text counts as empty, with no tokens.
    """
    path = tokenizer_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for start, texts in _grouped(batch.column(1)):
                counts = bpe.count(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array([len(text.encode()) for text in texts], pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array([count > limit for count in counts], pa.bool_()),
                    ],
                    names=[key, "n_bytes", "n_tokens", "over_limit"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
