"""Group spelling variants: words that one edit separates from a much more frequent one.

Words are arranged in a trie by how often successive groups of letters occur in
them. One inserted, deleted or replaced letter changes these numbers by a
surplus of one, a deficit of one, or both. A search therefore goes down the trie
depth first with a budget of one each, and only words at the leaves that it
reaches are compared letter by letter.

The top of the trie is cut into cells: all words with the same numbers of a few
broad letter groups. A cell is one group of rows in Spark. Every word lies in its
own cell and visits the cells that its budget can reach. There are more, narrower
groups the more words there are, so the largest cell stays bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.components import settle

#: Letters of European texts, frequent ones first. All other characters form one more group.
LETTERS = "enitasrolhducmgpbfvwkzyjxq"
#: Letter groups below the top of the trie, each one level.
LEVELS = ("e", "n", "i", "t", "a", "s", "r", "o", "l", "h", "d", "u", "cmg", "pbf", "vwkzyjxq")
#: Words in the largest cell; with more, the top of the trie gets another level.
CELL_WORDS = 50_000
#: Ranges of so few words are compared without going further down.
LEAF_WORDS = 4
_BLOCK = 1 << 17
_MOST = 15  # occurrences are counted up to this


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters (ASCII and Latin-1) in a text; null gives none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-z\\u00C0-\\u00FF]++"), F.lit(0))


def _broad_counts(word: Column, top: int) -> list[Column]:
    """How often each of ``top`` broad letter groups occurs; the last group is everything else."""
    groups = ["".join(LETTERS[at] for at in range(len(LETTERS)) if at % top == own) for own in range(top - 1)]
    counts = [F.length(F.regexp_replace(word, f"[^{group}]++", "")) for group in groups]
    return [*counts, F.length(word) - sum(counts, F.lit(0))]


class _Trie:
    """Words of one length, as rows of bytes, arranged by their letter counts."""

    def __init__(self, words: np.ndarray):
        counts = letter_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.starts, self.children = [np.zeros(1, np.int64)], []
        node = np.zeros(len(words), np.int64)
        for level in range(counts.shape[1]):
            new = np.append(True, (node[1:] != node[:-1]) | (counts[1:, level] != counts[:-1, level]))
            first = np.flatnonzero(new)
            table = np.full((len(self.starts[-1]), _MOST + 2), -1, np.int64)
            table[node[first], counts[first, level]] = np.arange(len(first))
            self.children.append(table)
            self.starts.append(first)
            node = np.cumsum(new) - 1
        self.size = len(words)

    def reached(self, wanted: np.ndarray, surplus: np.ndarray, deficit: np.ndarray):
        """Searched word and word of the trie, for all that lie within the budgets, in blocks."""
        stack = [(0, np.arange(len(wanted)), np.zeros(len(wanted), np.int64), surplus, deficit)]
        while stack:
            level, own, node, more, less = stack.pop()
            if len(own) > _BLOCK:
                half = len(own) // 2
                stack += [(level, *(part[side] for part in (own, node, more, less))) for side in (slice(half, None), slice(half))]
                continue
            starts = self.starts[level]
            first, last = starts[node], np.append(starts, self.size)[node + 1]
            small = last - first <= LEAF_WORDS if level < len(self.children) else np.ones(len(own), bool)
            if small.any():
                count = (last - first)[small]
                entry = np.repeat(first[small] - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield np.repeat(own[small], count), self.order[entry]
                own, node, more, less = (part[~small] for part in (own, node, more, less))
            if not len(own):
                continue
            count, table, steps = wanted[own, level], self.children[level], []
            for by, able in ((0, np.ones(len(own), bool)), (1, more > 0), (-1, less > 0)):
                # Column -1 is the spare last one, which no word has.
                child = np.where(able, table[node, np.minimum(count + by, _MOST + 1)], -1)
                going = np.flatnonzero(child >= 0)
                steps.append((own[going], child[going], more[going] - (by > 0), less[going] - (by < 0)))
            stack.append((level + 1, *map(np.concatenate, zip(*steps, strict=True))))


def letter_counts(words: np.ndarray) -> np.ndarray:
    """The trie path of every word: occurrences of each letter group, up to ``_MOST``."""
    counts = [np.isin(words, np.frombuffer(group.encode("latin-1"), np.uint8)).sum(axis=1) for group in LEVELS]
    return np.minimum(np.stack(counts, axis=1), _MOST)


def one_edit_apart(longer: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether one replaced letter, or one deleted from ``longer``, makes each pair of words equal."""
    size = others.shape[1]
    unlike = longer[:, :size] != others
    if longer.shape[1] == size:
        return unlike.sum(axis=1) == 1
    after = longer[:, 1:] != others
    head = np.where(unlike.any(axis=1), unlike.argmax(axis=1), size)
    tail = np.where(after.any(axis=1), size - after[:, ::-1].argmax(axis=1), 0)
    return head >= tail


def _cell_pairs(table: pa.Table) -> pa.Table:
    """What each word gains in one cell: near words, and the most frequent of them."""
    own, numbers = table["own"].to_numpy(), table["n"].to_numpy()
    texts = np.array([word.encode("latin-1") for word in table["word"].to_pylist()], object)
    sizes = np.array([len(word) for word in texts])
    entries = np.flatnonzero(own)
    ones, others = [], []
    if len(entries):
        rows = lambda at: np.frombuffer(b"".join(texts[at]), np.uint8).reshape(len(at), -1)
        held = rows(entries)
        trie = _Trie(held)
        for size in (held.shape[1], held.shape[1] + 1):
            searched = np.flatnonzero(sizes == size)
            if not len(searched):
                continue
            words, budget = rows(searched), np.ones(len(searched), np.int64)
            same = size == held.shape[1]
            for one, other in trie.reached(letter_counts(words), budget * same, budget):
                # Of two words that share the cell, one looks for the other.
                new = ~own[searched[one]] | (searched[one] < entries[other])
                one, other = one[new], other[new]
                near = one_edit_apart(words[one], held[other])
                ones.append(searched[one[near]])
                others.append(entries[other[near]])
    none = np.zeros(0, np.int64)
    one, other = np.concatenate([none, *ones]), np.concatenate([none, *others])
    one, other = np.append(one, other), np.append(other, one)
    # The most frequent near word first, then the one that sorts first; Latin-1 bytes sort as code points.
    by_text = np.empty(len(texts), np.int64)
    by_text[np.argsort(texts, kind="stable")] = np.arange(len(texts))
    order = np.lexsort((by_text[other], -numbers[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.append(True, one[1:] != one[:-1])[: len(one)])
    word = table["word"].combine_chunks()
    return pa.table({
        "word": word.take(pa.array(one[first])), "near": pa.array(np.diff(np.append(first, len(one)))),
        "form": word.take(pa.array(other[first])), "form_n": pa.array(numbers[other[first]]),
    })


def _visits(words: DataFrame, top: int) -> DataFrame:
    """Every word in its own cell (``own``) and in the cells that it visits.

    A word visits cells of words with one letter less, and of words with one
    letter of another group instead. For each pair of the latter cells one side
    visits the other.
    """
    counts = words.select("word", "n", F.array(*_broad_counts(F.col("word"), top)).alias("counts"))
    moves = [[0] * top]
    moves += [[-(at == less) for at in range(top)] for less in range(top)]
    moves += [[(at == more) - (at == less) for at in range(top)] for less in range(top) for more in range(less + 1, top)]
    reached = F.array(*(F.struct(F.lit(not any(move)).alias("own"), F.array(*(F.get("counts", F.lit(at)) + by for at, by in enumerate(move))).alias("cell")) for move in moves))
    return counts.select("word", "n", F.inline(reached)).where(F.array_min("cell") >= 0)


def _depth(words: DataFrame) -> int:
    """How many broad groups keep the largest cell within ``CELL_WORDS``."""
    for top in range(3, 13):
        cells = words.groupBy(F.array(*_broad_counts(F.col("word"), top)).alias("cell")).count()
        if (cells.agg(F.max("count")).first()[0] or 0) <= CELL_WORDS:
            break
    return top


def spelling_variants(occurrences: DataFrame, word: str = "word", least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The more frequent form that every word is probably a variant of.

    ``occurrences`` has one row for each occurrence of a word of Latin letters.
    Words with at least ``least_letters`` letters and ``least_count`` occurrences
    take part. Two are near if one inserted, deleted or replaced letter separates
    them. A word's form is its most frequent near word (of equal ones the first in
    code-point order), if that is at least ``ratio`` times as frequent.

    Returns ``word``, ``form`` (null without one), ``root`` (the end of the chain
    of forms, the word itself without a form), ``n``, ``n_near`` and ``form_n``.
    Null words are left out; an empty table gives an empty result.
    """
    own = F.col(word)
    words = settle(occurrences.where(F.length(own) >= least_letters).groupBy(own.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    cells = _visits(words, _depth(words)).groupBy("cell").applyInArrow(_cell_pairs, "word string, near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    near = cells.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    found = settle(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n"),
    ))
    # Each form is ``ratio`` times as frequent, so chains are short. Every turn doubles the steps taken.
    forms = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = forms.toDF("root", "next")
        forms = settle(forms.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(forms.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
