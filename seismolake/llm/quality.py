"""Line-first quality rules: drop bad lines, then documents that lost too much.

Each line with a word is judged by itself. It fails if it is

* navigation: a third of its words or more are lone separators such as ``|``,
  not counting the dash or star that begins an item of a list;
* open: it ends without closing punctuation and has fewer than eight words, and
  so does a line beside it. Headings stand alone, and items of a list begin with
  a dash, a star, a bullet or a number, so both stay;
* noise: over a tenth of its characters are symbols, or a third of its words
  or more carry exclamation marks;
* boilerplate: a fifth of its words or more belong to phrases of ``BOILERPLATE``,
  so a long line may mention one.

A document is rejected if it has fewer than ten words, if over a fifth of its
words stand in five-word windows that occur twice or more in it, or if failing
lines hold over half of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seismolake.llm.ragged import (
    LEADING,
    LOWER,
    SubstringHashes,
    map_pieces,
    mix,
    owners,
    per_text,
    repeats,
    text_pieces,
    word_spans,
)

MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.20
MAX_LOST_SHARE = 0.5
WINDOW_WORDS = 5
OPEN_LINE_WORDS = 8

#: Phrases of notices and page furniture, in lower case.
BOILERPLATE = (
    b"all rights reserved",
    b"click here",
    b"cookie policy",
    b"enable javascript",
    b"licensed under the",
    b"lorem ipsum",
    b"privacy policy",
    b"sign up for our",
    b"subscribe to our",
    b"terms of service",
    b"terms of use",
)


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS = _flags(b"#*$%&|<>")
SEPARATORS = _flags(b"|/<>-")
CLOSING = _flags(b".!?:;\"')]")
#: Closing punctuation beyond ASCII, as the last three bytes of its UTF-8 form: … ” ’ 。 ！ ？
WIDE_CLOSING = np.array([int.from_bytes(mark.encode(), "big") for mark in "…”’。！？"])


@dataclass
class Assessment:
    """What the rules find in one piece of texts: arrays by text, then by line."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    base_failed: np.ndarray
    kept: np.ndarray
    line_starts: np.ndarray
    line_ends: np.ndarray
    line_fails: np.ndarray
    lines_before: np.ndarray


def _repeated_words(words: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Words of each text that stand in a window occurring twice or more in it."""
    windows = len(words) - WINDOW_WORDS + 1
    if windows <= 0:
        return np.zeros(texts, np.int64)
    keys = np.zeros(windows, np.uint64)
    for at in range(WINDOW_WORDS):
        keys = mix(keys + words[at : at + windows], at)
    whole = np.flatnonzero(owner[:windows] == owner[WINDOW_WORDS - 1 :])
    shared, _ = repeats(mix(keys[whole] + mix(owner[whole], 11)))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, whole[shared], 1)
    np.add.at(edges, whole[shared] + WINDOW_WORDS, -1)
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=texts)


def assess(data: np.ndarray, bounds: np.ndarray) -> Assessment:
    """Judge all lines and texts of one piece."""
    texts = len(bounds) - 1
    starts, ends, words_before = word_spans(data, bounds)
    owner = owners(words_before)
    n_words = np.diff(words_before)
    hashes = SubstringHashes(data)

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    # A word may end where the next text's first word starts; the two then cancel out.
    in_word = np.cumsum(in_word, dtype=np.int8)[:-1].astype(bool)
    letters = in_word & LEADING[data]
    symbols = SYMBOLS[data]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(breaks + 1, bounds[:-1][np.diff(bounds) > 0])
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 10)) if len(line_starts) else line_ends[:0]
    line_words = np.searchsorted(starts, np.append(line_starts, len(data)))
    wordy = np.diff(line_words) > 0
    line_starts, line_ends = line_starts[wordy], line_ends[wordy]
    first, last = line_words[:-1][wordy], line_words[1:][wordy]
    lines_before = np.searchsorted(line_starts, bounds)
    line_owner = owners(lines_before)

    _, later = repeats(mix(hashes.of(line_starts, line_ends) + mix(line_owner, 12)))
    n_dup_lines = np.bincount(line_owner[later], minlength=texts)
    n_repeat_words = _repeated_words(hashes.of(starts, ends), owner, texts)

    def in_lines(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return sums[line_ends] - sums[line_starts]

    line_letters, count = in_lines(letters), last - first
    lone = np.append(0, np.cumsum((ends - starts == 1) & SEPARATORS[data[starts]]))
    final = ends[last - 1]
    tail = (
        data[np.maximum(final - 3, 0)].astype(np.int64) << 16
        | data[np.maximum(final - 2, 0)].astype(np.int64) << 8
        | data[final - 1]
    )
    closed = CLOSING[data[final - 1]] | np.isin(tail, WIDE_CLOSING)
    marks = np.append(0, np.cumsum(data == 33))
    loud = np.append(0, np.cumsum(marks[ends] > marks[starts]))
    is_open = ~closed & (count < OPEN_LINE_WORDS)
    beside = np.zeros(len(count), bool)
    beside[1:] |= is_open[:-1] & (line_owner[1:] == line_owner[:-1])
    beside[:-1] |= is_open[1:] & (line_owner[1:] == line_owner[:-1])
    head, size = data[starts[first]], (ends - starts)[first]
    bullet = (size == 3) & (head == 0xE2) & (data[np.minimum(starts[first] + 1, len(data) - 1)] == 0x80)
    listed = ((size == 1) & ((head == 45) | (head == 42))) | bullet | ((head >= 48) & (head < 58) & np.isin(data[ends[first] - 1], (41, 46)))
    fails = (
        (3 * (lone[last] - lone[first] - (listed & (lone[first + 1] > lone[first]))) >= count)
        | (is_open & beside & ~listed)
        | (10 * in_lines(symbols) > line_letters)
        | (3 * (loud[last] - loud[first]) >= count)
    )
    lower, phrase_words = LOWER[data].tobytes(), np.zeros(len(line_starts), np.int64)
    for phrase in BOILERPLATE:
        at = lower.find(phrase)
        while at >= 0:
            line = np.searchsorted(line_starts, at, "right") - 1
            # The phrase must lie within the line, not run on into the next text.
            if at + len(phrase) <= line_ends[line]:
                phrase_words[line] += phrase.count(b" ") + 1
            at = lower.find(phrase, at + 1)
    fails |= (phrase_words > 0) & (5 * phrase_words >= count)

    word_chars = per_text(letters, bounds)
    lost = np.bincount(line_owner, weights=line_letters * fails, minlength=texts)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > round(100 * MAX_REPEATED_SHARE) * n_words)
    return Assessment(
        n_words, word_chars, per_text(symbols, bounds), n_dup_lines, n_repeat_words,
        base_failed, ~base_failed & (lost <= MAX_LOST_SHARE * word_chars),
        line_starts, line_ends, fails, lines_before,
    )


def quality_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict for every text, one row for each input row.

    Returns ``key``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``n_failed_lines``. A null text counts as empty: it has no words and fails.
    """

    def work(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        found = assess(data, bounds)
        failed = np.bincount(owners(found.lines_before)[found.line_fails], minlength=len(bounds) - 1)
        measures = {
            name: pa.array(getattr(found, name).astype(np.int64))
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        }
        verdicts = {name: pa.array(getattr(found, name)) for name in ("base_failed", "kept")}
        return pa.RecordBatch.from_pydict({key: rows.column(0), **measures, **verdicts, "n_failed_lines": pa.array(failed)})

    kind = df.schema[key].dataType.simpleString()
    return map_pieces(
        df.select(key, text), text, work,
        f"`{key}` {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, n_failed_lines bigint",
    )


def clean_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``df``.

    Null and empty texts go, as they have no words. All other columns are
    passed on as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text)
            for rows, data, bounds in text_pieces(batch.column(place)):
                found, piece = assess(data, bounds), batch.slice(rows.start, rows.stop - rows.start)
                texts = piece.column(place).to_pylist()
                for at in np.unique(owners(found.lines_before)[found.line_fails]):
                    own = slice(found.lines_before[at], found.lines_before[at + 1])
                    good = ~found.line_fails[own]
                    spans = zip(found.line_starts[own][good], found.line_ends[own][good], strict=True)
                    texts[at] = b"\n".join(data[start:end].tobytes() for start, end in spans).decode()
                columns = [pa.array(texts, batch.schema.field(place).type) if i == place else c for i, c in enumerate(piece.columns)]
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(found.kept))

    return df.mapInArrow(run, df.schema)
