"""Whole batches of texts as flat numpy arrays.

Arrow hands a task its texts as one run of UTF-8 bytes with the bounds of each
text. The helpers here work on such a run at once instead of text by text:
they find words, hash any substring and mark repeats. Batches are cut into
pieces of about a megabyte at text bounds, which keeps the arrays in cache and
memory bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 20

_U64 = np.uint64
_ROOT = 0x9E3779B97F4A7C15 | 3  # odd, so it has an inverse modulo 2**64
_ROOT_INVERSE = pow(_ROOT, -1, 1 << 64)

#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All bytes but ASCII letters and bytes of longer characters.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Bytes that begin a code point.
LEADING = (np.arange(256) & 0xC0) != 0x80
#: Lower-cases A to Z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and Latin-1 letters; lengths stay."""
    folded = LOWER[data]
    if len(data) > 1:
        capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
        folded[capital] += 32
    return folded


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64); equal values stay equal."""
    x = values.astype(_U64) + _U64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


BYTE_VALUES = mix(np.arange(256, dtype=_U64), 7)


def _powers(root: int, size: int) -> np.ndarray:
    factors = np.full(size, root, _U64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@lru_cache(maxsize=1)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_ROOT, size), _powers(_ROOT_INVERSE, size)


class SubstringHashes:
    """64-bit hashes of any substrings of a byte run, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = max(PIECE_BYTES, 1 << len(data).bit_length())
        forward, self._back = _power_tables(size)
        self._sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(BYTE_VALUES[data] * forward[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(_U64))


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into pieces: rows, their bytes, and the bounds of each row's text.

    Null texts count as empty. A piece ends before the text that would take it
    past ``limit``; a longer text makes a piece of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield slice(at, to), raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def map_pieces(
    df: DataFrame, text: str, work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``work(rows, bytes, bounds)`` to every piece of the ``text`` column, inside the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_pieces(batch.column(text)):
                made = work(batch.slice(rows.start, rows.stop - rows.start), data, bounds)
                if made is not None and made.num_rows:
                    yield made

    return df.mapInArrow(run, schema)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``flags``, one for each byte, over every text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def word_spans(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and how many words precede each text (with the total at the end).

    ``gaps`` flags the bytes that part words.
    """
    space = gaps[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = space
    before[bounds] = True
    after = np.ones(len(data) + 1, bool)
    after[:-1] = space
    after[bounds] = True
    starts = np.flatnonzero(~space & before[:-1])
    ends = np.flatnonzero(~space & after[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def owners(counts: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, given how many items precede each text."""
    return np.repeat(np.arange(len(counts) - 1), np.diff(counts))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two flags for each key: it occurs more than once, and an equal key stands before it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    shared, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    shared[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return shared, later
