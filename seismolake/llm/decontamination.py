"""Find benchmark items inside documents, with a few edits allowed.

If a passage matches an item with ``n`` q-grams with at most ``k`` edits, the two
share at least ``n - k * q`` of them, and these lie on neighbouring diagonals. So
the q-grams of every document are looked up in an index of the items, hits are
counted in overlapping bands of diagonals, and only bands with enough hits are
verified by an alignment within the band.

Only distinctive q-grams are counted, those in at most ``COMMON`` places of the
items. What very many items share, like the frame of a template, would give a hit
for each of them at every place. Items with too few distinctive q-grams for the
edits that their length allows are searched in windows of the texts instead: a
window needs enough q-grams of any such item, then enough short grams of the item
itself, and what is left is aligned with the whole window. This takes little
memory, but time for every item of a template wherever its frame occurs.

Very short items must occur exactly, from one word bound to another. They are found
by hashes of their bytes.

Texts are compared in lower case with each run of white space as one space.

The benchmark is a stated set of queries. It is held in each task in blocks of
``BLOCK_BYTES``; a larger benchmark takes more passes over the documents, never
more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.ragged import NO_LETTER, SPACE, SubstringHashes, fold_case, mix, text_pieces

Q = 12
#: Share of an item's bytes that may be edited, where its length leaves enough shared q-grams.
EDIT_SHARE = 0.08
#: Shared q-grams that the filter asks for at least.
LEAST_SHARED = 8
#: Shorter items are looked for without edits.
LEAST_EDITED_BYTES = 40
#: Places in the items of a block that a q-gram may have to be distinctive.
COMMON = 64
BLOCK_BYTES = 8 << 20
#: Places in a text whose hits are counted at once, and cells of an alignment.
WINDOW = 1 << 16
CELLS = 1 << 20
#: Machine words of items that are aligned with whole windows at once, and windows' items that wait for it.
WORDS_AT_ONCE = 1 << 13
PAIRS_AT_ONCE = 1 << 16

_SLOT_BITS = 20
#: Bytes of words: letters, digits and bytes of longer characters.
_IN_WORD = ~NO_LETTER
_IN_WORD[48:58] = True


def fold(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case, with one space for each run of white space, and their new bounds."""
    folded = fold_case(data)
    folded[SPACE[data]] = 32
    kept = np.ones(len(data) + 1, bool)
    kept[1:-1] = (folded[1:] != 32) | (folded[:-1] != 32)
    kept[bounds] = True
    before = np.append(0, np.cumsum(kept[:-1]))
    return folded[kept[:-1]], before[bounds]


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` on, ``count`` of them."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for the q-gram at every position."""
    count = len(data) - Q + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    eights = np.ndarray(count + Q - 8, "<u8", np.ascontiguousarray(data), strides=(1,))
    codes = eights[:count] * np.uint64(0x9E3779B97F4A7C15)
    codes ^= eights[Q - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    return codes


def _short_grams(data: np.ndarray) -> np.ndarray:
    """A 16-bit code for the three bytes at every position."""
    wide = data.astype(np.uint32)
    return ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1) >> 16).astype(np.uint16)


def fewest_edits(items: list[np.ndarray], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least edits between each item and any passage of its own window of ``data``.

    Myers' bit-parallel alignment: a word holds 64 rows of a column. The words of an
    item work on columns one after the other, so that each finds what the word
    above it passed on a step before.
    """
    sizes = np.array([len(item) for item in items])
    words = -(-sizes // 64)
    first, count, pad = np.cumsum(words) - words, int(words.sum()), int(words.max())
    last, pair, row = first + words - 1, np.repeat(np.arange(len(items)), words), _ranges(np.zeros(len(items), np.int64), words)

    # 255 is in no UTF-8 text: it stands before and after a window and matches nothing.
    steps = int((ends - starts).max()) + pad
    place = starts[:, None] + np.arange(-pad, steps)
    inside = (place >= starts[:, None]) & (place < ends[:, None])
    columns = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 255).astype(np.int64).ravel() * count
    at = pair * (steps + pad) + pad - row
    byte, spot = np.concatenate(items).astype(np.int64), _ranges(np.zeros(len(items), np.int64), sizes)
    equal = np.zeros(256 * count, np.uint64)
    np.add.at(equal, byte * count + np.repeat(first, sizes) + spot // 64, np.uint64(1) << (spot % 64).astype(np.uint64))

    one, own = np.uint64(1), np.arange(count)
    top = np.full(count, 63, np.uint64)
    top[last] = (sizes - 1) % 64
    more, less = np.full(count, ~np.uint64(0)), np.zeros(count, np.uint64)
    up, down = np.zeros(count + 1, np.uint64), np.zeros(count + 1, np.uint64)
    cost, least = sizes.copy(), sizes.copy()
    for step in range(steps):
        same = equal[columns[at + step] + own]
        vertical = same | less
        same |= down[:-1]
        across = (((same & more) + more) ^ more) | same
        rise, fall = less | ~(across | more), more & across
        rise_out, fall_out = (rise >> top) & one, (fall >> top) & one
        rise, fall = (rise << one) | up[:-1], (fall << one) | down[:-1]
        more, less = fall | ~(vertical | rise), rise & vertical
        up[1:], down[1:] = rise_out, fall_out
        up[first] = down[first] = 0
        cost += rise_out[last].astype(np.int64) - fall_out[last].astype(np.int64)
        np.minimum(least, cost, out=least)
    return least


def _closest(text: np.ndarray, item: np.ndarray, edits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text and item once, with the fewest edits."""
    order = np.lexsort((edits, item, text))
    text, item, edits = text[order], item[order], edits[order]
    new = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))[: len(text)]
    return text[new], item[new], edits[new]


class FramedItems:
    """Items of like size that consist mostly of what many items share."""

    def __init__(self, numbers: np.ndarray, texts: list[np.ndarray], edits: np.ndarray):
        self.numbers, self.texts, self.edits = numbers, texts, edits
        sizes = np.array([len(text) for text in texts])
        self.reach = int((sizes + edits).max())
        self.grams = np.concatenate([_short_grams(text) for text in texts])
        self.first, self.needed = np.cumsum(sizes - 2) - (sizes - 2), sizes - 2 - 3 * edits

    def windows(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and end of windows, one of which holds any passage that an item can match."""
        count = np.maximum(1, -(-np.diff(bounds) // self.reach) - 1)
        text = np.repeat(np.arange(len(count)), count)
        start = bounds[text] + self.reach * _ranges(np.zeros(len(count), np.int64), count)
        return text, start, np.minimum(start + 2 * self.reach, bounds[text + 1])

    def found(self, data: np.ndarray, bounds: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and edits of every item found; ``hits`` counts the q-grams of any item before each place."""
        text, start, end = self.windows(bounds)
        likely = np.flatnonzero(hits[end] - hits[start] >= LEAST_SHARED)
        present, waiting, n_waiting, results = np.zeros(1 << 16, bool), [], 0, [(np.zeros(0, np.int64),) * 3]
        for window in likely:
            grams = _short_grams(data[start[window] : end[window]])
            present[grams] = True
            item = np.flatnonzero(np.add.reduceat(present[self.grams], self.first, dtype=np.int32) >= self.needed)
            present[grams] = False
            waiting.append((np.full(len(item), window), item))
            n_waiting += len(item)
            if n_waiting >= PAIRS_AT_ONCE or window == likely[-1]:
                window, item = map(np.concatenate, zip(*waiting, strict=True))
                least = self._aligned(data, start[window], end[window], item)
                near = least <= self.edits[item]
                results.append((text[window[near]], self.numbers[item[near]], least[near]))
                waiting, n_waiting = [], 0
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _aligned(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        at_once = max(1, min(WORDS_AT_ONCE * 64, 2 * CELLS) // (2 * self.reach))
        parts = [slice(at, at + at_once) for at in range(0, len(item), at_once)]
        least = [fewest_edits([self.texts[own] for own in item[part]], data, start[part], end[part]) for part in parts]
        return np.concatenate([np.zeros(0, np.int64), *least])


class ItemIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        same = {}
        for key, text in items:
            raw = np.frombuffer((text or "").strip().encode(), np.uint8)
            same.setdefault(fold(raw, np.array([0, len(raw)]))[0].tobytes(), []).append(key)
        same.pop(b"", None)
        texts = [np.frombuffer(text, np.uint8) for text in same]
        codes = np.concatenate([_grams(data) if len(data) >= LEAST_EDITED_BYTES else np.zeros(0, np.uint64) for data in texts] or [np.zeros(0, np.uint64)])
        grams = np.array([max(0, len(data) - Q + 1) if len(data) >= LEAST_EDITED_BYTES else 0 for data in texts], np.int64)
        order = np.argsort(codes, kind="stable")
        codes, item = codes[order], np.repeat(np.arange(len(texts)), grams)[order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
        places = np.diff(np.append(first, len(codes)))
        light = np.repeat(places <= COMMON, places)
        distinctive = np.bincount(item[light], minlength=len(texts))

        # Items with enough distinctive q-grams come first, then other items with edits, then short ones.
        edits = np.minimum((EDIT_SHARE * np.array([len(data) for data in texts])).astype(np.int64), (grams - LEAST_SHARED) // Q)
        kind = np.where(grams == 0, 2, distinctive - edits * Q < LEAST_SHARED)
        rank, keys = np.argsort(kind, kind="stable"), list(same.values())
        self.keys, self.n_distinctive, self.n_edited = [keys[at] for at in rank], int((kind == 0).sum()), int((kind < 2).sum())
        self.texts = [texts[at] for at in rank]
        self.sizes = np.array([len(data) for data in self.texts], np.int64)
        self.edits = edits[rank][: self.n_edited]
        self.shared = (distinctive[rank][: self.n_edited] - self.edits * Q)[: self.n_distinctive]
        framed = np.arange(self.n_distinctive, self.n_edited)
        like = np.frexp(self.sizes[framed])[1]
        self.framed = [FramedItems(own, [self.texts[at] for at in own], self.edits[own]) for own in (framed[like == size] for size in np.unique(like))]
        self.framed_codes, self.framed_slots = np.unique(codes[kind[item] == 1]), np.zeros(1 << _SLOT_BITS, bool)
        self.framed_slots[self.framed_codes >> np.uint64(64 - _SLOT_BITS)] = True
        light &= kind[item] == 0
        offsets = _ranges(np.zeros(len(texts), np.int64), grams)[order]
        self.codes, self.items, self.offsets = codes[light], np.argsort(rank)[item[light]], offsets[light]
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[self.codes >> np.uint64(64 - _SLOT_BITS)] = True

        plain = self.texts[self.n_edited :]
        ends = np.cumsum([len(data) for data in plain], dtype=np.int64)
        starts = np.append(0, ends)[: len(plain)]
        codes = SubstringHashes(np.concatenate(plain)).of(starts, ends) if plain else np.zeros(0, np.uint64)
        self.plain = np.argsort(codes, kind="stable")
        self.plain_codes, self.plain_sizes = codes[self.plain], np.unique(ends - starts)

    def bands(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and first diagonal of every band with enough shared q-grams."""
        codes = _grams(data)
        # All hits of a band lie within so many places, so windows that overlap by them miss none.
        overlap = int((self.sizes[: self.n_distinctive] + 2 * self.edits[: self.n_distinctive]).max()) + 1
        window = max(WINDOW, overlap)
        found = [self._bands_between(codes, bounds, at, at + window + overlap) for at in range(0, len(codes), window)]
        found = np.unique(np.stack([np.concatenate(part) for part in zip(*found, strict=True)]), axis=1)
        return found[0], found[1], found[2]

    def _bands_between(self, codes: np.ndarray, bounds: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = codes[start:end]
        at = np.flatnonzero(self.slots[codes >> np.uint64(64 - _SLOT_BITS)])
        first = np.searchsorted(self.codes, codes[at], "left")
        count = np.searchsorted(self.codes, codes[at], "right") - first
        at, first, count = at[count > 0] + start, first[count > 0], count[count > 0]
        text = np.searchsorted(bounds, at, "right") - 1
        whole = at + Q <= bounds[text + 1]
        at, text, first, count = at[whole], text[whole], first[whole], count[whole]
        entry = _ranges(first, count)
        at, text = np.repeat(at, count), np.repeat(text, count)
        item = self.items[entry]
        step = self.edits[item] + 1
        # Item starts before the text's own start are possible, down to minus the edits.
        band = (at - self.offsets[entry] + self.sizes[item]) // step
        text, item, band = np.tile(text, 2), np.tile(item, 2), np.append(band, band - 1)
        key = mix(mix(mix(text) + item.astype(np.uint64), 1) + band.astype(np.uint64), 2)
        _, sample, hits = np.unique(key, return_index=True, return_counts=True)
        sample = sample[hits >= self.shared[item[sample]]]
        text, item, band = text[sample], item[sample], band[sample]
        return text, item, band * (self.edits[item] + 1) - self.sizes[item]

    def aligned(self, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Least edits between each item and any passage of its text within the band."""
        edits, sizes = self.edits[item], self.sizes[item]
        width = int(4 * edits.max() + 3)
        kind = np.int16 if sizes.max() < 1 << 14 else np.int32
        step, one = np.arange(width, dtype=kind), kind(1)
        base = start - edits
        ends = [np.flatnonzero(sizes == size) for size in range(sizes.max() + 1)]
        patterns = np.zeros((len(item), sizes.max()), np.int16)
        for row, own in enumerate(item):
            patterns[row, : sizes[row]] = self.texts[own]
        place = base[:, None] + np.arange(width + int(sizes.max()))
        inside = (place >= bounds[text][:, None]) & (place < bounds[text + 1][:, None])
        passage = np.where(inside, data[np.clip(place, 0, len(data) - 1)], -1).astype(np.int16)
        costs = np.zeros((len(item), width + 1), kind)
        costs[:, -1] = np.iinfo(kind).max // 2
        least = np.zeros(len(item), np.int64)
        for row in range(int(sizes.max())):
            best = costs[:, :-1] + (passage[:, row : row + width] != patterns[:, row : row + 1])
            np.minimum(best, costs[:, 1:] + one, out=best)
            best -= step
            np.minimum.accumulate(best, axis=1, out=best)
            np.add(best, step, out=costs[:, :-1])
            done = ends[row + 1]
            if len(done):
                least[done] = costs[done].min(axis=1)
        return least

    def exact(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and item of every short item that stands in a text between word bounds."""
        none = np.zeros(0, np.int64)
        if not len(self.plain) or not len(data):
            return none, none
        inside, edge = _IN_WORD[data], np.ones(len(data) + 1, bool)
        edge[1:-1] = ~(inside[1:] & inside[:-1])
        edge[bounds] = True
        starts = np.flatnonzero(edge[:-1] & (data != 32))
        text, hashes = np.searchsorted(bounds, starts, "right") - 1, SubstringHashes(data)
        room, found = bounds[text + 1] - starts, [(none, none)]
        for size in self.plain_sizes:
            at = np.flatnonzero(room >= size)
            at = at[edge[starts[at] + size]]
            codes = hashes.of(starts[at], starts[at] + size)
            first = np.searchsorted(self.plain_codes, codes, "left")
            count = np.searchsorted(self.plain_codes, codes, "right") - first
            found.append((text[np.repeat(at, count)], self.plain[_ranges(first, count)] + self.n_edited))
        pairs = np.unique(np.stack([np.concatenate(part) for part in zip(*found, strict=True)]), axis=1)
        return pairs[0], pairs[1]

    def leaks(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and edits of every item found in a text."""
        data, bounds = fold(data, bounds)
        text, item = self.exact(data, bounds)
        parts = (text, item, np.zeros(len(text), np.int64)), self.distinctive(data, bounds), self.mostly_shared(data, bounds)
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def mostly_shared(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and edits of every item found that has too few distinctive q-grams."""
        none = (np.zeros(0, np.int64),) * 3
        if not self.framed or len(data) < Q:
            return none
        codes = _grams(data)
        at = np.flatnonzero(self.framed_slots[codes >> np.uint64(64 - _SLOT_BITS)])
        hits = np.zeros(len(data) + 1, np.int64)
        hits[at + 1] = np.isin(codes[at], self.framed_codes)
        np.cumsum(hits, out=hits)
        return _closest(*map(np.concatenate, zip(*(items.found(data, bounds, hits) for items in self.framed), strict=True)))

    def distinctive(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and edits of every item found that has enough distinctive q-grams."""
        text, item, start = self.bands(data, bounds) if self.n_distinctive and len(data) >= Q else (np.zeros(0, np.int64),) * 3
        if not len(text):
            return text, item, start
        # Alignments of like size are made together, as many as fit the cells.
        order = np.argsort(self.sizes[item], kind="stable")
        text, item, start, least, at = text[order], item[order], start[order], [], 0
        while at < len(item):
            largest = self.sizes[item[min(at + 255, len(item) - 1)]] + 4 * self.edits.max() + 3
            to = at + max(1, min(256, CELLS // int(largest)))
            least.append(self.aligned(data, bounds, text[at:to], item[at:to], start[at:to]))
            at = to
        least = np.concatenate(least)
        near = least <= self.edits[item]
        return _closest(text[near], item[near], least[near])


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in blocks of about ``BLOCK_BYTES``."""
    items = items.select(key, text).where(F.col(text).isNotNull())
    total = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == block) if blocks > 1 else items
        yield [tuple(row) for row in own.collect()]


def find_leaks(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item found in it: both keys and the edits between them.

    Documents and items with null or empty texts give no rows. Repeated
    documents are each reported, as are repeated items. Keys are of any type, and
    other columns are left out. An empty table gives an empty result.
    """
    kinds = f"`{key}` {documents.schema[key].dataType.simpleString()}, `{item_key}` {items.schema[item_key].dataType.simpleString()}, edits bigint"
    item_type = items.select(item_key).limit(0).toArrow().schema.field(0).type
    found = []
    for block in item_blocks(items, item_key, item_text):

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block)
            for batch in batches:
                for rows, data, bounds in text_pieces(batch.column(1)):
                    texts, own, edits = index.leaks(data, bounds)
                    if len(texts):
                        keys = [index.keys[at] for at in own]  # equal items are one item with several keys
                        texts, edits = (np.repeat(part, list(map(len, keys))) for part in (texts + rows.start, edits))
                        names = pa.array([name for some in keys for name in some], item_type)
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(texts)), names, pa.array(edits)], names=[key, item_key, "edits"])

        found.append(documents.select(key, text).mapInArrow(run, kinds))
    return reduce(DataFrame.unionByName, found)


def drop_leaks(documents: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, in the columns of ``documents``."""
    for block in item_blocks(items, item_key, item_text):

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for rows, data, bounds in text_pieces(batch.column(batch.schema.get_field_index(text))):
                    clean[index.leaks(data, bounds)[0] + rows.start] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
