"""Remove passages that occur earlier in the corpus, by merging sorted suffixes.

A passage of ``LENGTH`` bytes is removed if the same bytes also start earlier.
Sorting every suffix would move the text a hundred times over, so one suffix
stands for many windows: each window of ``LENGTH`` bytes is anchored at the
smallest hashed ``GRAM`` inside it. Equal windows have equal anchors, and
neighbouring windows mostly share theirs.

1. Anchors whose gram occurs only once in the corpus can't belong to a repeated
   window and are left out.
2. Tasks sort the suffixes that start at the others and send them on as
   front-coded runs: each suffix only with what differs from the one before.
3. A loser tree merges the runs of a bucket. It carries the length of the prefix
   that each suffix shares with the last one out, so no byte known to be equal
   is compared again. Suffixes that share a gram come out side by side.
4. Among these, equal windows are found, and all but the earliest are removed.

A gram with more than ``WINDOW_PASSAGES`` anchors skips steps 2 and 3. Its
windows are dealt out by a hash of all their bytes, so they spread over many
tasks. Of equal windows in one task only the earliest is sent.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.components import settle
from seismolake.llm.ragged import SubstringHashes, repeats, text_pieces

LENGTH = 100
GRAM = 32
#: Anchors or suffixes that one bucket holds on average.
BUCKET_ROWS = 50_000
#: Suffixes that a task sorts into one run.
RUN_ROWS = 100_000
#: Passages whose windows are compared at a time, and the most that one gram brings together.
WINDOW_PASSAGES = 5_000
#: Windows of frequent grams that a task holds before it sends them on.
HELD_WINDOWS = 1_000_000


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a piece: hashed gram, place, and the first and last window they stand for."""
    grams = len(data) - GRAM + 1
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.view(np.uint64), none, none, none
    places = np.arange(grams)
    hashes = SubstringHashes(data).of(places, places + GRAM)
    # The place in the lower half lets the leftmost of equal grams win.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(anchor)), "right") - 1
    whole = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= bounds[text + 1])
    anchor = anchor[whole]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1] + 1))[: len(anchor)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    return hashes[anchor[first]], anchor[first], whole[first], whole[last[: len(first)]]


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that is at least ``known``."""
    size = min(len(a), len(b))
    differs = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size if not differs else size - 1 - (differs.bit_length() - 1 >> 3)


def front_code(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Sorted strings as shared prefix lengths, rest lengths and the rests."""
    shared, last = [], b""
    for string in strings:
        shared.append(_shared(last, string, 0))
        last = string
    rests = [string[known:] for string, known in zip(strings, shared, strict=True)]
    return np.array(shared, "<u2"), np.array(list(map(len, rests)), "<u2"), b"".join(rests)


def _decoded(shared: np.ndarray, sizes: np.ndarray, rests: bytes) -> Iterator[tuple[int, bytes]]:
    last, at = b"", 0
    for known, size in zip(shared.tolist(), sizes.tolist(), strict=True):
        last = last[:known] + rests[at : at + size]
        at += size
        yield known, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs; gives each string with its run and the prefix length it shares with the one before."""
    count = len(runs)
    known, strings = [0] * count, [None] * count

    def advance(run: int) -> None:
        known[run], strings[run] = next(runs[run], (-1, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser. Who shares more with the last string out comes first."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if strings[a] is None:
            return a, b
        shared = _shared(strings[a], strings[b], known[a])
        first, second = (a, b) if strings[a][shared:] <= strings[b][shared:] else (b, a)
        known[second] = shared
        return first, second

    for run in range(count):
        advance(run)
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while strings[best] is not None:
        yield best, known[best], strings[best]
        advance(best)
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _bytes(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(array).tobytes() for array in arrays]


def _spread_anchors(df: DataFrame, buckets: int) -> DataFrame:
    """The anchors of all texts, dealt to buckets by gram, many to a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column(0).to_numpy(), []
            for rows, data, bounds in text_pieces(batch.column(1)):
                gram, _, first, _ = anchors(data, bounds)
                text = np.searchsorted(bounds, first, "right") - 1
                found.append((gram, keys[rows][text], first - bounds[text]))
            if not found:
                continue
            gram, key, start = (np.concatenate(part) for part in zip(*found, strict=True))
            bucket = (gram % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            held = [(at, order[edges[at] : edges[at + 1]]) for at in np.flatnonzero(np.diff(edges))]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([at for at, _ in held], pa.int64()),
                "grams": [gram[own].tobytes() for _, own in held],
                "keys": [key[own].astype(np.int64).tobytes() for _, own in held],
                "starts": [start[own].astype(np.int64).tobytes() for _, own in held],
            })

    return df.mapInArrow(run, "bucket bigint, grams binary, keys binary, starts binary")


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _repeated_anchors(table: pa.Table) -> pa.Table:
    grams = _joined(table, "grams", np.uint64)
    shared, _ = repeats(grams)
    _, own, counts = np.unique(grams[shared], return_inverse=True, return_counts=True)
    keys, starts = _joined(table, "keys", np.int64)[shared], _joined(table, "starts", np.int64)[shared]
    return pa.table({"key": keys, "start": starts, "frequent": counts[own] > WINDOW_PASSAGES})


def _split_windows(hashes: np.ndarray, key: np.ndarray, start: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """The earliest of all equal windows (hash, key, start), and the others joined to spans (key, start, end)."""
    order = np.lexsort((hashes, start, key))
    hashes, key, start = hashes[order], key[order], start[order]
    # A row that is there twice has the same windows at the same places.
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (start[1:] != start[:-1]) | (key[1:] != key[:-1]))[: len(key)]
    hashes, key, start = hashes[new], key[new], start[new]
    _, later = repeats(hashes)
    earliest = hashes[~later], key[~later], start[~later]
    key, start = key[later], start[later]
    first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (start[1:] > start[:-1] + 1))[: len(key)])
    last = np.append(first[1:], len(key))[: len(first)] - 1
    return earliest, (key[first], start[first], start[last] + LENGTH)


def _suffix_runs(df: DataFrame, buckets: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at repeated anchors.

    Buckets from ``buckets`` on hold windows of frequent grams instead, with
    their hashes in ``rests``; those from ``2 * buckets`` on hold spans that are
    known to be repeats, with their ends in ``rests``.
    """
    names = ["bucket", "shared", "sizes", "rests", "fronts", "front_sizes", "keys", "starts"]

    def dealt(windows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        (hashes, key, start), (late_key, late_start, late_end) = _split_windows(*map(np.concatenate, zip(*windows, strict=True)))
        rows = []
        for base, by, rests, keys, starts in (
            (buckets, hashes, hashes, key, start), (2 * buckets, late_key.view(np.uint64), late_end, late_key, late_start)
        ):
            bucket = (by % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for at in np.flatnonzero(np.diff(edges)):
                own = order[edges[at] : edges[at + 1]]
                rows.append((base + int(at), b"", b"", *_bytes(rests[own]), b"", b"", *_bytes(keys[own], starts[own])))
        return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))

    def coded(suffixes: list[tuple]) -> pa.RecordBatch:
        by_bucket: dict[int, list[tuple]] = {}
        for suffix in suffixes:
            by_bucket.setdefault(suffix[0], []).append(suffix[1:])
        rows = []
        for bucket, own in by_bucket.items():
            own.sort()
            strings, fronts, keys, starts = zip(*own, strict=True)
            shared, sizes, rests = front_code(strings)
            rows.append((bucket, *_bytes(shared, sizes), rests, b"".join(fronts), *_bytes(np.array(list(map(len, fronts)), "<u2"), np.array(keys, np.int64), np.array(starts, np.int64))))
        return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: list[tuple] = []
        windows: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for rows, data, bounds in text_pieces(batch.column(1)):
                gram, place, first, last = anchors(data, bounds)
                text = np.searchsorted(bounds, first, "right") - 1
                kept, frequent = (
                    np.flatnonzero(np.isin(first, own.flatten().to_numpy() + np.repeat(bounds[:-1], own.value_lengths().to_numpy())))
                    for own in (column.slice(rows.start, rows.stop - rows.start) for column in batch.columns[2:])
                )
                if len(frequent):
                    counts = last[frequent] - first[frequent] + 1
                    at = np.repeat(first[frequent] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    owner = np.repeat(text[frequent], counts)
                    windows.append((SubstringHashes(data).of(at, at + LENGTH), batch.column(0).to_numpy()[rows][owner], at - bounds[owner]))
                    if sum(len(held[0]) for held in windows) >= HELD_WINDOWS:
                        yield dealt(windows)
                        windows = []
                raw = data.tobytes()
                bucket = gram[kept] % np.uint64(buckets)
                for at, a, l, r, t in zip(bucket.tolist(), place[kept].tolist(), first[kept].tolist(), last[kept].tolist(), text[kept].tolist(), strict=True):
                    suffixes.append((at, raw[a : r + LENGTH], raw[l:a], keys[rows.start + t], l - int(bounds[t])))
                if len(suffixes) >= RUN_ROWS:
                    yield coded(suffixes)
                    suffixes = []
        if suffixes:
            yield coded(suffixes)
        if windows:
            yield dealt(windows)

    return df.mapInArrow(run, "bucket bigint, shared binary, sizes binary, rests binary, fronts binary, front_sizes binary, keys binary, starts binary")


def _later_windows(passages: list[bytes], keys: list[int], starts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that equal an earlier one, joined to spans: key, start, end."""
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    data = np.frombuffer(b"".join(passages), np.uint8)
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(passages)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (np.cumsum(sizes) - sizes)[owner] + offset
    key, start = np.array(keys, np.int64)[owner], np.array(starts, np.int64)[owner] + offset
    return _split_windows(SubstringHashes(data).of(place, place + LENGTH), key, start)[1]


def _repeated_spans(table: pa.Table, buckets: int) -> pa.Table:
    """The repeats in one bucket, whichever of the three kinds it is."""
    kind = table["bucket"][0].as_py() // buckets
    if not kind:
        return _merged(table)
    keys, starts = _joined(table, "keys", np.int64), _joined(table, "starts", np.int64)
    if kind == 1:
        _, (keys, starts, ends) = _split_windows(_joined(table, "rests", np.uint64), keys, starts)
    else:
        ends = _joined(table, "rests", np.int64)
    return pa.table({"key": keys, "start": starts, "end": ends})


def _merged(table: pa.Table) -> pa.Table:
    """Merge the runs of one bucket and find the repeated windows."""
    rows = table.to_pylist()
    runs = [_decoded(np.frombuffer(row["shared"], "<u2"), np.frombuffer(row["sizes"], "<u2"), row["rests"]) for row in rows]
    places, cursors, found = [0] * len(rows), [0] * len(rows), []
    keys = [np.frombuffer(row["keys"], np.int64).tolist() for row in rows]
    starts = [np.frombuffer(row["starts"], np.int64).tolist() for row in rows]
    front_sizes = [np.frombuffer(row["front_sizes"], "<u2").tolist() for row in rows]
    # Of equal passages only the earliest is kept in memory; the others are repeats as a whole.
    group: dict[bytes, tuple[int, int]] = {}
    ready: list[tuple[bytes, int, int]] = []
    whole = array("q")

    def close() -> None:
        if len(group) > 1:
            ready.extend((passage, *place) for passage, place in group.items())
        group.clear()

    for run, known, string in merge_runs(runs):
        if known < GRAM:
            close()
            if len(ready) >= WINDOW_PASSAGES:
                found.append(_later_windows(*map(list, zip(*ready, strict=True))))
                ready.clear()
        at, cursor = places[run], cursors[run]
        size = front_sizes[run][at]
        passage, place = rows[run]["fronts"][cursor : cursor + size] + string, (keys[run][at], starts[run][at])
        if (first := group.setdefault(passage, place)) != place:
            group[passage], later = min(first, place), max(first, place)
            whole.extend((*later, later[1] + len(passage)))
        places[run], cursors[run] = at + 1, cursor + size
    close()
    if ready:
        found.append(_later_windows(*map(list, zip(*ready, strict=True))))
    found.append(tuple(np.frombuffer(whole, np.int64).reshape(-1, 3).T))
    key, start, end = (np.concatenate(part) for part in zip(*found, strict=True))
    return pa.table({"key": key, "start": start, "end": end})


def passage_runs(searched: DataFrame, buckets: int) -> DataFrame:
    """What ``_repeated_spans`` compares, by bucket, for texts given as ``key`` and ``text``."""
    wanted = _spread_anchors(searched, buckets).groupBy("bucket").applyInArrow(lambda table: _repeated_anchors(table), "key bigint, start bigint, frequent boolean")
    starts = [F.collect_set(F.when(own, F.col("start"))).alias(name) for name, own in (("starts", ~F.col("frequent")), ("frequent_starts", F.col("frequent")))]
    wanted = settle(wanted.groupBy("key").agg(*starts))
    return _suffix_runs(searched.join(wanted.hint("merge"), "key").select("key", "text", "starts", "frequent_starts"), buckets)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the passages of ``LENGTH`` bytes that also start earlier.

    Earlier means a smaller key, or the same key and a smaller start; matches
    don't cross texts. Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept`` (the bytes that stay), one row for each input row. A null text
    counts as empty. Keys are integers; rows that repeat a key count as one
    text, and rows without a key are left as they are.
    """
    texts = df.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    searched = texts.where(F.col("key").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = searched.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // 35 // BUCKET_ROWS
    runs = passage_runs(searched, buckets)
    spans = runs.groupBy("bucket").applyInArrow(lambda table: _repeated_spans(table, buckets), "key bigint, start bigint, end bigint")
    spans = settle(spans.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, own in zip(batch.column(1), batch.column(2), strict=True):
                raw, kept, at, count = value.as_py().encode(), [], 0, 0
                for span in own.as_py() or ():
                    if span["start"] > at or not count:
                        kept.append(raw[at : span["start"]])
                        count += 1
                    at = max(at, span["end"])
                kept.append(raw[at:])
                rest = b"".join(kept)
                rows.append((len(raw), len(raw) - len(rest), count, rest))
            columns = zip(*rows, strict=True) if rows else ([],) * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans.hint("merge"), "key", "left").select("key", "text", "spans")
    return joined.mapInArrow(cut, "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("key", key)
