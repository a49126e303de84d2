"""Near-duplicate documents: MinHash with tensored banding, then exact checks.

Two collections of ``COLLECTIONS`` short sketches are made for every document,
each of ``SKETCH_HASHES`` minhashes. Every pair of a left and a right sketch is
a table key, so 2 * 8 sketches serve 64 tables: for each pair of documents at a
similarity of 0.8 the chance to share a key is over 0.999, for the price of 32
minhashes.

Documents with equal shingle sets are one node from the start. Within each
bucket all nodes are compared with one of them on their full sets. That joins
nearly all copies, however large the bucket. What is left are buckets whose
other members still belong to different groups. These are gathered into cells,
and the members outside a cell's largest group, its probes, are compared with
all of the cell. Both sides are cut into chunks of about ``CHUNK`` nodes, and a
comparison holds one chunk of each, so no task holds a whole cell. Chunks hold
sets of like size, and only those whose sizes allow the similarity are paired.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.components import settle
from seismolake.llm.ragged import LOWER, SubstringHashes, map_pieces, mix, owners, repeats, word_spans
from seismolake.operators.linking import connect

COLLECTIONS = 8
SKETCH_HASHES = 2
CHUNK = 512


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of every text, and how many precede each text.

    Words are parted by ASCII white space and compared with A to Z in lower
    case. A text with fewer words than a shingle has one shingle of them all;
    a text without words has none.
    """
    data = LOWER[data]
    starts, ends, before = word_spans(data, bounds)
    hashes, owner = SubstringHashes(data).of(starts, ends), owners(before)
    place = np.arange(len(starts)) - before[:-1][owner]
    left = np.diff(before)[owner] - place
    shingles = np.zeros(len(starts), np.uint64)
    for at in range(words):
        following = np.append(hashes[at:], np.zeros(min(at, len(hashes)), np.uint64))
        shingles = np.where(left > at, mix(shingles + following, at + 1), shingles)
    whole = (left >= words) | (place == 0)
    shingles, owner = shingles[whole], owner[whole]
    _, later = repeats(mix(shingles + mix(owner, 21)))
    shingles, owner = shingles[~later], owner[~later]
    return shingles, np.searchsorted(owner, np.arange(len(bounds)))


def _sketches(shingles: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sketch keys of every text that has shingles, left collection first."""
    starts = before[:-1][np.diff(before) > 0]
    keys = np.zeros((len(starts), 2 * COLLECTIONS), np.uint64)
    for at in range(2 * COLLECTIONS):
        for part in range(SKETCH_HASHES):
            values = mix(shingles, 100 + at * SKETCH_HASHES + part)
            keys[:, at] = mix(keys[:, at] + np.minimum.reduceat(values, starts), at)
    return keys


def _lists(values: np.ndarray, before: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(values.view(np.int64)))


def _features(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``doc``, ``n_shingles``, two sums that name the shingle set, and its sketches."""

    def work(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        shingles, before = shingle_sets(data, bounds, words)
        size = np.diff(before)
        sums = [np.append(np.uint64(0), np.cumsum(mix(shingles, salt))) for salt in (31, 32)]
        names = [(total[before[1:]] - total[before[:-1]]).view(np.int64) for total in sums]
        keys = _sketches(shingles, before)
        held = np.append(0, np.cumsum((size > 0) * COLLECTIONS))
        left, right = (np.ascontiguousarray(half).ravel() for half in (keys[:, :COLLECTIONS], keys[:, COLLECTIONS:]))
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(size), *map(pa.array, names), _lists(left, held), _lists(right, held)],
            names=["doc", "n_shingles", "set_a", "set_b", "left", "right"],
        )

    return map_pieces(
        df.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text")), "text", work,
        "doc bigint, n_shingles bigint, set_a bigint, set_b bigint, left array<bigint>, right array<bigint>",
    )


def _sets(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``node`` and its full set of shingles."""

    def work(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        shingles, before = shingle_sets(data, bounds, words)
        return pa.RecordBatch.from_arrays([rows.column(0), _lists(shingles, before)], names=["node", "shingles"])

    return map_pieces(df.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text")), "text", work, "node bigint, shingles array<bigint>")


def _cell_links(percent: int):
    """Compare one chunk of probes with one chunk of nodes, on full sets."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        probe = table["probe"].to_numpy()
        nodes, groups = table["node"].to_numpy(), table["label"].to_numpy()
        lists = table["shingles"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        starts = np.append(0, np.cumsum(sizes))
        held = np.flatnonzero(~probe)
        if not len(held) or not probe.any():
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        held_codes = np.concatenate([codes[starts[i] : starts[i + 1]] for i in held])
        held_starts = np.append(0, np.cumsum(sizes[held]))[:-1]
        present = np.zeros(len(values), np.int32)
        links = []
        for at in np.flatnonzero(probe):
            own = codes[starts[at] : starts[at + 1]]
            present[own] = 1
            common = np.add.reduceat(present[held_codes], held_starts)
            present[own] = 0
            near = 100 * common >= percent * (sizes[at] + sizes[held] - common)
            links += [(nodes[at], nodes[other]) for other in held[near & (groups[held] != groups[at])]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def cell_chunks(placed: DataFrame, percent: int) -> DataFrame:
    """The pairs of chunks that the nodes of every cell are compared in.

    ``placed`` has ``cell``, ``node``, ``label`` and ``n_shingles``. Returns these
    with ``pair``, which names a chunk of probes and a chunk of nodes, and
    ``probe``, which tells the two sides apart: one row for each pair that a node
    takes part in. Sizes are classed so that sets similar enough are in the same
    class or in neighbouring ones.
    """
    placed = placed.withColumn("class", F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(math.log(100 / percent) + 1e-9)) if percent < 100 else F.col("n_shingles"))
    main = placed.groupBy("cell", "label").agg(F.count("*").alias("n")).groupBy("cell").agg(F.max(F.struct("n", "label"))["label"].alias("main"))
    placed = placed.join(main.hint("merge"), "cell")
    sizes = placed.groupBy("cell", "class").agg(
        F.ceil(F.count("*") / CHUNK).alias("chunks"), F.ceil(F.count_if(F.col("label") != F.col("main")) / CHUNK).alias("probe_chunks")
    )
    sides = []
    for probe, own, other in ((False, "chunks", "probe_chunks"), (True, "probe_chunks", "chunks")):
        near = sizes.select("cell", F.explode(F.array(*(F.col("class") + by for by in (-1, 0, 1)))).alias("class"), F.col("class").alias("other_class"), F.col(other).alias("others")).where("others > 0")
        side = placed.where("label <> main") if probe else placed
        side = side.join(sizes.select("cell", "class", F.col(own).alias("own")).hint("merge"), ["cell", "class"]).join(near.hint("merge"), ["cell", "class"])
        side = side.withColumn("chunk", F.pmod(F.xxhash64("node"), "own")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1)))
        mine, theirs = F.struct("class", "chunk"), F.struct(F.col("other_class").alias("class"), F.col("other").alias("chunk"))
        pair = F.struct((mine if probe else theirs).alias("probes"), (theirs if probe else mine).alias("nodes"))
        sides.append(side.select("cell", pair.alias("pair"), "node", "label", "n_shingles", F.lit(probe).alias("probe")))
    return sides[0].union(sides[1])


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more; groups are what links connect.
    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key of the
    group) and ``kept`` (true for that document), one row for each input row.

    Keys are integers. Documents without words are linked with nothing. Rows
    that repeat a key count as one document. A row without a key takes the
    group of its exact copies, if any, and is never the kept one.
    """
    features = settle(_features(df, key, text, words))
    same = ["set_a", "set_b", "n_shingles"]
    nodes = (features.where("n_shingles > 0 and doc is not null").groupBy(*same)
             .agg(F.min(F.struct("doc", "left", "right")).alias("one")).select(*same, "one.*"))
    nodes = settle(nodes)

    keys = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: a.bitwiseXOR(b))))
    entries = nodes.select(F.explode(keys).alias("bucket"), F.col("doc").alias("node"))
    buckets = entries.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"), F.count("*").alias("members"))
    buckets = buckets.where("centre < last").drop("last")
    members = settle(entries.join(buckets.hint("merge"), "bucket"))

    involved = members.select(F.col("node").alias(key)).distinct()
    sets = settle(_sets(df.select(key, text).join(involved.hint("merge"), key, "left_semi"), key, text, words).distinct())
    pairs = members.where("node <> centre").select("centre", "node").distinct()
    common = F.size(F.array_intersect("shingles", "others"))
    links = (pairs.join(sets.hint("merge"), "node").join(sets.toDF("centre", "others").hint("merge"), "centre")
             .where(100 * common >= percent * (F.size("shingles") + F.size("others") - common))
             .select(F.col("centre").alias("a"), F.col("node").alias("b")))
    links = settle(links)
    labels = connect(links, "a", "b")

    rest = (members.where("node <> centre and members > 2").join(labels.hint("merge"), "node", "left")
            .select("bucket", "node", F.coalesce("root", "node").alias("label")))
    open_buckets = (rest.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("node").alias("hub"))
                    .where("low <> high").select("bucket", "hub"))
    rest = settle(rest.join(open_buckets.hint("merge"), "bucket").select("hub", "node", "label").distinct())
    cells = connect(rest, "hub", "node").toDF("node", "cell")
    placed = rest.select("node", "label").distinct().join(cells.hint("merge"), "node")
    placed = settle(placed.join(sets.select("node", F.size("shingles").alias("n_shingles")).hint("merge"), "node"))
    compared = cell_chunks(placed, percent).join(sets.hint("merge"), "node").select("cell", "pair", "node", "label", "probe", "shingles")
    more = compared.groupBy("cell", "pair").applyInArrow(_cell_links(percent), "a bigint, b bigint")

    labels = connect(links.union(more), "a", "b")
    least = labels.groupBy("root").agg(F.min("node").alias("least"))
    groups = nodes.select(*same, F.col("doc").alias("node")).join(labels.join(least.hint("merge"), "root").hint("merge"), "node", "left")
    groups = groups.select(*same, F.coalesce("least", "node").alias("group"))
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc"))
    return (features.select("doc", *same).join(groups.hint("merge"), same, "left")
            .select(F.col("doc").alias(key), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))))
