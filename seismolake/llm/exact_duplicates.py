"""Exact duplicates by Grace hash partitioning, comparing complete texts.

First every task collapses the copies among its own rows, so a text that fills
a third of the table leaves each task once. What is left is dealt by a hash of
the text into buckets, Spark's shuffle files being the spill files. Each bucket
is read through one hash table of whole texts (a Python ``dict``, which probes
by open addressing and compares complete keys). When a table is full, texts
that it doesn't hold yet are passed on to the next level, where another hash
deals them anew, until every text has met all of its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.components import settle

#: Bytes of distinct texts that one table holds. Buckets are planned at half of it.
TABLE_BYTES = 32 << 20


class _Table:
    """Distinct texts with the number of rows, the row that stays, and the ids merged into each."""

    def __init__(self, limit: int):
        self.limit, self.held, self.texts = limit, 0, {}

    def full(self) -> bool:
        return self.held >= self.limit

    def add(self, text: bytes, digest: bytes, ids: list[int], n: int, last: tuple) -> list | None:
        """Count ``n`` rows of ``text``; None if the table is full and doesn't hold it."""
        entry = self.texts.get(text)
        if entry is None:
            if self.full():
                return None
            self.held += len(text)
            entry = self.texts[text] = [digest, ids, n, last]
        else:
            entry[1] += ids
            entry[2] += n
            entry[3] = max(entry[3], last)
        return entry


def _rank(key: object, row: int) -> tuple:
    """Rows in the order in which they stay: the largest key, null last, then the latest row."""
    return (key is not None, key, row) if key is not None else (False, row)


def _batch(schema: pa.Schema, **columns: list) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(field.name, [None] * size), field.type) for field in schema], schema=schema)


def _local_copies(schema: pa.Schema, limit: int):
    """One row for each document, and one with the text for each text that a table of this task holds."""

    def flush(table: _Table) -> pa.RecordBatch:
        texts, entries = list(table.texts), list(table.texts.values())
        return _batch(
            schema, copy=[entry[1][0] for entry in entries], digest=[entry[0] for entry in entries], text=texts,
            n=[entry[2] for entry in entries], last_key=[entry[3][1] if entry[3][0] else None for entry in entries], last_row=[entry[3][-1] for entry in entries],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, table = TaskContext.get().partitionId() << 33, _Table(limit)
        for batch in batches:
            keys, copies, digests, first = batch.column(0).to_pylist(), [], [], row
            for key, text in zip(keys, batch.column(1).cast(pa.large_binary()), strict=True):
                text = text.as_py()
                entry = table.texts.get(text)
                if entry is None:
                    if table.full():
                        yield flush(table)
                        table = _Table(limit)
                    entry = table.add(text, hashlib.sha256(text).digest(), [row], 1, _rank(key, row))
                else:
                    table.add(text, entry[0], [], 1, _rank(key, row))
                copies.append(entry[1][0])
                digests.append(entry[0])
                row += 1
            yield _batch(schema, key=keys, row=list(range(first, row)), copy=copies, digest=digests)
        if table.texts:
            yield flush(table)

    return run


def _merge_bucket(schema: pa.Schema, limit: int):
    """The group of every text in a bucket; texts that find the table full come back with their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Table(limit)
        for batch in batches:
            rest = []
            columns = [batch.column(name).to_pylist() for name in ("copy", "digest", "text", "n", "last_key", "last_row")]
            for at, (copy, digest, text, n, key, row) in enumerate(zip(*columns, strict=True)):
                if table.add(text, digest, [copy], n, _rank(key, row)) is None:
                    rest.append(at)
            if rest:
                yield batch.take(pa.array(rest)).select(schema.names)
        for _, copies, n, last in table.texts.values():
            size, key = len(copies), last[1] if last[0] else None
            yield _batch(schema, copy=copies, n=[n] * size, last_key=[key] * size, last_row=[last[-1]] * size)

    return run


def exact_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The group of equal texts that every row belongs to, and the row that stays of each.

    Returns one row for each input row: ``key``, ``keep_id`` (the key of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256``. The row with the
    largest key stays; of rows that share it, or have none, exactly one does. A
    null text counts as empty. Other columns of ``df`` are left out, whatever
    their names. An empty table gives an empty result.
    """
    kind = df.schema[key].dataType.simpleString()
    texts = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    key_type = texts.select("key").limit(0).toArrow().schema.field(0).type
    group = [pa.field("n", pa.int64()), pa.field("last_key", key_type), pa.field("last_row", pa.int64())]
    content = [pa.field("copy", pa.int64()), pa.field("digest", pa.binary()), pa.field("text", pa.binary()), *group]
    spilled = f"copy bigint, digest binary, text binary, n bigint, last_key {kind}, last_row bigint"

    local = pa.schema([pa.field("key", key_type), pa.field("row", pa.int64()), *content])
    rows = settle(texts.mapInArrow(_local_copies(local, table_bytes // 2), f"key {kind}, row bigint, {spilled}"))
    pending, groups, level = rows.where("row is null").drop("key", "row"), None, 0
    while level == 0 or not pending.isEmpty():
        size = pending.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = 1 + 2 * size // table_bytes
        dealt = pending.repartition(buckets, F.xxhash64("digest", F.lit(level)))
        merged = settle(dealt.mapInArrow(_merge_bucket(pa.schema(content), table_bytes), spilled))
        done = merged.where("text is null").select("copy", "n", "last_key", "last_row")
        groups = done if groups is None else groups.union(done)
        pending, level = merged.where("text is not null"), level + 1

    members = rows.where("row is not null").select("key", "row", "copy", "digest")
    return members.join(groups.hint("merge"), "copy").select(
        F.col("key").alias(key), F.col("last_key").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("last_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
