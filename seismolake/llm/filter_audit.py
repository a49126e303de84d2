"""How a chain of document filters acts in every order, from one pass over the documents.

What a filter removes depends on the filters before it, but only through the set
of filters that each document fails: its mask. So documents are counted by mask,
and every mask has one wide integer with a field for each outcome of each step of
each order. The sum of these integers over the documents of a part holds all
steps of all orders at once. Fields are as wide as the number of documents
needs, so no sum carries into the next field.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.components import settle

#: What may happen to a document at a step. A document that only this step's filter fails also counts as unique.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")


def packed_outcomes(filters: int, width: int) -> list[int]:
    """For every mask, an integer with a one in each field whose outcome a document with that mask has.

    A field is ``width`` bytes wide. Fields stand in the order of
    ``itertools.permutations``, then steps, then ``OUTCOMES``.
    """
    packed = []
    for mask in range(1 << filters):
        fields, at = bytearray(width * filters * len(OUTCOMES) * len(list(permutations(range(filters))))), 0
        for order in permutations(range(filters)):
            gone = False
            for own in order:
                fails = bool(mask >> own & 1)
                happened = (not gone and not fails, fails and not gone, fails and gone, mask == 1 << own)
                gone |= fails
                for true in happened:
                    fields[at] = true
                    at += width
        packed.append(int.from_bytes(fields, "little"))
    return packed


def _unpack(total: int, width: int, fields: int) -> list[int]:
    data = total.to_bytes(width * fields, "little")
    return [int.from_bytes(data[at : at + width], "little") for at in range(0, len(data), width)]


def audit_orders(counts: DataFrame, filters: Sequence[str], watched: Sequence[str] = ()) -> DataFrame:
    """Every step of every order of ``filters``, for every part.

    ``counts`` has ``part`` (text), ``mask`` (bit i is set if the filter i fails
    the documents), a boolean column for each name in ``watched``, and ``n``, the
    number of documents. Rows may repeat.

    Returns ``part, filter_order, step`` (from 1) and, for the step's filter: the
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (it fails them,
    but they were gone), ``unique_fails`` (no other filter fails them), for each
    watched name ``<name>_lost`` (watched documents removed), and ``shapley``, the
    filter's ``removed`` summed over all orders. Orders without documents give
    zeros; a part without rows is no part. A null part is a part of its own.
    """
    names, orders = list(filters), list(permutations(range(len(filters))))
    steps, watched = len(names) * len(orders), list(watched)
    lost = [f"{name}_lost" for name in watched]
    longs = ["step", *OUTCOMES, *lost, "shapley"]

    def run(table: pa.Table) -> pa.Table:
        part, masks, numbers = table["part"][0], table["mask"].to_pylist(), table["n"].to_pylist()
        width = (sum(numbers).bit_length() + 7) // 8 or 1
        packed = packed_outcomes(len(names), width)
        sums = []
        for flags in ([True] * len(masks), *(table[name].to_pylist() for name in watched)):
            total = sum(packed[mask] * n for mask, n, flag in zip(masks, numbers, flags, strict=True) if flag)
            sums.append(_unpack(total, width, steps * len(OUTCOMES)))
        columns = {name: sums[0][at :: len(OUTCOMES)] for at, name in enumerate(OUTCOMES)}
        columns |= {name: own[OUTCOMES.index("removed") :: len(OUTCOMES)] for name, own in zip(lost, sums[1:], strict=True)}
        at_step = [own for order in orders for own in order]
        removed = [sum(n for n, other in zip(columns["removed"], at_step, strict=True) if other == own) for own in range(len(names))]
        columns |= {"step": [1 + at % len(names) for at in range(steps)], "shapley": [removed[own] for own in at_step]}
        order_names = ["".join(names[own] for own in order) for order in orders for _ in order]
        return pa.table({"part": pa.array([part.as_py()] * steps, pa.string()), "filter_order": order_names} | {name: pa.array(columns[name], pa.int64()) for name in longs})

    few = counts.groupBy("part", "mask", *watched).agg(F.sum("n").cast("bigint").alias("n")).where("n > 0")
    schema = "part string, filter_order string, " + ", ".join(f"`{name}` bigint" for name in longs)
    return few.groupBy("part").applyInArrow(run, schema).withColumn("step", F.col("step").cast("int"))


def mask_of(failures: Sequence[Column]) -> Column:
    """The mask of the filters that fail a document; a null condition doesn't fail it."""
    return sum((F.when(fails, 1 << at).otherwise(0) for at, fails in enumerate(failures)), F.lit(0))


def text_failures(text: Column) -> list[Column]:
    """Four usual filters: too few words, too few distinct ones, too many capitals, symbols of markup."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    number = F.size(words)
    return [
        number < 100,
        100 * F.size(F.array_distinct(words)) < 80 * number,
        100 * F.length(F.regexp_replace(text, "[^A-Z]++", "")) > 10 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def count_failures(df: DataFrame, failures: Sequence[Column], key: str, text: str, part: Column, marks: DataFrame, watched: Sequence[str]) -> DataFrame:
    """Documents by part, mask and watched marks, with one more filter: the text of an earlier document.

    The last filter fails every document whose text equals that of a smaller
    ``key``, anywhere in the table (texts are told apart by SHA-256). It needs no
    join back to the documents: all are counted as failing, and the first
    document of each text is then moved to the passing ones. A missing key comes
    after all others. Of rows that repeat a text and its smallest key, one is first.

    ``marks`` has ``key`` and a boolean column for each name in ``watched``. A
    document without marks, or with null ones, counts as unmarked; one with
    several rows of marks has a mark if any row does.
    """
    repeat, content = 1 << len(failures), F.coalesce(text, F.lit(""))
    # A row without a key has no marks. A name of its own spreads such rows over all tasks of the join.
    name = F.coalesce(F.col(key).cast("string"), F.concat(F.lit("no key "), F.monotonically_increasing_id()))
    slim = df.select(F.col(key).alias("key"), name.alias("name"), F.unhex(F.sha2(content, 256)).alias("digest"), part.alias("part"), mask_of(failures).alias("mask"))
    any_mark = (F.max(F.coalesce(mark, F.lit(False))).alias(mark) for mark in watched)
    marks = marks.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("name")).agg(*any_mark)
    marked = slim.join(marks, "name", "left").withColumns({mark: F.coalesce(mark, F.lit(False)) for mark in watched})
    kinds = ["part", "mask", *watched]
    least = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key")).alias("least")
    texts = settle(marked.groupBy("digest", *kinds).agg(F.count("*").alias("n"), least))
    first = texts.groupBy("digest").agg(F.min(F.struct("least", *kinds)).alias("first")).select("first.*")
    moved = first.withColumn("move", F.explode(F.array(F.struct(F.lit(repeat).alias("by"), F.lit(-1).alias("n")), F.struct(F.lit(0).alias("by"), F.lit(1).alias("n")))))
    everyone = texts.withColumn("mask", F.col("mask") + repeat).select(*kinds, "n")
    return everyone.union(moved.select("part", F.col("mask") + F.col("move.by"), *watched, F.col("move.n").cast("bigint")))
