"""Render logged conversations as training text, each only at its fullest.

Chat logs often hold a snapshot after every turn, so one conversation is there
many times as ever longer prefixes. Every turn gets a rolling hash of the
conversation up to it. A conversation whose last hash is an inner hash of
another one is a snapshot of it and is dropped before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns rendered into one row; a longer conversation continues in further parts.
PART_TURNS = 256


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each turn with ``n``, ``hash_a`` and ``hash_b`` of its conversation up to it.

    The hash of a prefix is the exclusive or of its turns' hashes, which hold
    their number. So it can be summed up in parts: no task sees more than one
    part of a conversation at once, however long that is.
    """
    in_part = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    of_parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = parts.select(
        "conv_id", "part", F.coalesce(F.sum("n").over(of_parts), F.lit(0)).alias("n0"),
        *(F.coalesce(F.bit_xor(x).over(of_parts), F.lit(0)).alias(f"{x}0") for x in "ab"),
    )
    inner = turns.select(
        "conv_id", "part", "turn", "role", "text", F.count("*").over(in_part).alias("n1"), *(F.bit_xor(x).over(in_part).alias(f"{x}1") for x in "ab")
    )
    return inner.join(before, ["conv_id", "part"]).select(
        "conv_id", "part", "turn", "role", "text", (F.col("n0") + F.col("n1")).alias("n"),
        *(F.col(f"{x}0").bitwiseXOR(F.col(f"{x}1")).alias(f"hash_{x}") for x in "ab"),
    )


def _rendered(role: Column, text: Column) -> Column:
    """One turn between markers. Marker openings inside the text are broken up, so they can't end the turn."""
    plain = lambda part: F.replace(part, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Training text of all conversations that are no snapshot of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``part`` (from 0, by ``PART_TURNS`` turn numbers), ``n_turns``
    and ``text``. Of equal conversations the one with the smallest ``conv_id``
    stays. Repeated rows count once; turns with the same number follow each
    other by role and text. A null role becomes ``user``, a null text is empty,
    a null turn number comes first, and rows without a ``conv_id`` are left out.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    turns = turns.withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / PART_TURNS))
    turns = turns.withColumns({x: F.xxhash64(F.lit(salt), "turn", "role", "text") for salt, x in enumerate("ab")})
    turns = _prefix_hashes(turns)
    name = ["n", "hash_a", "hash_b"]
    lengths = turns.groupBy("conv_id").agg(F.max(F.struct(*name)).alias("last")).select("conv_id", "last.*")
    inner = turns.join(lengths.select("conv_id", F.col("n").alias("total")), "conv_id").where("n < total").select(*name).distinct()
    fullest = lengths.join(inner, name, "left_anti").groupBy(*name).agg(F.min("conv_id").alias("conv_id")).select("conv_id")
    lines = F.array_sort(F.collect_list(F.struct("n", _rendered(F.col("role"), F.col("text")).alias("line"))))
    return (turns.join(fullest, "conv_id", "left_semi").groupBy("conv_id", "part")
            .agg(F.count("*").alias("n_turns"), F.array_join(lines["line"], "").alias("text")))
