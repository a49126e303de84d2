"""Tables computed once, and names and ids for their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.session import staged


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared checkpoint folder and read it from there.

    Unlike a checkpoint, the table comes with its true size. Spark estimates a
    join's size as the product of its inputs, so in a loop estimates carried
    from round to round would grow without bound.
    """
    return staged(df, "settled")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to clash with no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a settled table with an id of its own for every row, in the column ``name``."""
    return settle(df.withColumn(name, F.monotonically_increasing_id()))
