"""Connected components of a table of links, by contraction.

In every round each node joins the neighbour that comes first in a random but
fixed order, and links are rewritten between the nodes that are left. The
number of nodes with links falls by a constant factor a round whatever the
shape of the components, and every step is a grouped minimum or an equi-join,
so neither a hub with very many links nor a long chain gathers in one task. The
tables grow with the data, so joins are merge joins and nothing is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.session import staged


def connect(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` for every node that has a link; nodes of a component share a root.

    Null ends and links of a node to itself are left out; repeated links do no
    harm. Without links the result is empty.
    """
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    links = staged(links.union(links.select("b", "a")).distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        rank = lambda name: F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("node"))
        hooks = links.groupBy("a").agg(F.min(rank("b")).alias("first"))
        hooks = staged(hooks.select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("root")), "hooks")
        ends = (links.join(hooks.toDF("a", "root_a").hint("merge"), "a").join(hooks.toDF("b", "root_b").hint("merge"), "b")
                .where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
        links = staged(ends, "links")
        if labels is None:
            labels = hooks
        else:
            later = hooks.toDF("root", "next").hint("merge")
            labels = labels.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return staged(labels, "labels")
