"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import staged


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour (or itself)."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    return both.where("other > node").join(least, "node").select(F.col("low").alias("a"), F.col("other").alias("b"))


def _to_smallest_parent(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    parents = links.join(least, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return parents.union(least.select("low", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node of ``links``
    (``a`` < ``b``), by alternating the two star steps until the links no longer change.

    Only minima are gathered per node, so a node with very many links needs no room in
    one task.  Each round's links are written to the shared work folder.
    """
    state = None
    while True:
        links = staged(_to_smallest_parent(_to_smallest_neighbour(links)), "component-links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(roots)
