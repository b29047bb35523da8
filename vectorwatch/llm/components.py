"""Connected components of a link table, by alternating star contractions.

Each step points every node of a link at the smallest neighbour seen so far,
first outwards from each hub and then inwards, until only stars are left: every
node linked straight to the smallest node of its component.  All of it is joins
and combinable minima, so a node with very many links is never gathered in one
task, and the number of steps grows with the logarithm of a component's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorwatch.llm.storage import cut_lineage, dealt_anew


def _outwards(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select("b", "a"))
    hubs = (both.groupBy("a").agg(F.min("b").alias("low"))
            .select("a", F.least("a", "low").alias("low")))
    return (both.filter("b > a").join(dealt_anew(hubs, "a"), "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _inwards(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hubs = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = (down.join(dealt_anew(hubs, "a"), "a").filter("b != low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.union(hubs.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node.

    ``links`` has two columns of one integer type; direction, repeats and links
    from a node to itself make no difference, and links with a null are ignored.
    A node that is the smallest of its component, or has no link, has no row.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b"))
    state = None
    while True:
        links = cut_lineage(_inwards(_outwards(links)))
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
