"""Connected components of a graph of any size.

Each round links every node's larger neighbours to its smallest one, then every
node and its smaller neighbours to the smallest of those.  The number of rounds
grows with the logarithm of the longest chain, and no node's neighbours are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of the edges' first two columns.

    ``component`` is the smallest node that can be reached.  Nulls take no part.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns[:2]
    both = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    alone = both.where("a = b").select("a").distinct()
    links = both.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.union(least.select("a", "least")).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node")).union(alone).distinct()
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(roots.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))
