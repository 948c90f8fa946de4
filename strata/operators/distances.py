"""Fewest links from one page to all others.

A page with a single page linking to it is one click further than that page, however
long a chain of such pages is.  Chains are therefore followed first, in jumps that
double in length, and only the other pages are searched round by round.

In each round just the pages whose distance fell are joined with the links.  Those
are laid out by source once; sources with more links than an average partition holds
are spread evenly and meet their distances by broadcast.  There are at most as many
of them as partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root, static_plans


def follow_chains(links: DataFrame, start: int) -> DataFrame:
    """``(id, top, steps)``: pages that only one page links to, and the nearest page above them that isn't such a page.

    ``links(src, dst)`` must be distinct, without self-links.  Pages on or below a
    ring of such pages have no ``top`` and can't be reached.
    """
    one = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("top")).where((F.col("n") == 1) & (F.col("dst") != start))
    chains = one.select(F.col("dst").alias("id"), "top", F.lit(1).cast("long").alias("steps")).checkpoint()
    rounds = math.ceil(math.log2(chains.count() + 2))
    for _ in range(rounds):  # after that many doublings, only rings are left
        above = chains.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"))
        jumped = chains.join(above, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("moved")).checkpoint()
        chains = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return chains
    return chains.join(chains.select(F.col("id").alias("top")), "top", "left_anti").select("id", "top", "steps").union(
        chains.join(chains.select(F.col("id").alias("top")), "top", "left_semi").select("id", F.lit(None).cast("long"), "steps"))


def link_distances(pages: DataFrame, edges: DataFrame, start: int = 1, links_per_partition: int = 4_000_000) -> DataFrame:
    """``(id, clicks)`` for every row of ``pages(id)``: the fewest links from ``start``, NULL if none lead there.

    Links from or to ids that are no pages don't count.  If ``start`` is no page,
    nothing can be reached.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    ids = pages.select("id").distinct()
    links = (edges.where("src <> dst").select("src", "dst").distinct()
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").checkpoint())
    chains = follow_chains(links, start).checkpoint()
    below = chains.select(F.col("id").alias("src"), "top", "steps", F.lit(True).alias("chained"))
    across = (links.join(chains.select(F.col("id").alias("dst")), "dst", "left_anti").join(below, "src", "left")
              .where("chained is null or top is not null")
              .groupBy(F.coalesce("top", "src").alias("src"), "dst").agg(F.min(F.coalesce("steps", F.lit(0)) + 1).alias("steps")).checkpoint())
    n = across.count()
    p = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / links_per_partition))
    busy = across.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max(1, n // p)).select("src", F.lit(True).alias("busy"))
    marked = across.join(busy, "src", "left").checkpoint()
    with static_plans(spark):
        even = marked.where("busy is null").select("src", "dst", "steps").repartition(p, "src").checkpoint()
        spread = marked.where("busy").select("src", "dst", "steps").repartition(p).checkpoint()
        state = (ids.join(chains.select("id"), "id", "left_anti").join(busy.withColumnRenamed("src", "id"), "id", "left").select(
            "id", F.when(F.col("id") == start, F.lit(0).cast("long")).alias("clicks"), (F.col("id") == start).alias("fresh"), "busy")
            .repartition(p, "id").checkpoint())
        while not state.where("fresh").isEmpty():
            state = search_further(state, even, spread).checkpoint()
    known = state.select("id", "clicks")
    chained = chains.join(known.withColumnRenamed("id", "top"), "top").select("id", (F.col("clicks") + F.col("steps")).alias("clicks"))
    lost = chains.where("top is null").select("id", F.lit(None).cast("long"))
    return known.union(chained).union(lost).select("id", F.col("clicks").cast("int").alias("clicks"))


def search_further(state: DataFrame, even: DataFrame, spread: DataFrame) -> DataFrame:
    """One round: the state after following all links of its ``fresh`` pages."""
    fresh = state.where("fresh").select(F.col("id").alias("src"), "clicks", "busy")
    targets = [links.join(newest, "src").select("dst", (F.col("clicks") + F.col("steps")).alias("found"))
               for links, newest in ((even, fresh.where("busy is null").hint("shuffle_hash")), (spread, F.broadcast(fresh.where("busy"))))]
    found = targets[0].union(targets[1]).groupBy("dst").agg(F.min("found").alias("found"))
    nearer = F.coalesce(F.col("found") < F.coalesce("clicks", F.lit(1 << 62)), F.lit(False))
    return state.join(found, state["id"] == found["dst"], "left").select(
        "id", F.least("clicks", "found").alias("clicks"), nearer.alias("fresh"), "busy")
