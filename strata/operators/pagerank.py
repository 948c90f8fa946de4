"""PageRank as a loop of DataFrame joins and aggregations.

Rule, with N pages, damping d and total rank T::

    r0(v)    = T / N
    m(t)     = sum of r_t(u) over pages u with no links
    r_t+1(v) = (1 - d) * T / N + d * (sum over links u->v of r_t(u) * w(u,v) / outdeg(u) + m(t) / N)

where ``w(u, v)`` is the number of times the link occurs (or 1 when repeated
links count once) and ``outdeg(u)`` is the sum of u's weights.  Dangling rank
is spread as one scalar per round, never as links from every dangling page.

Plan, per round:

* Links are pre-aggregated once to ``(src, dst, share = w / outdeg)``.
  Those joins are planned adaptively, so Spark splits a page with many links.
* Light sources are hash-partitioned by ``src`` and the rank table by ``id``
  with the same partition count, so joining them needs no shuffle.  That
  layout and the rounds are planned statically (adaptive execution off for
  their duration), since a checkpoint of an adaptively planned result
  forgets its partitioning and every round would shuffle the links again.
  The partition count follows the links, also for the rounds' shuffles: with the
  session's count, a small graph's rounds would mostly start tasks.
* Heavy sources (more links than an average partition holds) would make one
  partition a straggler; their links are spread evenly instead and joined with
  their ranks by broadcast.  There are at most as many heavy sources as
  partitions, so the broadcast side has a proven bound.
* Contributions are summed per target with map-side partial aggregation, so a
  target receiving a large share of links is no hot spot.
* Where every two members of a group link to each other, the links are never made: the
  group's members hand their shares to the group, and each gets the sum less its own.
  A round then costs as much as there are memberships, not their square.
* Each round's ranks are checkpointed to the shared checkpoint folder (or
  written as a table when the run must be resumable), which cuts the lineage
  and survives the loss of executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root, static_plans


@dataclass
class RankGraph:
    """Pages and weighted links prepared once for any number of rounds."""

    pages: DataFrame        # id, dangling, heavy; partitioned by id
    light: DataFrame        # src, dst, share; partitioned and sorted by src
    heavy: DataFrame        # src, dst, share; spread evenly
    n: int
    partitions: int
    members: DataFrame | None = None    # id, group, share; partitioned and sorted by id
    groups: DataFrame | None = None     # id, group; partitioned and sorted by group


def prepare_graph(spark: SparkSession, pages: DataFrame, links: DataFrame, distinct_links: bool = False,
                  partitions: int | None = None, closed: bool = False,
                  links_per_partition: int = 500_000, groups: DataFrame | None = None) -> RankGraph:
    """Build the rank graph from ``pages(id)`` and ``links(src, dst)``.

    Links whose source or target is not a page are dropped, so ranks total T;
    ``closed`` says that there are none.  With ``distinct_links`` a link repeated
    between two pages counts once.  A column ``w`` of ``links`` says how often a link counts.

    The distinct rows of ``groups(id, group)``, whose ids must be pages, link every two
    members of a group both ways, once more for each group that they share; rows of
    ``links`` with a negative ``w`` take such repeats back.
    """
    checkpoint_root(spark)
    ids = pages.select("id").distinct()
    weighted = links.groupBy("src", "dst").agg((F.sum("w") if "w" in links.columns else F.count(F.lit(1))).alias("w"))
    if distinct_links:
        weighted = weighted.withColumn("w", F.lit(1).cast("bigint"))
    if not closed:
        weighted = (weighted.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                    .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    # Materialized once: every table below derives from it.
    weighted = weighted.checkpoint(eager=True)
    rows = weighted.count()
    out = weighted.groupBy("src").agg(F.sum("w").alias("outdeg"), F.count(F.lit(1)).alias("targets"))
    most = max(rows, ids.count())
    if groups is not None:
        others = groups.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
        groups = groups.join(others, "group").checkpoint(eager=True)
        most = max(most, groups.count())
        met = groups.groupBy(F.col("id").alias("src")).agg(F.sum("others").alias("outdeg"), F.lit(0).cast("long").alias("targets"))
        out = out.unionByName(met).groupBy("src").agg(F.sum("outdeg").alias("outdeg"), F.sum("targets").alias("targets"))
    p = partitions or max(spark.sparkContext.defaultParallelism, math.ceil(most / links_per_partition))
    heavy_limit = max(1, math.ceil(rows / p))
    out = out.checkpoint(eager=True)
    shares = (weighted.join(out, "src")
              .select("src", "dst", (F.col("w") / F.col("outdeg")).alias("share"),
                      (F.col("targets") > heavy_limit).alias("is_heavy"))
              .checkpoint(eager=True))
    with static_plans(spark, p):
        page_state = (ids.join(out.select(F.col("src").alias("id"), "outdeg", "targets"), "id", "left")
                      .select("id",
                              F.col("outdeg").isNull().alias("dangling"),
                              F.coalesce(F.col("targets") > heavy_limit, F.lit(False)).alias("heavy"))
                      .repartition(p, "id")
                      .checkpoint(eager=True))
        light = (shares.where(~F.col("is_heavy")).drop("is_heavy")
                 .repartition(p, "src").sortWithinPartitions("src").checkpoint(eager=True))
        heavy = (shares.where(F.col("is_heavy")).drop("is_heavy")
                 .repartition(p).checkpoint(eager=True))
        members = by_group = None
        if groups is not None:
            members = (groups.join(out.select(F.col("src").alias("id"), (1 / F.col("outdeg")).alias("share")), "id")
                       .select("id", "group", "share").repartition(p, "id").sortWithinPartitions("id").checkpoint(eager=True))
            by_group = groups.select("id", "group").repartition(p, "group").sortWithinPartitions("group").checkpoint(eager=True)
    return RankGraph(page_state, light, heavy, page_state.count(), p, members, by_group)


def initial_ranks(graph: RankGraph, total: float = 100.0) -> DataFrame:
    return graph.pages.select("id", "dangling", "heavy",
                              F.lit(total / graph.n if graph.n else 0.0).alias("rank"))


def step(graph: RankGraph, ranks: DataFrame, dangling_mass: float,
         damping: float = 0.85, total: float = 100.0) -> DataFrame:
    """One synchronous round; returns ``id, dangling, heavy, rank, prev``."""
    n = graph.n
    light = (graph.light.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
             .select("dst", (F.col("rank") * F.col("share")).alias("c")))
    heavy_ranks = ranks.where(F.col("heavy")).select(F.col("id").alias("src"), "rank")
    heavy = (graph.heavy.join(F.broadcast(heavy_ranks), "src")
             .select("dst", (F.col("rank") * F.col("share")).alias("c")))
    sent = light.unionByName(heavy)
    if graph.members is not None:
        given = (graph.members.join(ranks.select("id", "rank"), "id")
                 .select("group", F.col("id").alias("dst"), (F.col("rank") * F.col("share")).alias("c")))
        total_given = given.groupBy("group").agg(F.sum("c").alias("c"))
        sent = (sent.unionByName(graph.groups.join(total_given, "group").select(F.col("id").alias("dst"), "c"))
                .unionByName(given.select("dst", (-F.col("c")).alias("c"))))
    received = sent.groupBy("dst").agg(F.sum("c").alias("received"))
    base = (1.0 - damping) * total / n
    spread = damping * dangling_mass / n
    return (ranks.join(received, ranks["id"] == received["dst"], "left")
            .select("id", "dangling", "heavy",
                    (F.lit(base) + F.lit(damping) * F.coalesce(F.col("received"), F.lit(0.0))
                     + F.lit(spread)).alias("rank"),
                    F.col("rank").alias("prev")))


def round_summary(ranks: DataFrame) -> tuple[float, float]:
    """Dangling mass and the L1 change of a materialized round, in one pass."""
    delta: Column = (F.sum(F.abs(F.col("rank") - F.col("prev")))
                     if "prev" in ranks.columns else F.lit(None))
    row = ranks.agg(
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("m"),
        delta.alias("delta")).first()
    return float(row["m"]), (float(row["delta"]) if row["delta"] is not None else math.inf)


def run_pagerank(spark: SparkSession, graph: RankGraph, rounds: int = 10,
                 damping: float = 0.85, total: float = 100.0,
                 tolerance: float | None = None) -> tuple[DataFrame, int]:
    """Run ``rounds`` rounds, or until the L1 change drops below ``tolerance``.

    Returns ``(ranks(id, rank), rounds_run)``.
    """
    with static_plans(spark, graph.partitions):
        ranks = initial_ranks(graph, total)
        if graph.n == 0:
            return ranks.select("id", "rank"), 0
        mass, _ = round_summary(ranks)
        done = 0
        while done < rounds:
            ranks = step(graph, ranks, mass, damping, total).checkpoint(eager=True)
            done += 1
            mass, delta = round_summary(ranks)
            if tolerance is not None and delta < tolerance:
                break
    return ranks.select("id", "rank"), done
