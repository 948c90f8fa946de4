"""Link-graph reports over ``pages(id, title)`` and ``edges(src, dst)``.

Edges are the parsed link occurrences (see ``strata.sources.link_lines``):
repeated links and self-links are rows of their own, and ids need not be
titled pages.  Every report here is one Catalyst plan; counting reports first
aggregate per ``(src, dst)`` pair, which spreads a source or target holding a
large share of links over many tasks before the per-page aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.pagerank import prepare_graph, run_pagerank
from strata.operators.topk import top_k


def pages_from_titles(titles: DataFrame) -> DataFrame:
    """``page_titles(page_id, title)`` as ``pages(id, title)``."""
    return titles.select(F.col("page_id").alias("id"), "title")


def _pair_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))


def no_outlinks(pages: DataFrame, edges: DataFrame, limit: int | None = 10,
                id_order: str = "numeric") -> DataFrame:
    """Titled pages that are the source of no edge.

    ``id_order='text'`` orders ids as decimal text (10 before 7).
    """
    rows = pages.join(edges.select(F.col("src").alias("id")), "id", "left_anti")
    return _ordered(rows, limit, id_order)


def no_inlinks(pages: DataFrame, edges: DataFrame, limit: int | None = 10,
               id_order: str = "numeric") -> DataFrame:
    """Titled pages that are the target of no edge (self-links and untitled sources count)."""
    rows = pages.join(edges.select(F.col("dst").alias("id")), "id", "left_anti")
    return _ordered(rows, limit, id_order)


def _ordered(rows: DataFrame, limit: int | None, id_order: str) -> DataFrame:
    key = F.col("id").cast("string") if id_order == "text" else F.col("id")
    ordered = rows.select("id", "title").orderBy(key.asc(), F.col("id").asc())
    return ordered.limit(limit) if limit is not None else ordered


def out_degrees(sources: DataFrame) -> DataFrame:
    """Per source with a valid line: links, distinct targets and self-links.

    ``sources`` is ``(line_no, src, dsts)``; a source whose lines have no valid
    target appears with zeros.
    """
    exploded = sources.select("src", F.explode_outer("dsts").alias("dst"))
    pairs = exploded.groupBy("src", "dst").agg(F.count("dst").alias("c"))
    return pairs.groupBy("src").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("links"),
        F.count("dst").alias("distinct_targets"),
        F.coalesce(F.sum(F.when(F.col("dst") == F.col("src"), F.col("c"))), F.lit(0))
        .cast("bigint").alias("self_links"))


def in_degrees(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Per target: links, distinct sources and whether it is a titled page."""
    per_dst = _pair_counts(edges).groupBy("dst").agg(
        F.sum("c").alias("links"), F.count(F.lit(1)).alias("distinct_sources"))
    titled = pages.select(F.col("id").alias("dst"), F.lit(True).alias("titled"))
    return (per_dst.join(titled, "dst", "left")
            .select("dst", "links", "distinct_sources",
                    F.coalesce(F.col("titled"), F.lit(False)).alias("titled")))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Per source: its distinct targets in ascending order."""
    return (edges.select("src", "dst").distinct()
            .groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts")))


def degree_distribution(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of titled pages per out-degree (distinct targets), zero included."""
    degree = (edges.select("src", "dst").distinct()
              .groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")))
    per_page = (pages.select("id")
                .join(degree.withColumnRenamed("src", "id"), "id", "left")
                .select(F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree")))
    return per_page.groupBy("out_degree").agg(F.count(F.lit(1)).alias("pages"))


def untitled_link_targets(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Targets that are not titled pages, with link count and distinct sources."""
    untitled = edges.join(pages.select(F.col("id").alias("dst")), "dst", "left_anti")
    return (_pair_counts(untitled).groupBy("dst")
            .agg(F.sum("c").alias("links"), F.count(F.lit(1)).alias("sources"))
            .select(F.col("dst").alias("id"), "links", "sources"))


def most_linked_pages(pages: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """The k titled pages linked from the most distinct other pages."""
    inlinks = (edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
               .groupBy("dst").agg(F.count(F.lit(1)).alias("inlinks")))
    scored = (pages.join(inlinks.withColumnRenamed("dst", "id"), "id", "left")
              .select("id", "title", F.coalesce(F.col("inlinks"), F.lit(0)).cast("bigint").alias("inlinks")))
    return top_k(scored, [F.col("inlinks").desc(), F.col("id").asc()], k)


def approx_distinct_link_ends(edges: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct targets and sources (HLL sketches, ~0.8% standard error).

    Sketches merge map-side, so only one small sketch per task is shuffled.
    """
    return edges.agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("dst", lg_config_k))).cast("bigint").alias("targets"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_config_k))).cast("bigint").alias("sources"))


def pagerank(spark: SparkSession, pages: DataFrame, edges: DataFrame, rounds: int = 10,
             damping: float = 0.85, total: float = 100.0,
             distinct_links: bool = False) -> DataFrame:
    """Ranks ``(id, rank)`` of every page after a fixed number of rounds."""
    graph = prepare_graph(spark, pages.select("id"), edges, distinct_links=distinct_links)
    ranks, _ = run_pagerank(spark, graph, rounds, damping, total)
    return ranks


def pagerank_converged(spark: SparkSession, pages: DataFrame, edges: DataFrame,
                       tolerance: float = 1e-6, max_rounds: int = 200,
                       damping: float = 0.85, total: float = 100.0) -> DataFrame:
    """Ranks after repeating rounds until the L1 change is below ``tolerance``."""
    graph = prepare_graph(spark, pages.select("id"), edges)
    ranks, done = run_pagerank(spark, graph, max_rounds, damping, total, tolerance=tolerance)
    return ranks.withColumn("rounds", F.lit(done).cast("int"))


def top_pages(pages: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-ranked pages with their titles; ties by id."""
    joined = ranks.join(pages, "id").select("id", "title", "rank")
    return top_k(joined, [F.col("rank").desc(), F.col("id").asc()], k)


def reciprocal_links(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs of distinct titled pages that link to each other.

    One row per pair with ``page_a < page_b``: the number of link rows from a
    to b and from b to a.  Links are first counted per ordered pair, so a page
    with many links is spread over many tasks; the two directions then meet in
    one join on the pair.
    """
    titled = pages.select("id")
    pairs = (_pair_counts(edges.where(F.col("src") != F.col("dst")))
             .join(titled.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(titled.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("c").alias("links_ab"))
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"), F.col("c").alias("links_ba"))
    return forward.join(backward, ["page_a", "page_b"]).select("page_a", "page_b", "links_ab", "links_ba")
