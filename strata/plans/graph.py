"""Link-graph jobs over a folder holding ``link_lines`` and ``page_titles``.

Each function takes ``(spark, folder)`` and returns the result DataFrame.  Jobs
that write (reports, quarantine, saved rounds) put their tables under an output
folder, by default a fresh folder under the shared work root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import graph
from strata.operators import distances
from strata.operators.pagerank import RankGraph, initial_ranks, prepare_graph, round_summary, step
from strata.session import settings, work_dir
from strata.sinks import path_exists, write_and_read, write_table
from strata.sources.link_lines import link_rejects, parse_link_lines, sources_with_lines
from strata.sources.numbered_text import number_lines
from strata.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_lines").select("line_no", "line")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pages_from_titles(read_table(spark, folder, "page_titles"))


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return parse_link_lines(_lines(spark, folder))


def adjacency_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid link occurrence ``(line_no, pos, src, dst)``."""
    return _edges(spark, folder)


def link_line_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unreadable lines and tokens, written to a rejects table and returned."""
    out = out or work_dir(spark, "link_rejects")
    return write_and_read(spark, link_rejects(_lines(spark, folder)), out)


def no_outlinks(spark: SparkSession, folder: str) -> DataFrame:
    return graph.no_outlinks(_pages(spark, folder), _edges(spark, folder), 10)


def no_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    return graph.no_inlinks(_pages(spark, folder), _edges(spark, folder), 10)


def no_outlinks_text_order(spark: SparkSession, folder: str) -> DataFrame:
    return graph.no_outlinks(_pages(spark, folder), _edges(spark, folder), 11, id_order="text")


def no_inlinks_text_order(spark: SparkSession, folder: str) -> DataFrame:
    return graph.no_inlinks(_pages(spark, folder), _edges(spark, folder), 11, id_order="text")


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.out_degrees(sources_with_lines(_lines(spark, folder)))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.in_degrees(_pages(spark, folder), _edges(spark, folder))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return graph.adjacency_lists(_edges(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_distribution(_pages(spark, folder), _edges(spark, folder))


def untitled_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    return graph.untitled_link_targets(_pages(spark, folder), _edges(spark, folder))


def most_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    return graph.most_linked_pages(_pages(spark, folder), _edges(spark, folder), 10)


def approx_distinct_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    return graph.approx_distinct_link_ends(_edges(spark, folder))


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank(spark, _pages(spark, folder), _edges(spark, folder))


def pagerank_distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank(spark, _pages(spark, folder), _edges(spark, folder), distinct_links=True)


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank_converged(spark, _pages(spark, folder), _edges(spark, folder))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    pages = _pages(spark, folder)
    return graph.top_pages(pages, graph.pagerank(spark, pages, _edges(spark, folder)), 10)


def pagerank_report(spark: SparkSession, folder: str, out: str | None = None,
                    rounds: int = 10, damping: float = 0.85, total: float = 100.0,
                    k: int = 10) -> DataFrame:
    """The ranking job: parse links, quarantine bad input, rank, write the top k."""
    out = out or work_dir(spark, "pagerank_report")
    lines = _lines(spark, folder)
    write_table(link_rejects(lines), f"{out}/rejects")
    pages = _pages(spark, folder)
    ranks = graph.pagerank(spark, pages, parse_link_lines(lines), rounds, damping, total)
    return write_and_read(spark, graph.top_pages(pages, ranks, k), f"{out}/top_pages", partitions=1)


def link_report(spark: SparkSession, folder: str, out: str | None = None,
                limit: int = 10) -> DataFrame:
    """The link report: both lists, ten rows each, written with the rejects."""
    out = out or work_dir(spark, "link_report")
    lines = _lines(spark, folder)
    write_table(link_rejects(lines), f"{out}/rejects")
    pages, edges = _pages(spark, folder), parse_link_lines(lines)
    both = (graph.no_outlinks(pages, edges, limit).select(F.lit("no_outlinks").alias("list"), "*")
            .unionByName(graph.no_inlinks(pages, edges, limit)
                         .select(F.lit("no_inlinks").alias("list"), "*")))
    return write_and_read(spark, both, f"{out}/lists", partitions=1)


def _same_job(spark: SparkSession, ranked: RankGraph, state: str, damping: float, total: float) -> None:
    """Record what the rounds under ``state`` belong to; raise if they belong to another input or settings."""
    links = ranked.light.unionByName(ranked.heavy).agg(F.coalesce(F.bit_xor(F.xxhash64("src", "dst", "share")), F.lit(0)))
    job = (ranked.n, links.first()[0], float(damping), float(total))
    schema = "pages BIGINT, links BIGINT, damping DOUBLE, total DOUBLE"
    if not path_exists(spark, f"{state}/job/_SUCCESS"):
        spark.createDataFrame([job], schema).write.mode("append").parquet(f"{state}/job")
    saved = tuple(spark.read.schema(schema).parquet(f"{state}/job").first())
    if saved != job:
        raise ValueError(f"{state} holds rounds of another input or other settings: {saved}, not {job}")


def pagerank_resumable(spark: SparkSession, pages: DataFrame, edges: DataFrame, state: str,
                       rounds: int = 10, damping: float = 0.85, total: float = 100.0,
                       stop_after: int | None = None) -> DataFrame:
    """PageRank that saves every round under ``state`` and resumes after a stop.

    Round t is written to a new folder ``state/round=t/attempt=<id>`` and only
    then recorded, with that folder, in ``state/progress``; a stop between the
    two redoes round t into another new folder, so nothing written is ever
    replaced or deleted.  Rounds saved for other links or settings are refused.
    ``stop_after`` ends this call after that many newly
    computed rounds (used to exercise resumption).  Returns
    ``(id, rank, rounds)`` when all rounds are done, else the ranks of the last
    completed round.
    """
    graph_ = prepare_graph(spark, pages.select("id"), edges)
    if not graph_.n:
        return spark.createDataFrame([], "id BIGINT, rank DOUBLE, rounds INT")
    _same_job(spark, graph_, state, damping, total)
    progress = f"{state}/progress"
    done, ranks = 0, initial_ranks(graph_, total)
    if path_exists(spark, progress):
        last = (spark.read.schema("round INT, path STRING").parquet(progress)
                .where(F.col("round") <= rounds).orderBy(F.col("round").desc()).first())
        if last is not None:
            done, ranks = last["round"], spark.read.parquet(last["path"])
    computed = 0
    with settings(spark, {"spark.sql.shuffle.partitions": str(graph_.partitions)}):  # as the links are laid out
        while done < rounds and (stop_after is None or computed < stop_after):
            mass, _ = round_summary(ranks)
            nxt = step(graph_, ranks, mass, damping, total).drop("prev")
            path = f"{state}/round={done + 1:04d}/attempt={uuid.uuid4().hex}"
            nxt.write.parquet(path)
            spark.createDataFrame([(done + 1, path)], "round INT, path STRING") \
                .write.mode("append").parquet(progress)
            done += 1
            computed += 1
            ranks = spark.read.parquet(path)
    return ranks.select("id", "rank", F.lit(done).cast("int").alias("rounds"))


def pagerank_resume(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Ten resumable rounds over the folder's link lines and titles."""
    state = state or work_dir(spark, "pagerank_rounds")
    return pagerank_resumable(spark, _pages(spark, folder), _edges(spark, folder), state)


def numbered_line_scan(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of a text file (or files, in path order) from 1."""
    return number_lines(spark, path)


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of titled pages that link to each other, with link counts each way."""
    return graph.reciprocal_links(_pages(spark, folder), _edges(spark, folder))


def link_distances(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Fewest clicks from the page ``start`` to every titled page."""
    return distances.link_distances(_pages(spark, folder), _edges(spark, folder), start)
