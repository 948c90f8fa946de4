import os

import pytest
from pyspark.sql import functions as F

from strata import graph
from strata.plans import graph as jobs
from strata.plans import graph_sql
from strata.sources.link_lines import link_rejects, parse_link_lines
from tests.compare import assert_same, duck

EXACT = [
    ("adjacency_scan", graph_sql.ADJACENCY_SCAN_SQL),
    ("link_line_rejects", graph_sql.LINK_LINE_REJECTS_SQL),
    ("no_outlinks", graph_sql.NO_OUTLINKS_SQL),
    ("no_inlinks", graph_sql.NO_INLINKS_SQL),
    ("no_outlinks_text_order", graph_sql.NO_OUTLINKS_TEXT_ORDER_SQL),
    ("no_inlinks_text_order", graph_sql.NO_INLINKS_TEXT_ORDER_SQL),
    ("out_degrees", graph_sql.OUT_DEGREES_SQL),
    ("in_degrees", graph_sql.IN_DEGREES_SQL),
    ("adjacency_lists", graph_sql.ADJACENCY_LISTS_SQL),
    ("degree_distribution", graph_sql.DEGREE_DISTRIBUTION_SQL),
    ("untitled_link_targets", graph_sql.UNTITLED_LINK_TARGETS_SQL),
    ("most_linked_pages", graph_sql.MOST_LINKED_PAGES_SQL),
    ("link_report", graph_sql.LINK_REPORT_SQL),
    ("reciprocal_links", graph_sql.RECIPROCAL_LINKS_SQL),
]

RANKED = [
    ("pagerank", graph_sql.PAGERANK_SQL),
    ("pagerank_distinct_links", graph_sql.PAGERANK_DISTINCT_LINKS_SQL),
    ("top_pages", graph_sql.TOP_PAGES_SQL),
    ("pagerank_report", graph_sql.PAGERANK_REPORT_SQL),
    ("pagerank_resume", graph_sql.PAGERANK_RESUME_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("name,sql", RANKED, ids=[n for n, _ in RANKED])
def test_ranks_match_sql(spark, medium, name, sql):
    assert_same(getattr(jobs, name)(spark, medium), duck(medium, sql), float_tol=1e-9)


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, start=1)), "line_no BIGINT, line STRING")


def _pages(spark, ids):
    return spark.createDataFrame([(i, chr(64 + i)) for i in ids], "id BIGINT, title STRING")


CLASSIC = ["2: 3", "3: 2", "4: 1 2", "5: 2 4 6", "6: 2 5", "7: 2 5", "8: 2 5", "9: 2 5",
           "10: 5", "11: 5"]
CLASSIC_RANKS = {2: 36.323594898891, 3: 36.288372803872, 5: 8.114525762549,
                 4: 3.938466342003, 6: 3.938466342003, 1: 3.293010178620,
                 7: 1.620712734412, 8: 1.620712734412, 9: 1.620712734412,
                 10: 1.620712734412, 11: 1.620712734412}


def test_pagerank_classic_graph(spark):
    pages = _pages(spark, range(1, 12))
    edges = parse_link_lines(_lines(spark, CLASSIC))
    ranks = {r.id: r.rank for r in graph.pagerank(spark, pages, edges).collect()}
    assert ranks.keys() == CLASSIC_RANKS.keys()
    for k, v in CLASSIC_RANKS.items():
        assert abs(ranks[k] - v) < 1e-9
    assert abs(sum(ranks.values()) - 100.0) < 1e-9
    assert [r.id for r in graph.no_outlinks(pages, edges).collect()] == [1]
    assert [r.id for r in graph.no_inlinks(pages, edges).collect()] == [7, 8, 9, 10, 11]
    assert [r.id for r in graph.no_inlinks(pages, edges, 11, "text").collect()] == [10, 11, 7, 8, 9]


def test_pagerank_heavy_sources_match_light_plan(spark):
    # One source with most links is split out and joined by broadcast; the
    # result must equal the plan where every source is joined by partition.
    rows = ["1: " + " ".join(str(i) for i in range(2, 40)), "2: 1", "3: 1 2", "4: 4 4 5"]
    pages = _pages(spark, range(1, 41))
    edges = parse_link_lines(_lines(spark, rows))
    few = graph.pagerank(spark, pages, edges)
    from strata.operators.pagerank import prepare_graph, run_pagerank
    g = prepare_graph(spark, pages, edges, partitions=1)
    assert g.heavy.count() == 0
    one, _ = run_pagerank(spark, g)
    a = {r.id: r.rank for r in few.collect()}
    b = {r.id: r.rank for r in one.collect()}
    for k in a:
        assert abs(a[k] - b[k]) < 1e-12
    assert abs(sum(a.values()) - 100) < 1e-9


def test_pagerank_edge_cases(spark):
    # No dangling page, a self-link, untitled targets and repeated links.
    rows = ["1: 2 2 9", "2: 1", "3: 3 1"]
    pages = _pages(spark, [1, 2, 3])
    edges = parse_link_lines(_lines(spark, rows))
    ranks = {r.id: r.rank for r in graph.pagerank(spark, pages, edges).collect()}
    assert set(ranks) == {1, 2, 3}
    assert abs(sum(ranks.values()) - 100) < 1e-9
    distinct = {r.id: r.rank for r in graph.pagerank(spark, pages, edges, distinct_links=True).collect()}
    assert abs(sum(distinct.values()) - 100) < 1e-9
    assert graph.pagerank(spark, _pages(spark, []).limit(0), edges).count() == 0


def test_parse_odd_lines(spark):
    rows = ["5:", "", "   ", "6:7\t8  9 ", "x12: 1", "no colon here", "7: 1e3 12a 3 NaN 3",
            " 8 : 0009 1234567890123456789", "9: 9"]
    lines = _lines(spark, rows)
    edges = sorted(tuple(r) for r in parse_link_lines(lines).collect())
    assert edges == [(4, 0, 6, 7), (4, 1, 6, 8), (4, 2, 6, 9), (7, 2, 7, 3), (7, 4, 7, 3),
                     (8, 0, 8, 9), (9, 0, 9, 9)]
    rejects = sorted(tuple(r) for r in link_rejects(lines).collect())
    assert rejects == [(5, "bad_source", -1, "x12"), (6, "no_colon", -1, "no colon here"),
                       (7, "bad_target", 0, "1e3"), (7, "bad_target", 1, "12a"),
                       (7, "bad_target", 3, "NaN"), (8, "bad_target", 1, "1234567890123456789")]


def test_pagerank_resume_equals_uninterrupted(spark, small, scratch):
    pages = jobs._pages(spark, small)
    edges = jobs._edges(spark, small)
    full = {r.id: r.rank for r in jobs.pagerank_resumable(spark, pages, edges, f"{scratch}/a").collect()}
    state = f"{scratch}/b"
    partial = jobs.pagerank_resumable(spark, pages, edges, state, stop_after=3)
    assert partial.first().rounds == 3
    jobs.pagerank_resumable(spark, pages, edges, state, stop_after=4)
    resumed = jobs.pagerank_resumable(spark, pages, edges, state)
    got = {r.id: (r.rank, r.rounds) for r in resumed.collect()}
    assert all(v[1] == 10 for v in got.values())
    for k, v in full.items():
        assert abs(got[k][0] - v) < 1e-12


def test_pagerank_converged_is_fixed_point(spark, small):
    pages = jobs._pages(spark, small)
    edges = jobs._edges(spark, small)
    conv = graph.pagerank_converged(spark, pages, edges)
    rounds = conv.first().rounds
    assert 1 <= rounds <= 200
    more = {r.id: r.rank for r in graph.pagerank(spark, pages, edges, rounds=rounds + 40).collect()}
    for r in conv.collect():
        assert abs(r.rank - more[r.id]) <= 1e-6 * max(abs(more[r.id]), 1e-12) + 1e-9
    assert abs(sum(more.values()) - 100) < 1e-9


def test_approx_distinct_within_bound(spark, medium):
    edges = jobs._edges(spark, medium)
    est = jobs.approx_distinct_link_targets(spark, medium).first()
    exact = edges.agg(F.countDistinct("dst").alias("t"), F.countDistinct("src").alias("s")).first()
    assert abs(est.targets - exact.t) <= 0.05 * exact.t
    assert abs(est.sources - exact.s) <= 0.05 * exact.s


def test_numbered_lines_across_splits(spark, scratch):
    titles = ["alpha", "", "  padded  ", "Ωmega", "x" * 300] * 400
    path = os.path.join(scratch, "titles")
    os.makedirs(path)
    for part in range(4):
        chunk = titles[part * 500:(part + 1) * 500]
        with open(os.path.join(path, f"part-{part:05d}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(chunk) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = [r.title for r in jobs.numbered_line_scan(spark, path).orderBy("line_no").collect()]
        nums = [r.line_no for r in jobs.numbered_line_scan(spark, path).orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert nums == list(range(1, len(titles) + 1))
    assert got == titles
