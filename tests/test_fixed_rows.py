"""Jobs on a few made-up rows, with results worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata import bibliography as bib
from strata import ratings
from strata.operators.ordered import numbered_within
from strata.plans.graph import pagerank_resumable

RECORDS = "seq BIGINT, pos INT, kind STRING, pubkey STRING, title STRING, journal STRING, booktitle STRING, year INT, authors ARRAY<STRING>"


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame([
        (2, 0, "article", "a1", "Later", "J9", None, 2009, ["Cid"]),
        (1, 0, "article", "a1", "First", "J1", None, 2000, ["Ann", "Bob"]),
        (2, 1, "inproceedings", "p1", "Talk", None, "C1", 2003, ["Ann"]),
        (2, 2, "inproceedings", "a1", "Same key", None, "C1", 2003, ["Dan"]),
        (3, 0, "article", None, "No key", "J1", None, 2000, ["Eve"]),
        (3, 1, "book", "b1", "Book", None, None, 1999, ["Fay"]),
        (3, 2, "article", "a2", "No year", "J1", None, None, ["Gil"]),
    ], RECORDS)


def test_venue_year_counts(records):
    assert {tuple(r) for r in bib.venue_year_counts(records).collect()} == {
        ("article", "J1", 2000, 1), ("article", "J1", None, 1), ("inproceedings", "C1", 2003, 2)}


def test_author_active_years(records):
    assert {tuple(r) for r in bib.author_active_years(records).collect()} == {
        ("Ann", 2000, 2003, 2), ("Bob", 2000, 2003, 2), ("Cid", 2000, 2003, 2), ("Dan", 2000, 2003, 2),
        ("Gil", None, None, 0)}


def test_approx_distinct_authors(spark, records):
    assert {tuple(r) for r in bib.approx_distinct_authors(spark, records).collect()} == {
        ("article", 5), ("inproceedings", 4)}


def test_new_rows_compare_whole_keys(spark):
    incoming = spark.createDataFrame([("a", "Ann"), ("a", "Bob"), ("b", "Ann")], "pubkey STRING, author STRING")
    stored = spark.createDataFrame([("a", "Ann"), ("b", "Bob")], "pubkey STRING, author STRING")
    assert {tuple(r) for r in bib.new_rows(incoming, stored, ["pubkey", "author"]).collect()} == {("a", "Bob"), ("b", "Ann")}


def test_coauthor_pagerank_after_one_round(spark):
    pairs = spark.createDataFrame([("p", "A"), ("p", "B"), ("q", "B"), ("q", "C"), ("r", "D")], "pubkey STRING, author STRING")
    ranks = {r.author: r.rank for r in bib.coauthor_pagerank(spark, pairs, rounds=1).collect()}
    # 25 each at first; B hands half of it to A and to C, and D, who has no coauthor, a quarter to everyone.
    spread = 0.15 * 25 + 0.85 * 25 / 4
    assert ranks == pytest.approx({"A": spread + 0.85 * 12.5, "B": spread + 0.85 * 50, "C": spread + 0.85 * 12.5, "D": spread})


def test_coauthor_pagerank_makes_no_links_within_publications(spark, monkeypatch):
    """Made-up publications with many authors; pairs meet in several of them."""
    lists = [range(0, 60), range(50, 90), range(55, 70), range(0, 3), [90], [90], [5, 91]]
    pairs = [(f"p{i}", f"a{x:02d}") for i, authors in enumerate(lists) for x in authors]
    near = {f"a{x:02d}": {f"a{y:02d}" for authors in lists if x in authors for y in authors if y != x} for x in range(92)}
    ranks = dict.fromkeys(near, 100 / 92)
    for _ in range(3):
        lost = sum(r for x, r in ranks.items() if not near[x])
        ranks = {x: 15 / 92 + 0.85 * (lost / 92 + sum(ranks[y] / len(near[y]) for y in near[x])) for x in near}
    graphs, prepare = [], bib.prepare_graph
    monkeypatch.setattr(bib, "prepare_graph", lambda *args, **named: graphs.append(prepare(*args, **named)) or graphs[-1])
    found = bib.coauthor_pagerank(spark, spark.createDataFrame(pairs, "pubkey STRING, author STRING"), rounds=3)
    assert {r.author: r.rank for r in found.collect()} == pytest.approx(ranks)
    links = sum(map(len, near.values()))
    assert graphs[0].light.count() + graphs[0].heavy.count() < links / 10


def test_young_repeat_viewers(spark):
    rows = [(1, 14, (True,)), (1, 14, (True,)), (2, 14, (True,)), (3, 15, (True,)), (3, 15, (True,)),
            (4, 14, (None,)), (4, 14, None), (5, None, (True,)), (5, None, (True,))]
    docs = spark.createDataFrame(rows, "user_id BIGINT, age INT, genre STRUCT<Horror: BOOLEAN>")
    assert [r.user_id for r in ratings.young_repeat_viewers(docs).collect()] == [1]


@pytest.mark.parametrize("range_rows", [5, 250_000])
def test_late_ratings_over_many_ranges(spark, range_rows):
    start = datetime.datetime(2020, 1, 1)
    minutes = [(i * 7919) % 400 for i in range(200)]
    docs = spark.createDataFrame([(i, start + datetime.timedelta(minutes=m)) for i, m in enumerate(minutes)],
                                 "rating_id BIGINT, rated_at TIMESTAMP")
    late = {i: (max(minutes[:i]) - m) * 60 for i, m in enumerate(minutes) if i and max(minutes[:i]) - m > 60}
    assert {r.rating_id: r.lateness_seconds for r in ratings.late_ratings(docs, range_rows=range_rows).collect()} == late


def test_places_within_groups_equal_a_window(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("g"),
                                    (F.col("id") * 37 % 101).alias("score"))
    order = [F.col("score").desc(), F.col("id").asc()]
    got = numbered_within(rows, "g", order, "place")
    wanted = rows.withColumn("place", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    assert {tuple(r) for r in got.select("id", "place").collect()} == {tuple(r) for r in wanted.select("id", "place").collect()}


def test_saved_rounds_of_other_settings_are_refused(spark, scratch):
    pages = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    links = spark.createDataFrame([(1, 2)], "src BIGINT, dst BIGINT")
    pagerank_resumable(spark, pages, links, f"{scratch}/s", rounds=1)
    assert pagerank_resumable(spark, pages, links, f"{scratch}/s", rounds=2).count() == 2
    with pytest.raises(ValueError):
        pagerank_resumable(spark, pages, links, f"{scratch}/s", rounds=2, damping=0.5)
    with pytest.raises(ValueError):
        pagerank_resumable(spark, pages, links.select("dst", "src").toDF("src", "dst"), f"{scratch}/s", rounds=2)
